"""Column expressions shared by the operators, plus their SQL registrations."""
