"""kicau: social-post streams to an interaction graph, on Spark.

Decodes JSON post messages from a broker (or landed record files, or JSON-lines
export files), keeps posts of one language, and appends a day-partitioned edge
table (who replied to, retweeted or quoted whom) and node table (each post
with its author's profile), plus analyses over those tables.
"""
