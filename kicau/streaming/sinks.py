"""File and console sinks for the graph tables.

Tables are appended under ``Year=yyyy/Month=MM/Day=dd`` folders, one
checkpoint per table kept outside the table's folder, so readers of the table
never see checkpoint files and a restarted query resumes from its last
committed batch without writing any record twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kicau import schemas
from kicau.streaming.stored import CSV_WRITE, check_format

_INTERVAL = re.compile(r"^\s*(\d+(?:\.\d+)?)\s*(seconds?|minutes?|hours?)?\s*$", re.IGNORECASE)


def parse_interval(text: str) -> str:
    """A write interval as Spark trigger text: '15 minutes', '30 seconds', '1 hour' or '5'.

    A bare number means minutes. Anything else raises ``ValueError``, before
    any query starts.
    """
    m = _INTERVAL.match(text or "")
    if not m:
        raise ValueError(f"unparseable write interval: {text!r}")
    amount, unit = m.group(1), (m.group(2) or "minutes").lower()
    if not unit.endswith("s"):
        unit += "s"
    return f"{amount} {unit}"


def interval_seconds(interval: str) -> int:
    """Seconds of an interval as ``parse_interval`` gives it."""
    amount, unit = interval.split()
    return round(float(amount) * {"seconds": 1, "minutes": 60, "hours": 3600}[unit])


def write_table_stream(
    table: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a streaming graph table to ``path``, partitioned by Year, Month and Day.

    ``trigger`` is a write interval (see ``parse_interval``); ``None`` processes
    what is available now and stops, which suits backfills and tests.
    """
    fmt = check_format(fmt)
    writer = (
        table.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(*schemas.PARTITION_COLUMNS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=parse_interval(trigger))
    return writer.start()


def console_preview(table: DataFrame, mode: str = "append", trigger: str = "1 minute", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch, truncated, to the Spark driver's output for a quick look."""
    return (
        table.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", "true")
        .option("numRows", str(rows))
        .trigger(processingTime=parse_interval(trigger))
        .start()
    )


def partition_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, Year, Month, Day) folder of tables read back."""
    parts = [
        df.groupBy(*schemas.PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), *schemas.PARTITION_COLUMNS, "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
