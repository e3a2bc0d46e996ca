"""Upkeep of stored graph tables as ready-made jobs over landed records."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicau import schemas
from kicau.plans import ingest
from kicau.plans.tables import records
from kicau.session import new_run_dir
from kicau.streaming import maintenance
from kicau.streaming.ingest import Layout, landed_summary
from kicau.streaming.stored import live_files


def rebuild_days(
    spark: SparkSession, folder: str, days: Iterable[date | None] | None = None, lang: str = "in", base: str | None = None
) -> DataFrame:
    """Compute days of the edge and node tables anew from the records; returns the rows of every day.

    ``base`` holds tables that an ingest has written; without it, the records are ingested first.
    """
    if base is None:
        base = new_run_dir(spark, "rebuild_days")
        ingest.run_graph_ingest(spark, folder, base=base)
    layout = Layout(base, ingest.DEFAULT_KEYWORD)
    maintenance.rebuild_days(spark, records(spark, folder), layout, days, lang)
    return landed_summary(spark, layout)


def merge_small_files(
    spark: SparkSession, layout: Layout, fmt: str = "parquet", target: int = maintenance.TARGET_BYTES
) -> DataFrame:
    """Merge the small files of both tables; returns each day's files before and after, and its rows."""

    def count(when: str) -> DataFrame:
        of = [(name, *f.day, 1) for name, schema in schemas.GRAPH_TABLES.items() for f in live_files(spark, layout.table(name), schema, fmt)]
        rows = spark.createDataFrame(of, "table_name string, Year string, Month string, Day string, n int")
        return rows.groupBy("table_name", *schemas.PARTITION_COLUMNS).agg(F.sum("n").alias(when))

    before = count("files_before")
    for name, schema in schemas.GRAPH_TABLES.items():
        maintenance.merge_small_files(spark, layout.table(name), schema, fmt, target)
    found = landed_summary(spark, layout, fmt)
    for files in (before, count("files_after")):
        same = [found[c].eqNullSafe(files[c]) for c in ("table_name", *schemas.PARTITION_COLUMNS)]
        found = found.join(files, same).select(found["*"], files[files.columns[-1]])
    return found.select("table_name", *schemas.PARTITION_COLUMNS, "files_before", "files_after", "row_count")
