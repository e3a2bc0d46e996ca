"""Upkeep of the stored edge and node tables: days computed anew, and small files merged."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kicau import schemas
from kicau.streaming.ingest import Layout, graph_tables
from kicau.streaming.stored import DataFile, Day, file_sizes, live_files, read_files, replace_files

TARGET_BYTES = 128 << 20


def day_parts(day: date | None) -> Day:
    """The partition values of a day; none for rows without a creation time."""
    return (None, None, None) if day is None else (f"{day:%Y}", f"{day:%m}", f"{day:%d}")


def rebuild_days(
    spark: SparkSession, records: DataFrame, layout: Layout, days: Iterable[date | None] | None = None,
    lang: str = "in", fmt: str = "parquet", value: str = "value",
) -> None:
    """Compute days of both tables anew from the raw records; they take the place of all that those days hold.

    ``days`` may hold None for rows without a creation time; by default, all days are rebuilt. Other days keep their
    files. ``records`` must be those that the ingest has read so far: it may go on afterwards, also with rows of the
    same days, but a record that it reads during the rebuild would count twice. A run that fails leaves each
    table either as it was or rebuilt, so running again puts both right.
    """
    wanted = None if days is None else {day_parts(day) for day in days}
    for name, table in graph_tables(records, lang, value).items():
        path, schema = layout.table(name), schemas.GRAPH_TABLES[name]
        old = [f for f in live_files(spark, path, schema, fmt) if wanted is None or f.day in wanted]
        if wanted is not None:
            chosen = spark.createDataFrame(sorted(wanted, key=str), "y string, m string, d string")
            same = [F.col(c).eqNullSafe(F.col(p)) for c, p in zip(schemas.PARTITION_COLUMNS, chosen.columns, strict=True)]
            table = table.join(F.broadcast(chosen), same, "left_semi")
        replace_files(spark, path, old, table, schema, fmt)


def merge_small_files(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", target: int = TARGET_BYTES
) -> None:
    """Merge each day's small files until at most one file of it is smaller than half the target size.

    Files of half the size or more are left alone, and so is a day with one small file, so a second run finds nothing to do.
    Merged rows often take less room than before; where the new files are still too small, they are merged again.
    """
    files = live_files(spark, path, schema, fmt)
    sizes = file_sizes(spark, path, files)
    while groups := _merge_groups(sizes, target):
        small = [f for group in groups for f in group]
        of = [(*f.day, f.name, k) for k, group in enumerate(groups) for f in group]
        group_of = spark.createDataFrame(of, "y string, m string, d string, file string, _group int")
        same = [F.col(c).eqNullSafe(F.col(p)) for c, p in zip(schemas.PARTITION_COLUMNS, ("y", "m", "d"), strict=True)]
        rows = read_files(spark, path, small, schema, fmt, "_file")
        grouped = rows.join(F.broadcast(group_of), [*same, F.col("_file") == F.col("file")]).repartitionById(len(groups), "_group")
        new = replace_files(spark, path, small, grouped.select(*schema.names), schema, fmt)
        sizes = {f: size for f, size in sizes.items() if f not in set(small)} | file_sizes(spark, path, new)


def _merge_groups(sizes: dict[DataFile, int], target: int) -> list[list[DataFile]]:
    """Small files of one day each, put together to about the target size."""
    by_day = defaultdict(list)
    for file, size in sorted(sizes.items()):
        if 2 * size < target:
            by_day[file.day].append((file, size))
    groups = []
    for files in by_day.values():
        if len(files) < 2:
            continue
        count = max(1, sum(size for _, size in files) // target)
        share, done = sum(size for _, size in files) / count, 0
        own = [[] for _ in range(count)]
        for file, size in files:
            own[min(count - 1, int(done / share))].append(file)
            done += size
        groups += [group for group in own if group]
    return groups
