"""Reading stored graph tables, and replacing some of their files while an ingest goes on appending.

A streaming sink keeps a log of the files that it has written, and its readers open just those. Changing or deleting
them behind its back breaks the log, so replaced files stay where they are. Instead, a table may have an overlay beside it:

    <root>/_replaced/<table>/files/run=<id>/Year=.../...   what has been written anew
    <root>/_replaced/<table>/log                           which files count no more, and which count instead

The live files of a table are those that it lists, plus those that the overlay adds, less those that it
takes away. A change is published as one small file, so a reader sees all of it or nothing, and a run that fails before that has
changed nothing. Files that the ingest appends later are in no overlay and simply count. One process at a time may replace files
of a table; readers and the ingest need not wait for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kicau import schemas

FORMATS = ("parquet", "csv")

# CSV settings that let any text survive a write and a read: quotes are
# doubled (RFC 4180), outer spaces are kept, and records may span lines.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {**CSV_WRITE, "multiLine": "true", "mode": "FAILFAST"}

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
LOG = "file string, live boolean"

Day = tuple[str | None, str | None, str | None]


class DataFile(NamedTuple):
    """A data file by its path below the table's folder or, if it was written anew, below the overlay's files."""

    path: str

    @property
    def replaced_one(self) -> bool:
        return self.path.startswith("run=")

    @property
    def day(self) -> Day:
        parts = dict(folder.split("=", 1) for folder in self.path.split("/")[:-1])
        return tuple(None if parts[c] == NO_VALUE else parts[c] for c in schemas.PARTITION_COLUMNS)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def check_format(fmt: str) -> str:
    """Normalise an output format name ('Parquet', 'CSV', ...); reject unknown ones."""
    name = (fmt or "").strip().lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported output format: {fmt!r} (use parquet or csv)")
    return name


def write_table(table: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a batch graph table to ``path`` with the same layout as the stream sink."""
    fmt = check_format(fmt)
    writer = table.write.mode("append").partitionBy(*schemas.PARTITION_COLUMNS)
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        writer.parquet(path)


def overlay_of(path: str) -> str:
    root, name = path.rstrip("/").rsplit("/", 1)
    return f"{root}/_replaced/{name}"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a graph table back with its known schema, replaced files as what replaced them.

    Partition values stay zero-padded strings ('03', not 3) and the default
    partition comes back as null parts.
    """
    if _changes(spark, path) is None:
        return _read(spark, schema, fmt, path)
    return read_files(spark, path, live_files(spark, path, schema, fmt), schema, fmt)


def live_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> list[DataFile]:
    """The data files that readers of a table open."""
    changes = _changes(spark, path) or {}
    own = _names(_read(spark, schema, fmt, path), path)
    return sorted(DataFile(f) for f in {*own, *(f for f, live in changes.items() if live)} if changes.get(f, True))


def read_files(spark: SparkSession, path: str, files: Iterable[DataFile], schema: T.StructType, fmt: str = "parquet", file_name: str | None = None) -> DataFrame:
    """The rows of some of a table's files, with the name of the file in a column if ``file_name`` names one."""
    anew = f"{overlay_of(path)}/files"
    found = [
        _read(spark, schema, fmt, *(f"{base}/{f.path}" for f in some), base=base, file_name=file_name)
        for base, some in ((path.rstrip("/"), [f for f in files if not f.replaced_one]), (anew, [f for f in files if f.replaced_one])) if some
    ]
    if not found:
        return spark.createDataFrame([], schema)
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def replace_files(
    spark: SparkSession, path: str, old: Iterable[DataFile], rows: DataFrame | None, schema: T.StructType, fmt: str = "parquet"
) -> list[DataFile]:
    """Write rows and let them count instead of some live files; returns the new files."""
    new = []
    if rows is not None:
        run = f"{overlay_of(path)}/files/run={uuid.uuid4().hex[:12]}"
        write_table(rows, run, fmt)
        new = [DataFile(f) for f in _names(_read(spark, schema, fmt, run), f"{overlay_of(path)}/files")]
    log = [(f.path, False) for f in old] + [(f.path, True) for f in new]
    if log:
        spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{overlay_of(path)}/log")
    return new


def file_sizes(spark: SparkSession, path: str, files: list[DataFile]) -> dict[DataFile, int]:
    """Bytes of each file, without reading any."""
    anew = f"{overlay_of(path)}/files"
    sizes = {}
    for base, some in ((path.rstrip("/"), [f for f in files if not f.replaced_one]), (anew, [f for f in files if f.replaced_one])):
        if some:
            found = spark.read.format("binaryFile").load([f"{base}/{f.path}" for f in some]).select("path", "length").collect()
            sizes |= {DataFile(_below(row.path, base)): row.length for row in found}
    return sizes


def _changes(spark: SparkSession, path: str) -> dict[str, bool] | None:
    """Whether each file that an overlay names is live; none without an overlay. What was taken away once stays away."""
    try:
        log = spark.read.schema(LOG).parquet(f"{overlay_of(path)}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return {row.file: row.live for row in log.groupBy("file").agg(F.min("live").alias("live")).collect()}


def _names(table: DataFrame, base: str) -> list[str]:
    return [_below(unquote(f), base) for f in table.inputFiles()]


def _below(file: str, base: str) -> str:
    return file.rsplit(f"/{base.rstrip('/').rsplit('/', 1)[-1]}/", 1)[-1]


def _read(spark: SparkSession, schema: T.StructType, fmt: str, *paths: str, base: str | None = None, file_name: str | None = None) -> DataFrame:
    extra = [F.col("_metadata.file_name").alias(file_name)] if file_name else []
    options = {} if base is None else {"basePath": base}
    if check_format(fmt) == "parquet":
        return spark.read.schema(schema).options(**options).parquet(*paths).select(*schema.names, *extra)
    # CSV maps columns by position, and a stream sink's file listing would
    # treat partition columns in the schema as data columns. So read the data
    # columns only, and take the partition values as text while listing.
    data = T.StructType([f for f in schema.fields if f.name not in schemas.PARTITION_COLUMNS])
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        df = spark.read.schema(data).options(**CSV_READ, **options).csv(list(paths))
    finally:
        spark.conf.set(key, previous)
    # A table without rows has no folders to take partition values from.
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
