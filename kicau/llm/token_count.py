"""Token counts with a cache of content digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import slices, whole, written

CACHE = "content binary, tokenizer binary, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id: str = "doc_id", text: str = "text", limit: int = 4096
) -> DataFrame:
    """Count the tokens of every whole text, encoding only contents that the cache lacks.

    ``tokenizer`` is the path of a sentencepiece model that every machine has;
    ``cache`` names a table of counts by content digest and tokenizer digest,
    which is made if missing. Equal texts are merged before the shuffle, each distinct
    miss is encoded once and its count is appended to the cache. Null
    texts count as empty. Returns id, n_bytes, n_tokens, over_limit for every row.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = bytearray(hashlib.sha256(file.read()).digest())
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == F.lit(version))
        return table.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(F.col(id).alias("id"), whole(text).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    contents = texts.select(digest.alias("content"), "text").groupBy("content").agg(F.first("text").alias("text"))
    contents.join(known(), "content", "left_anti").mapInArrow(
        lambda batches: _encode(batches, tokenizer, bytes(version)), CACHE
    ).write.mode("append").parquet(cache)
    return (
        texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("content"))
        .join(written(known(), "known-counts"), "content")
        .select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


@lru_cache(maxsize=2)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, version: bytes) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts = [len(ids) for ids in _processor(tokenizer).encode(batch.column("text").to_pylist(), num_threads=1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("content"), pa.array([version] * len(counts), pa.binary()), pa.array(counts, pa.int64())],
            ["content", "tokenizer", "n_tokens"],
        )
