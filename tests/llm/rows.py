"""Small document tables that the tests make up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], parts: int = 3, ids: list[int | None] | None = None) -> DataFrame:
    ids = ids if ids is not None else [7 * k + 1 for k in range(len(texts))]
    rows = [(i, t, "en" if k % 2 else "de", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def prose(seed: int, words: int) -> str:
    """Made-up text whose words are random letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


ODD = [None, "", " ", "\n\t", "a", "Ünïcödé ß 漢字 🎈", "x" * 50_000, "word " * 9_000, "no break space", "\x00 zero"]
