"""Ready-made corpus jobs over a folder of tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicau.llm import collocations, exact, language, licence, likelihood, mixing, packing, repeats, simhash, token_count
from kicau.llm.texts import documents
from kicau.session import new_run_dir


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays."""
    return exact.exact_duplicates(documents(spark, folder), keep="largest")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 4-word shingles link up at 4 bits or fewer."""
    return simhash.near_duplicates(documents(spark, folder), words=4, radius=4)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens under the 32k piece vocabulary, encoding every distinct text once."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_count.count_tokens(documents(spark, folder), model, new_run_dir(spark, "token-counts"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence notices and identifier tags in every document."""
    return licence.scan(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a network trained on three quarters of the labelled ones."""
    docs = documents(spark, folder)
    network = language.train(docs.where(~language.held_out("doc_id")))
    found = language.predict_languages(docs, network)
    return found.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


# Wanted shares of the training tokens by reviewed domain.
DOMAIN_WEIGHTS = {"good": 0.9, "poor": 0.09, "toxic": 0.01}


def reviewed_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the reviewed documents."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text reach their token shares."""
    docs = documents(spark, folder)
    return mixing.document_rates(docs, mixing.learn_domains(docs, reviewed_domains(spark, folder)), DOMAIN_WEIGHTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens that hold to the sources' shares."""
    return packing.pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 200-byte string that occurs more than once in the documents."""
    return repeats.without_repeats(documents(spark, folder), length=200)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each language's phrases by how much more often their words stand together than apart."""
    return collocations.collocations(documents(spark, folder), least=100, longest=5, share=100, top=2000)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a byte model and word counts learned from about four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = likelihood.log_likelihood(documents(spark, folder), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
