"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, folder) and works on what its predecessor kept; ``run`` writes every
stage's result as Parquet in the session's shared work folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kicau.llm import exact, language, mixing, packing, simhash
from kicau.llm.queries import DOMAIN_WEIGHTS, reviewed_domains
from kicau.llm.texts import documents
from kicau.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled rows have."""
    return language.in_known_language(docs, language.train(docs, with_unknown=True))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the smallest id."""
    return exact.without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents whose SimHash fingerprints link up, keep the one with the smallest id."""
    return simhash.without_near_duplicates(docs, words=4, radius=4)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out poor and toxic text where it has too many tokens; no document is used twice."""
    members = mixing.learn_domains(docs, reviewed_domains(spark, folder))
    return mixing.mixed(docs, mixing.document_rates(docs, members, DOMAIN_WEIGHTS, most=1.0, ceilings=("poor", "toxic")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 2048 tokens that hold to the sources' shares."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("target_mix", target_mix),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, work = documents(spark, folder), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
