"""From raw documents to packed training sequences.

The stages run in order, each on what its predecessor kept:

1. language: drops documents in no language,
2. exact_dedup: keeps one of equal texts,
3. near_dedup: keeps one of nearly equal texts,
4. decontaminate: drops documents that hold benchmark passages,
5. pack: tokenises the rest and packs it into sequences.

Every stage takes ``(spark, docs, folder)``.  All but the last return the
columns of ``documents``; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import decontaminate, exact_dedup, language, packing, simhash
from linkrank.llm.queries import read, tokenizer_file
from linkrank.session import saved


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs, keep="max")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048, with_ids=True)


STAGES = [
    ("language", drop_without_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each result written before the next reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
