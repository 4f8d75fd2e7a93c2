"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
whole and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    decontaminate, exact_dedup, fill_in_middle, language, packing, repeated_text, secret_scan, shards, simhash, url_filter,
)

#: Vocabulary file, below the folder named by TOKENIZER_DIR.
TOKENIZER = "byte_bpe_50k.json"

#: (host, start of path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal byte size."""
    placed = shards.balanced_shards(read(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred earlier."""
    found = repeated_text.remove_repeats(read(spark, folder, "documents"), length=100)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one row of it that stays."""
    found = exact_dedup.exact_duplicates(read(spark, folder, "documents"), keep="max")
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file(), capacity=2048)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint of 3-word shingles and its group at 3 bits or fewer."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = language.train_on(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and length in words."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits it, and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = url_filter.judge(read(spark, folder, "pages"), rules)
    host, path = url_filter.host_and_path(F.col("url"))
    return found.select("page_id", host.alias("host"), path.alias("path"), "rule", "verdict")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: how many of each known form, and where all of them are."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def documents_with_moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document as rearranged for filling in its middle, and as restored from that."""
    found = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    return found.select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
