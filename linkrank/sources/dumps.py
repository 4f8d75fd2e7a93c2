"""Reading raw link dumps stored as text files.

A dump is a set of text files (plain, ``.gz`` or ``.bz2``; Spark picks the
codec from the extension) with one triple per line.  Splittable codecs and
plain text are read in parallel blocks; gzip files are read one task each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A text dump has exactly one column: the raw line.
TEXT_LINE_SCHEMA = StructType([StructField("value", StringType())])


def scan_text_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the dump files, as ``(value)``; globs are allowed."""
    return spark.read.schema(TEXT_LINE_SCHEMA).text(paths)


def scan_text_dump_with_file(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like :func:`scan_text_dump`, plus the base name of the source file."""
    return scan_text_dump(spark, paths).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        "value",
    )
