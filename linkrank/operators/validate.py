"""Input checks: the upstream edge list and the dump manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a delivered file may be to be loaded.
LOADABLE_STATUSES = ("ok", "unknown_count")


def edge_row_reasons(edges: DataFrame) -> DataFrame:
    """Each edge row with ``reason``: the first problem that applies, or 'ok'.

    'null_src', 'null_dst', 'empty_src', 'empty_dst', 'padded' (an id with
    leading or trailing spaces; kept in the graph, only reported), 'ok'.
    """
    padded = (F.col("src") != F.btrim("src", F.lit(" "))) | (
        F.col("dst") != F.btrim("dst", F.lit(" "))
    )
    reason = (
        F.when(F.col("src").isNull(), "null_src")
        .when(F.col("dst").isNull(), "null_dst")
        .when(F.length("src") == 0, "empty_src")
        .when(F.length("dst") == 0, "empty_dst")
        .when(padded, "padded")
        .otherwise("ok")
    )
    return edges.select("src", "dst", reason.alias("reason"))


def validate_link_edges(edges: DataFrame) -> DataFrame:
    """``(reason, rows)`` for every reason that occurs."""
    return edge_row_reasons(edges).groupBy("reason").agg(F.count("*").alias("rows"))


def rejected_edges(edges: DataFrame) -> DataFrame:
    """Rows that cannot be graph edges (null or empty id), with the reason."""
    return edge_row_reasons(edges).where(~F.col("reason").isin("ok", "padded"))


def validate_dump_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file announced or delivered, with its delivery status.

    ``(file_name, expected_lines, delivered_lines, max_line_no, status)``;
    status is the first of 'unannounced', 'missing', 'unknown_count',
    'truncated', 'surplus', 'gapped', 'ok' that applies.
    """
    per_line = lines.select("file_name", "line_no").distinct()
    delivered = per_line.groupBy("file_name").agg(
        F.count("*").alias("delivered"), F.max("line_no").alias("max_line_no")
    )
    announced = manifest.select("file_name", "expected_lines", F.lit(True).alias("_announced"))
    both = announced.join(delivered, "file_name", "full")
    got = F.coalesce("delivered", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_announced").isNull(), "unannounced")
        .when(got == 0, "missing")
        .when(F.col("expected_lines").isNull(), "unknown_count")
        .when(got < F.col("expected_lines"), "truncated")
        .when(got > F.col("expected_lines"), "surplus")
        .when(F.col("max_line_no") != got, "gapped")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        F.col("expected_lines").cast("bigint").alias("expected_lines"),
        got.alias("delivered_lines"),
        F.col("max_line_no").cast("bigint").alias("max_line_no"),
        status.alias("status"),
    )


def refused_files(report: DataFrame) -> DataFrame:
    """``(file_name, status)`` of the files of a manifest report that must not be loaded."""
    return report.where(~F.col("status").isin(*LOADABLE_STATUSES)).select("file_name", "status")


def admitted_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The lines of all files that pass the delivery check; others are refused whole."""
    refused = refused_files(validate_dump_manifest(manifest, lines)).withColumnRenamed("file_name", "_refused")
    return lines.join(refused, F.col("file_name").eqNullSafe(F.col("_refused")), "left_anti")
