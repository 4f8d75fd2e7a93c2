"""Estimates against exact answers on made-up skewed data."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import approx


def _skewed_edges(spark):
    n = 40_000
    base = spark.range(n).select(
        F.concat(F.lit("s"), (F.col("id") % 997).cast("string")).alias("src"),
        F.when(F.col("id") % 10 < 4, F.lit("hot"))
        .when(F.col("id") % 100 < 42, F.lit("warm"))
        .when(F.col("id") % 1000 < 427, F.lit("mild"))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 7919).cast("string")))
        .alias("dst"),
    )
    return base.repartition(7)


def test_heavy_targets_bounds(spark):
    edges = _skewed_edges(spark)
    total = edges.count()
    exact = {r["dst"]: r["n"] / total for r in edges.groupBy("dst").agg(F.count("*").alias("n")).collect()}
    got = {r["id"]: r["share_estimate"] for r in approx.approx_heavy_targets(edges).collect()}
    for page, share in exact.items():
        if share >= 0.01:
            assert page in got
        if share < 0.005:
            assert page not in got
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.001


def test_distinct_estimates(spark):
    edges = _skewed_edges(spark)
    exact_n = edges.select(F.explode(F.array("src", "dst"))).distinct().count()
    row = approx.approx_vertex_count(edges).first()
    assert row["edges"] == 40_000
    assert abs(row["n_estimate"] - exact_n) <= 0.03 * exact_n
    by = approx.approx_distinct_pages_by_group(edges.withColumn("lang", F.lit("en")), "lang").first()
    assert abs(by["sources_estimate"] - 997) <= 0.03 * 997


def test_percentiles_close_to_exact(spark):
    ranks = spark.range(20_000).select(F.lit("r").alias("snapshot"), (F.pow(F.col("id") + 1.0, 1.5) / 1000).alias("rank"))
    row = approx.approx_percentiles(ranks, "snapshot").first()
    values = sorted(r["rank"] for r in ranks.collect())
    n = len(values)
    for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")]:
        exact = values[max(0, -(-int(p * n * 1000) // 1000) - 1)]
        assert row[name] == pytest.approx(exact, rel=0.01)
