"""Leaderboards, comparisons and checks over stored rank vectors."""

import datetime as dt

import pytest

from linkrank.operators import snapshots as S
from linkrank.operators.topk import top_k, top_k_per_group
from linkrank.operators.validate import validate_dump_manifest, validate_link_edges

T = dt.datetime(2026, 3, 1)


def _history(spark):
    rows = [
        ("old", "a", 5.0, T), ("old", "b", 1.0, T), ("old", "c", None, T), ("old", "c", 2.0, T),
        ("old", "d", 0.1, T), ("old", "d", 0.1, T),
        ("new", "a", 4.0, T), ("new", "b", 1.0, T), ("new", "c", 3.0, T), ("new", "e", 7.0, T),
        ("new", "f", None, T),
    ]
    return spark.createDataFrame(rows, "snapshot STRING, page STRING, rank DOUBLE, computed_at TIMESTAMP")


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "id STRING, rank DOUBLE")
    assert [r["id"] for r in top_k(df, 3).collect()] == ["c", "a", "b"]
    board = top_k_per_group(df, [], 2).collect()
    assert [(r["position"], r["id"]) for r in board] == [(1, "c"), (2, "a")]


def test_leaderboards_per_snapshot(spark):
    boards = S.snapshot_leaderboards(_history(spark), k=2).collect()
    got = sorted((r["snapshot"], r["position"], r["id"]) for r in boards)
    assert got == [("new", 1, "e"), ("new", 2, "a"), ("old", 1, "a"), ("old", 2, "c")]


def test_compare_movers_overlap(spark):
    h = _history(spark)
    a = S.snapshot_ranks(h, "old", keep_null=True)
    b = S.snapshot_ranks(h, "new", keep_null=True)
    cmp = {r["id"]: r for r in S.compare_rankings(a, b).collect()}
    assert cmp["b"]["agrees"] is True and cmp["a"]["agrees"] is False
    assert cmp["d"]["rank_b"] is None and cmp["d"]["agrees"] is False
    assert cmp["f"]["rank_b"] is None and cmp["f"]["abs_diff"] is None
    movers = S.rank_movers(S.snapshot_ranks(h, "old"), S.snapshot_ranks(h, "new"), k=3).collect()
    assert [(r["position"], r["id"]) for r in movers] == [(1, "a"), (2, "c"), (3, "b")]
    boards = S.snapshot_leaderboards(h, k=2)
    overlap = {r["id"]: r for r in S.top_k_overlap(
        boards.where("snapshot = 'old'"), boards.where("snapshot = 'new'")).collect()}
    assert overlap["a"]["in_both"] is True and overlap["e"]["position_old"] is None


def test_validate_snapshot(spark):
    rows = {r["snapshot"]: r for r in S.validate_rank_snapshot(_history(spark)).collect()}
    old = rows["old"]
    assert (old["rows"], old["pages"], old["repeated_rows"], old["null_ranks"]) == (6, 4, 1, 1)
    assert old["total_rank"] == pytest.approx(8.1)
    assert old["min_rank"] == 0.1 and old["below_floor"] == 1


def test_computed_ranks_tie_within_a_tolerance(spark):
    rows = [("d", 5.0), ("c", 5.0 + 1e-12), ("b", 3.0 + 2e-12), ("z", 3.0 + 4e-12), ("a", 3.0), ("e", 2.0)]
    ranks = spark.createDataFrame([(g, *r) for g in "xy" for r in rows], "g STRING, id STRING, rank DOUBLE")
    for k, want in [(1, "c"), (3, "cda"), (4, "cdab"), (6, "cdabze")]:
        alone = top_k_per_group(ranks.where("g = 'x'"), [], k, tie=1e-9).orderBy("position").collect()
        assert "".join(r["id"] for r in alone) == want
        grouped = top_k_per_group(ranks, ["g"], k, tie=1e-9).orderBy("g", "position").collect()
        assert "".join(r["id"] for r in grouped) == 2 * want


def test_validate_edges_and_manifest(spark):
    edges = spark.createDataFrame(
        [(None, "a"), ("a", None), ("", "a"), ("a", ""), (" a", "b"), ("a", "b")], "src STRING, dst STRING"
    )
    assert {r["reason"]: r["rows"] for r in validate_link_edges(edges).collect()} == {
        "null_src": 1, "null_dst": 1, "empty_src": 1, "empty_dst": 1, "padded": 1, "ok": 1}
    manifest = spark.createDataFrame(
        [("ok", "en", 2, T, "bz2"), ("short", "en", 3, T, "bz2"), ("none", "fr", 1, T, "bz2"),
         ("nocount", "fr", None, T, "bz2"), ("gap", "de", 2, T, "gz"), ("more", "de", 1, T, "gz")],
        "file_name STRING, lang STRING, expected_lines BIGINT, published_at TIMESTAMP, compression STRING",
    )
    lines = spark.createDataFrame(
        [(1, "ok", 1, "x", T), (2, "ok", 2, "x", T), (3, "ok", 2, "x", T), (4, "short", 1, "x", T),
         (5, "nocount", 1, "x", T), (6, "gap", 1, "x", T), (7, "gap", 3, "x", T), (8, "more", 1, "x", T),
         (9, "more", 2, "x", T), (10, "stray", 1, "x", T)],
        "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP",
    )
    status = {r["file_name"]: r["status"] for r in validate_dump_manifest(manifest, lines).collect()}
    assert status == {"ok": "ok", "short": "truncated", "none": "missing", "nocount": "unknown_count",
                      "gap": "gapped", "more": "surplus", "stray": "unannounced"}
