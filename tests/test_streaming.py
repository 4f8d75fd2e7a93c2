"""Streaming jobs against whole-table computations, including a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.lines import extract_edges
from linkrank.streaming import jobs as S
from linkrank.streaming.lines import read_line_stream

T = dt.datetime(2026, 3, 1, 10, 0, 0)
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"


def _arrivals():
    """Four made-up arrival batches; the last re-delivers two earlier lines."""
    b1 = [(1, "f1", 1, "<a> <p> <b> .", T), (2, "f1", 2, "<b> <p> <c> .", T + dt.timedelta(minutes=5)),
          (3, "f1", 3, "", T + dt.timedelta(minutes=7))]
    b2 = [(4, "f2", 1, "<c> <p> <a> .", T + dt.timedelta(hours=1)), (5, "f2", 2, "<c> <p> <b> .", T + dt.timedelta(hours=1, minutes=1)),
          (6, "f1", 4, "<a> <p> <c> .", T + dt.timedelta(hours=1, minutes=2))]
    b3 = [(7, "f2", 3, "<> <p> <b> .", T + dt.timedelta(hours=3)), (8, "f3", 1, "<d> <p> <a> .", T + dt.timedelta(hours=3))]
    b4 = [(9, "f1", 1, "<a> <p> <b> .", T + dt.timedelta(days=2)), (10, "f2", 2, "<c> <p> <b> .", T + dt.timedelta(days=3))]
    return [b1, b2, b3, b4]


def _write_arrivals(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}")
        )


def _stream(spark, folder):
    return read_line_stream(spark, os.path.join(folder, "part*"), max_files=1)


def _all_lines(spark):
    return spark.createDataFrame([r for b in _arrivals() for r in b], LINES_SCHEMA)


def test_ingest_stream_with_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    target = os.path.join(scratch, "out")
    arrivals = _arrivals()
    _write_arrivals(spark, src, arrivals[:2])
    S.ingest_line_stream(_stream(spark, src), target)
    _write_arrivals(spark, src, arrivals)
    got = sorted(tuple(r) for r in S.ingest_line_stream(_stream(spark, src), target).collect())
    want = sorted(
        (r["file_name"], r["line_no"], r["src"], r["dst"], r["loaded_at"])
        for r in extract_edges(_all_lines(spark), keep=("loaded_at",)).collect()
    )
    assert [g[:4] for g in got] == [w[:4] for w in want]
    # Each kept copy is the first to arrive.
    assert dict(((g[0], g[1]), g[4]) for g in got)[("f1", 1)] == T


def test_in_link_counts_match_whole_table(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_arrivals(spark, src, _arrivals())
    got = {r["id"]: r["in_links"] for r in S.in_link_counts_stream(_stream(spark, src), os.path.join(scratch, "o")).collect()}
    want = {r["dst"]: r["n"] for r in extract_edges(_all_lines(spark)).groupBy("dst").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_file_completion_and_hourly_volume(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_arrivals(spark, src, _arrivals())
    manifest = spark.createDataFrame(
        [("f1", "en", 4, T, "bz2"), ("f2", "en", 5, T, "bz2"), ("f3", "fr", None, T, "bz2"), ("f9", "de", 1, T, "gz")],
        "file_name STRING, lang STRING, expected_lines BIGINT, published_at TIMESTAMP, compression STRING",
    )
    done = {r["file_name"]: r["completed_at"] for r in S.file_completion_stream(
        _stream(spark, src), manifest, os.path.join(scratch, "c")).collect()}
    assert done == {"f1": T + dt.timedelta(hours=1, minutes=2), "f2": None, "f3": None, "f9": None}
    hourly = {r["window_start"]: (r["lines"], r["files"], r["redelivered"])
              for r in S.load_volume_stream(_stream(spark, src), os.path.join(scratch, "h")).collect()}
    assert hourly[T] == (3, 1, 0)
    assert hourly[T + dt.timedelta(hours=1)] == (3, 2, 0)
    assert hourly[T + dt.timedelta(days=2)] == (1, 1, 1)
    assert sum(v[0] for v in hourly.values()) == 10


def test_file_completes_when_enough_distinct_lines_arrived(spark):
    hour = dt.timedelta(hours=1)
    # line 1 comes again a month later; lines 2 to 4 are one bulk load
    rows = [("f", 1, T), ("f", 1, T + 700 * hour)] + [("f", n, T + hour) for n in (2, 3, 4)] + [("f", 5, T + 800 * hour)]
    deliveries = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, loaded_at TIMESTAMP")

    def completed(expected):
        return S.file_completion(deliveries, spark.createDataFrame([("f", expected)], "file_name STRING, expected_lines BIGINT")).first()[2]

    assert [completed(n) for n in (1, 2, 4, 5, 6, None)] == [T, T + hour, T + hour, T + 800 * hour, None, None]


def test_ranks_follow_every_batch_and_a_restart(spark, scratch):
    src, target, arrivals = os.path.join(scratch, "in"), os.path.join(scratch, "out"), _arrivals()
    for upto in (1, 4):  # the second run goes on from the first one's checkpoint
        _write_arrivals(spark, src, arrivals[:upto])
        got = {r["id"]: r["rank"] for r in S.rerank_stream(_stream(spark, src), target).collect()}
        links = {(r[1], r[2]): r[3].replace("<", "").replace(">", "").split(" ") for b in arrivals[:upto] for r in b}
        pairs = [(v[0], v[2]) for v in links.values() if len(v) > 2 and v[0] and v[2]]
        pages, out = {p for pair in pairs for p in pair}, [s for s, _ in pairs]
        want = dict.fromkeys(pages, 1.0)
        for _ in range(10):
            spread = sum(r for p, r in want.items() if p not in out) / len(pages)
            want = {p: 0.15 + 0.85 * (spread + sum(want[s] / out.count(s) for s, d in pairs if d == p)) for p in pages}
        assert got == pytest.approx(want, rel=1e-9)


def test_redelivery_report(spark):
    rows = S.redelivery_report(_all_lines(spark)).collect()
    assert sorted((r["file_name"], r["line_no"], r["copies"], r["same_value"]) for r in rows) == [
        ("f1", 1, 2, True), ("f2", 2, 2, True)]
