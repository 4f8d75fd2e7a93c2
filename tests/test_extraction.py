"""Edge extraction from dump lines under both cleaning modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators import lines as L

# Made-up dump lines covering well-formed and malformed shapes; None means
# the line yields no edge.
CASES = [
    ("<a> <p> <b> .", ("a", "b"), ("a", "b")),
    ("<a> <p> <b>", ("a", "b"), ("a", "b")),
    ("", None, None),
    ("<a> <p>", None, None),
    ("# started 2020-01-01", ("#", "2020-01-01"), ("#", "2020-01-01")),
    ("<a>  <p> <b> .", ("a", "p"), ("a", "p")),
    (" <a> <p> <b> .", None, ("", "p")),
    ("<a> <p>  <b> .", None, ("a", "")),
    ("<a>\t<p>\t<b>\t.", None, None),
    ("<a> <p> <b>.", ("a", "b."), ("a", "b>.")),
    ("<a<x>y> <p> <b> .", ("axy", "b"), ("a<x>y", "b")),
    ("<> <p> <b> .", None, ("", "b")),
    ('<a> <p> "two words"@en .', ("a", '"two'), ("a", '"two')),
    ("_:n1 <p> <b> .", ("_:n1", "b"), ("_:n1", "b")),
    ("<a> <other> <b> <g> .", ("a", "b"), ("a", "b")),
    ("<Caf%C3%A9> <p> <Café,_Paris> .", ("Caf%C3%A9", "Café,_Paris"), ("Caf%C3%A9", "Café,_Paris")),
    ("<a> <p> <b> .\r", ("a", "b"), ("a", "b")),
]


def _lines(spark, values):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i + 1, "f.nt", i + 1, v, t0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scrub_and_strip_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _lines(spark, [c[0] for c in CASES])
        scrub = {r["line_no"]: (r["src"], r["dst"]) for r in L.extract_edges_scrub(df).collect()}
        strip = {r["line_no"]: (r["src"], r["dst"]) for r in L.extract_edges_strip(df).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for i, (_, want_scrub, want_strip) in enumerate(CASES, start=1):
        assert scrub.get(i) == want_scrub, CASES[i - 1][0]
        assert strip.get(i) == want_strip, CASES[i - 1][0]


def test_endpoint_columns_keep_every_row(spark):
    df = _lines(spark, [c[0] for c in CASES])
    assert L.endpoints_scrub(df).count() == len(CASES)
    rows = {r["line_id"]: (r["src"], r["dst"]) for r in L.endpoints_strip(df).collect()}
    assert rows[3] == ("", None)
    assert rows[11] == ("a<x>y", "b")


def test_quarantine_and_edges_partition_the_lines(spark):
    df = _lines(spark, [c[0] for c in CASES])
    edges = L.extract_edges_scrub(df).count()
    bad = L.quarantine_bad_lines(df).collect()
    assert edges + len(bad) == len(CASES)
    reasons = {r["line_no"]: r["reason"] for r in bad}
    assert reasons[3] == "short" and reasons[4] == "short"
    assert reasons[7] == "empty_id" and reasons[12] == "empty_id"


def test_latest_copy_wins_and_is_idempotent(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "f", 1, "<a> <p> <b> .", t),
        (2, "f", 1, "<a> <p> <c> .", t + dt.timedelta(days=2)),
        (5, "f", 2, "<x> <p> <y> .", t),
        (3, "f", 2, "<x> <p> <z> .", t),
        (4, "g", 1, "<q> <p>", t + dt.timedelta(days=1)),
        (6, "g", 1, "<q> <p> <r> .", t),
    ]
    df = spark.createDataFrame(
        rows, "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"
    )
    kept = L.dedupe_redelivered_lines(df)
    assert sorted(r["line_id"] for r in kept.collect()) == [2, 4, 5]
    again = L.dedupe_redelivered_lines(kept)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in kept.collect())
    # The latest copy of g:1 is short, so the line yields no edge even though
    # an older copy would have.
    edges = {(r["file_name"], r["line_no"]): r["dst"] for r in L.extract_edges_scrub(df).collect()}
    assert edges == {("f", 1): "c", ("f", 2): "y"}


def test_mode_diff_and_bad_rate(spark):
    df = _lines(spark, [c[0] for c in CASES])
    diff = {r["line_no"] for r in L.cleaning_mode_diff(df).collect()}
    expected = {i for i, c in enumerate(CASES, start=1) if c[1] != c[2]}
    assert diff == expected
    (rate,) = L.bad_line_rate_by_file(df).collect()
    assert rate["lines"] == len(CASES)
    assert rate["bad"] == rate["short"] + rate["empty_id"]
    assert rate["bad_share"] == pytest.approx(rate["bad"] / len(CASES))


def test_drop_empty_endpoints_keeps_padding_and_repeats(spark):
    df = spark.createDataFrame(
        [("a", "b"), ("a", "b"), (" a ", "b"), (None, "b"), ("a", ""), (" ", "b")],
        "src STRING, dst STRING",
    )
    kept = sorted(tuple(r) for r in L.drop_empty_endpoints(df).collect())
    assert kept == [(" ", "b"), (" a ", "b"), ("a", "b"), ("a", "b")]
    assert L.drop_short_lines(_lines(spark, ["", "a  b", "a b"])).select(
        F.col("value")
    ).collect()[0]["value"] == "a  b"
