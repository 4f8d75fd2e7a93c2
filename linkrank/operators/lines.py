"""Turning dump lines into edges.

Two cleaning modes exist:

* ``scrub`` (default): take tokens 1 and 3, delete every angle bracket, and
  drop the line unless both endpoints are non-empty;
* ``strip``: drop lines with fewer than three tokens, trim angle brackets
  from the token ends only, and accept empty strings as page ids.

Lines may be delivered more than once.  A line is identified by
``(file_name, line_no)``; the copy with the latest ``loaded_at`` (then the
highest ``line_id``) is kept.  That is one shuffle on the line key, with
partial aggregation, and groups hold only the few copies of one line.
Endpoints are extracted before the shuffle so the shuffle carries two ids
instead of the whole text line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.tokens import non_empty, scrub, strip, token, token_count

LINE_KEY = ["file_name", "line_no"]
SCRUB = "scrub"
STRIP = "strip"


def latest_copy(df: DataFrame, key: list[str], order: list[str], earliest: bool = False) -> DataFrame:
    """Keep, per ``key``, the row that is largest in ``order`` (lexicographic).

    With ``earliest`` the smallest row is kept instead.  ``order`` must make
    the rows of one key distinct (e.g. end with a unique id).

    The row kept is the one without another before it.  Unlike a filter on
    ``row_number()``, this doesn't make Spark sort the rows a first time before
    the shuffle, which would spill most of them and drop only the few copies
    that lie in one task.
    """
    direction = (lambda c: F.col(c).asc()) if earliest else (lambda c: F.col(c).desc())
    w = Window.partitionBy(*key).orderBy(*[direction(c) for c in order])
    return (
        df.withColumn("_beaten", F.lag(F.lit(True)).over(w))
        .where(F.col("_beaten").isNull())
        .drop("_beaten")
    )


def dedupe_redelivered_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the latest copy, all columns unchanged."""
    return latest_copy(lines, LINE_KEY, ["loaded_at", "line_id"])


def endpoints_scrub(lines: DataFrame) -> DataFrame:
    """``(line_id, src, dst)``: tokens 1 and 3 with every bracket deleted."""
    return lines.select(
        "line_id",
        scrub(token("value", 1)).alias("src"),
        scrub(token("value", 3)).alias("dst"),
    )


def endpoints_strip(lines: DataFrame) -> DataFrame:
    """``(line_id, src, dst)``: tokens 1 and 3 with brackets trimmed at the ends."""
    return lines.select(
        "line_id",
        strip(token("value", 1)).alias("src"),
        strip(token("value", 3)).alias("dst"),
    )


def drop_short_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with at least three space-separated tokens."""
    return lines.where(token_count("value") >= 3)


def drop_empty_endpoints(edges: DataFrame) -> DataFrame:
    """Keep edge rows whose src and dst are both non-null and non-empty.

    Ids are not trimmed: a padded id is a page of its own.
    """
    return edges.where(non_empty(F.col("src")) & non_empty(F.col("dst")))


def _endpoint_columns(mode: str) -> tuple[Column, Column, Column]:
    """(src, dst, yields_edge) expressions over ``value`` for a cleaning mode."""
    if mode == SCRUB:
        src = scrub(token("value", 1))
        dst = scrub(token("value", 3))
        return src, dst, non_empty(src) & non_empty(dst)
    if mode == STRIP:
        src = strip(token("value", 1))
        dst = strip(token("value", 3))
        return src, dst, token_count("value") >= 3
    raise ValueError(f"unknown cleaning mode {mode!r}; use 'scrub' or 'strip'")


def extract_edges(lines: DataFrame, mode: str = SCRUB, dedupe: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Edges ``(file_name, line_no, src, dst, *keep)`` of the dump lines.

    With ``dedupe`` the latest copy of each re-delivered line is used.  The
    endpoints are computed before the de-duplication shuffle and lines that
    yield no edge are dropped after it, so a dropped latest copy is never
    replaced by an older one.
    """
    src, dst, ok = _endpoint_columns(mode)
    extra = [c for c in ("loaded_at", "line_id") if c in lines.columns]
    parsed = lines.select(
        *LINE_KEY, *extra, *keep, src.alias("src"), dst.alias("dst"), ok.alias("_ok")
    )
    if dedupe:
        parsed = latest_copy(parsed, LINE_KEY, ["loaded_at", "line_id"])
    return parsed.where("_ok").select(*LINE_KEY, "src", "dst", *keep)


def edges_over_time(lines: DataFrame, period: Column) -> DataFrame:
    """``(since, until, src, dst)``: the default edges with the periods in which they hold.

    A copy of a line holds from the ``period`` in which it was loaded until just
    before that of the next copy; ``until`` is null for the latest one.
    """
    src, dst, ok = _endpoint_columns(SCRUB)
    parsed = lines.select(*LINE_KEY, "loaded_at", "line_id", period.alias("since"), src.alias("src"), dst.alias("dst"), ok.alias("_ok"))
    copies = Window.partitionBy(*LINE_KEY).orderBy("loaded_at", "line_id")
    held = parsed.withColumn("until", F.lead("since").over(copies))
    return held.where("_ok and (until is null or since < until)").select("since", "until", "src", "dst")


def text_dump_edges(lines: DataFrame, mode: str = SCRUB) -> DataFrame:
    """Edges ``(src, dst)`` of raw dump text lines (a ``value`` column).

    Text files carry no delivery key, so every line counts once; lines that
    yield no edge under the cleaning mode are dropped.  A narrow projection
    and filter, planned into the scan's stage.
    """
    src, dst, ok = _endpoint_columns(mode)
    return lines.select(src.alias("src"), dst.alias("dst"), ok.alias("_ok")).where("_ok").drop("_ok")


def extract_edges_scrub(lines: DataFrame) -> DataFrame:
    """Default extraction over de-duplicated lines: ``(file_name, line_no, src, dst)``."""
    return extract_edges(lines, SCRUB)


def extract_edges_strip(lines: DataFrame) -> DataFrame:
    """Alternative extraction over de-duplicated lines; empty ids are valid."""
    return extract_edges(lines, STRIP)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its scrub edge (or nulls) and the reason it yields none.

    ``reason`` is null for lines that yield an edge, ``'short'`` for lines
    with fewer than three tokens, else ``'empty_id'``.
    """
    src, dst, ok = _endpoint_columns(SCRUB)
    return lines.select(
        "*",
        F.when(ok, src).alias("src"),
        F.when(ok, dst).alias("dst"),
        F.when(ok, F.lit(None).cast("string"))
        .when(token_count("value") < 3, F.lit("short"))
        .otherwise(F.lit("empty_id"))
        .alias("reason"),
    )


def quarantine_bad_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines that the default cleaning drops: ``(file_name, line_no, value, reason)``."""
    if dedupe:
        lines = dedupe_redelivered_lines(lines)
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "value", "reason")
    )


def cleaning_mode_diff(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines on which the two cleaning modes yield different edges.

    Both modes are evaluated in one pass over each line; null equals only
    null when the edges are compared.
    """
    if dedupe:
        lines = dedupe_redelivered_lines(lines)
    s_src, s_dst, s_ok = _endpoint_columns(SCRUB)
    t_src, t_dst, t_ok = _endpoint_columns(STRIP)
    both = lines.select(
        *LINE_KEY,
        "value",
        F.when(s_ok, s_src).alias("scrub_src"),
        F.when(s_ok, s_dst).alias("scrub_dst"),
        F.when(t_ok, t_src).alias("strip_src"),
        F.when(t_ok, t_dst).alias("strip_dst"),
    )
    same = F.col("scrub_src").eqNullSafe(F.col("strip_src")) & F.col("scrub_dst").eqNullSafe(
        F.col("strip_dst")
    )
    return both.where(~same)


def bad_line_rate_by_file(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per file: lines, edges, bad lines split into short and empty-id, bad share."""
    if dedupe:
        lines = dedupe_redelivered_lines(lines)
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("edges"),
            F.count_if(F.col("reason") == "short").alias("short"),
            F.count_if(F.col("reason") == "empty_id").alias("empty_id"),
        )
        .select(
            "file_name",
            "lines",
            "edges",
            (F.col("lines") - F.col("edges")).alias("bad"),
            "short",
            "empty_id",
            ((F.col("lines") - F.col("edges")) / F.col("lines")).cast("double").alias("bad_share"),
        )
    )
