"""Other names of a page: percent-encoded spellings and redirects.

The plain form of an id has every run of escapes (``%`` and two hex digits)
replaced by the text that its bytes spell in UTF-8; a run that is not valid UTF-8
stays as it is, whole.  It is a column expression, so no id goes through Python.

Redirects give each page at most one successor.  They are followed by pointer
doubling: every round doubles the steps taken, so a chain of a thousand redirects
takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import saved, saved_and_counted

ESCAPES = "(?:%[0-9A-Fa-f]{2})+"


def plain_form(page: Column) -> Column:
    """The id with valid runs of escapes decoded, once."""

    def decoded(run: Column) -> Column:
        spelled = F.unhex(F.replace(run, F.lit("%"), F.lit(""))).cast("string")
        return F.coalesce(F.try_validate_utf8(spelled), run)

    gaps, runs = F.split(page, ESCAPES), F.regexp_extract_all(page, F.lit(ESCAPES), F.lit(0))
    parts = F.flatten(F.zip_with(gaps, runs, lambda gap, run: F.array(gap, decoded(run))))
    return F.when(F.contains(page, F.lit("%")), F.array_join(parts, "")).otherwise(page)


def page_spellings(edges: DataFrame) -> DataFrame:
    """``(id, spellings, link_rows)``: plain forms that several ids of the edges share.

    ``link_rows`` counts the edge rows with any of the spellings at either end,
    each once.  Rows are summed by id before any id is listed, so only the
    spellings themselves meet in one group.
    """
    ends = edges.select("src", "dst", plain_form(F.col("src")).alias("from"), plain_form(F.col("dst")).alias("to"))
    other = (F.col("from") != F.col("to")).cast("long")
    names = ends.select(F.inline(F.array(
        F.struct(F.col("from").alias("id"), F.col("src").alias("spelling"), F.lit(1).cast("long").alias("rows")),
        F.struct(F.col("to").alias("id"), F.col("dst").alias("spelling"), other.alias("rows")),
    )))
    return (
        names.groupBy("id", "spelling").agg(F.sum("rows").alias("rows"))
        .groupBy("id").agg(F.sort_array(F.collect_list("spelling")).alias("spellings"), F.sum("rows").alias("link_rows"))
        .where(F.size("spellings") > 1)
    )


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """``(id, final_id, in_loop)`` for every ``src`` that redirects to another page.

    Of several targets the smallest counts; a page's redirect to itself doesn't.
    A chain ends at a page without redirect.  One that runs into a loop ends at
    the smallest id on the loop.
    """
    first = redirects.where("src != dst").groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("next"))
    # `low`: the smallest id among those passed so far, the page itself included, `next` not
    paths, pages = saved_and_counted(first.select("id", "next", F.col("id").alias("low"), F.lit(True).alias("open")), "redirects")
    left, taken = pages, 1

    def further(paths: DataFrame) -> DataFrame:
        ahead = paths.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("low").alias("lower"), F.lit(True).alias("goes_on"))
        return paths.join(ahead, "next", "left").select(
            "id", F.coalesce("after", "next").alias("next"), F.least("low", "lower").alias("low"), F.col("goes_on").isNotNull().alias("open")
        )

    before = None
    while left and left != before:  # a round in which no path ends leaves only paths into loops
        before = left
        paths, left = saved_and_counted(further(paths), "redirects", F.col("open"))
        taken *= 2
    ended = paths.where("not open").select("id", F.col("next").alias("final_id"), F.lit(False).alias("in_loop"))
    if not left:
        return ended
    loops = paths.where("open")
    while taken < left:  # until every path has reached its loop and gone around it
        loops = saved(further(loops), "redirects")
        taken *= 2
    around = loops.select(F.col("id").alias("next"), F.col("low").alias("final_id"))
    return ended.unionByName(loops.join(around, "next").select("id", "final_id", F.lit(True).alias("in_loop")))
