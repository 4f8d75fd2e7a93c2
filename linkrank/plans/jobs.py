"""Whole jobs: from dump lines or an edge table to ranks, boards and files.

Each job takes DataFrames and target paths and returns a DataFrame of what
it produced.  The standard job reads the dump, keeps the latest copy of each
re-delivered line, extracts edges with the ``scrub`` cleaning, ranks every
page ten conserving rounds and writes the top ten as CSV.  The alternative
job uses the ``strip`` cleaning, collapses repeated links and lags the
dangling mass, and writes ``page,rank``.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import scrub, token
from linkrank.operators.aliases import plain_form, resolve_redirects
from linkrank.operators.lines import (
    SCRUB, STRIP, dedupe_redelivered_lines, drop_empty_endpoints, edges_over_time, extract_edges, quarantine_bad_lines, text_dump_edges,
)
from linkrank.operators.numbering import number_edges, number_pages
from linkrank.operators.ranking import CONSERVE, LAGGED, RankOptions, rank_pages
from linkrank.operators.snapshots import snapshot_ranks
from linkrank.operators.statements import read_statements, statements
from linkrank.operators.topk import RANK_TIE, top_k_per_group
from linkrank.operators.validate import admitted_lines, refused_files, validate_dump_manifest
from linkrank.session import saved
from linkrank.sources.dumps import scan_text_dump
from linkrank.sources.sinks import child_folders, publish_table, read_published, write_single_csv


def dump_edges(lines: DataFrame, cleaning: str = SCRUB, keep: tuple[str, ...] = ()) -> DataFrame:
    """Edges of the latest copy of every dump line under a cleaning mode."""
    return extract_edges(lines, cleaning, dedupe=True, keep=keep)


#: Predicate of a line that redirects its first page to its second.
REDIRECTS_TO = "<http://kb.example/ontology/redirectsTo>"


def named_edges(lines: DataFrame, redirect: str = REDIRECTS_TO) -> DataFrame:
    """``(src, dst, redirects)`` of the latest copy of every dump line, ids in plain form."""
    edges = dump_edges(lines.withColumn("redirects", F.coalesce(token("value", 2) == redirect, F.lit(False))), keep=("redirects",))
    return edges.select(plain_form(F.col("src")).alias("src"), plain_form(F.col("dst")).alias("dst"), "redirects")


def rank_resolved_dump(lines: DataFrame, table_dir: str, redirect: str = REDIRECTS_TO) -> DataFrame:
    """Rank real pages, ``(id, rank)``: links to another spelling or an old name of a page count for it.

    The full rank vector is published at ``table_dir``.
    """
    edges = saved(named_edges(lines, redirect), "named-edges")
    final = saved(resolve_redirects(edges.where("redirects")).select("id", "final_id"), "redirects")
    links = edges.where("not redirects").select("src", "dst")
    for end in ("src", "dst"):
        links = links.join(final.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("final_id", end)).drop("final_id")
    publish_table(rank_edges(links), table_dir)
    return read_published(lines.sparkSession, table_dir)


def rank_edges(edges: DataFrame, dedup: bool = False, dangling: str = CONSERVE,
               iterations: int = 10, damping: float = 0.85, **options) -> DataFrame:
    """``(id, rank)`` of every page of an edge table."""
    opts = RankOptions(iterations=iterations, damping=damping, dedup=dedup,
                       dangling=dangling, **options)
    return rank_pages(edges.select("src", "dst"), opts).ranks


def leaders_to_csv(ranks: DataFrame, output_path: str, k: int = 10,
                   id_header: str = "id") -> DataFrame:
    """Write the top k of ``ranks(id, rank)`` as one CSV file and return them.

    The returned rows carry ``position`` as well; the file holds
    ``<id_header>,rank`` in board order.
    """
    board = top_k_per_group(ranks, [], k, tie=RANK_TIE).select(
        "position", F.col("id").alias(id_header), "rank"
    )
    write_single_csv(board.orderBy("position").select(id_header, "rank"), output_path)
    return board


def rank_link_dump(lines: DataFrame, output_path: str, cleaning: str = SCRUB,
                   dedup: bool = False, dangling: str = CONSERVE, id_header: str = "id",
                   k: int = 10, **options) -> DataFrame:
    """The whole job: dump lines to the top-k CSV; returns ``(position, <id_header>, rank)``."""
    ranks = rank_edges(dump_edges(lines, cleaning), dedup=dedup, dangling=dangling, **options)
    return leaders_to_csv(ranks, output_path, k, id_header)


def rank_text_dump(spark: SparkSession, paths: str | list[str], output_path: str,
                   cleaning: str = SCRUB, dedup: bool = False, dangling: str = CONSERVE,
                   id_header: str = "id", k: int = 10, **options) -> DataFrame:
    """The whole job straight from raw text dump files (plain, ``.gz``, ``.bz2``).

    Files are read with a declared one-column schema; every line counts once.
    Returns ``(position, <id_header>, rank)`` and writes the top-k CSV.
    """
    edges = text_dump_edges(scan_text_dump(spark, paths), cleaning)
    ranks = rank_edges(edges, dedup=dedup, dangling=dangling, **options)
    return leaders_to_csv(ranks, output_path, k, id_header)


def rank_link_dump_strip(lines: DataFrame, output_path: str, k: int = 10, **options) -> DataFrame:
    """The alternative job: strip cleaning, distinct links, lagged sink mass, ``page,rank``."""
    return rank_link_dump(lines, output_path, cleaning=STRIP, dedup=True, dangling=LAGGED,
                          id_header="page", k=k, **options)


def rank_link_dump_full(lines: DataFrame, table_dir: str, cleaning: str = SCRUB,
                        dedup: bool = False, dangling: str = CONSERVE, id_name: str = "id",
                        **options) -> DataFrame:
    """Full rank vector of the dump, published atomically at ``table_dir``."""
    spark = lines.sparkSession
    ranks = rank_edges(dump_edges(lines, cleaning), dedup=dedup, dangling=dangling, **options)
    publish_table(ranks.select(F.col("id").alias(id_name), "rank"), table_dir)
    return read_published(spark, table_dir)


def newest_file(lines: DataFrame) -> DataFrame:
    """``(file_name)`` of the file that began to arrive last; of several, the last by name."""
    arrived = lines.groupBy("file_name").agg(F.min("loaded_at").alias("since"))
    return arrived.agg(F.max(F.struct("since", "file_name")).alias("last")).select("last.file_name")


def update_ranks(lines: DataFrame, table_dir: str, tolerance: float = 1e-7) -> DataFrame:
    """Bring the converged ranks at ``table_dir`` up to date with the newest dump file: ``(id, rank_before, rank)``.

    The table holds the ranks of all other files; where there is none yet, they
    are ranked first.  The new run starts from these ranks, so it takes only the
    rounds that the new links call for, and replaces the table in one step.
    """
    spark, opts = lines.sparkSession, RankOptions(tolerance=tolerance)
    newest = [r["file_name"] for r in newest_file(lines).collect()]  # one row
    edges = saved(dump_edges(lines).select("file_name", "src", "dst"), "update-ranks")
    before = read_published(spark, table_dir)
    if before is None:
        publish_table(rank_pages(edges.where(~F.col("file_name").isin(newest)), opts).ranks, table_dir)
        before = read_published(spark, table_dir)
    publish_table(rank_pages(edges, opts, start=before).ranks, table_dir)
    after = read_published(spark, table_dir)
    return after.join(before.select("id", F.col("rank").alias("rank_before")), "id", "left").select("id", "rank_before", "rank")


def rank_edge_table(edges: DataFrame, output_path: str, k: int = 10, **options) -> DataFrame:
    """Clean an upstream edge list, rank it, write the top k as ``id,rank`` CSV."""
    ranks = rank_edges(drop_empty_endpoints(edges), **options)
    return leaders_to_csv(ranks, output_path, k, "id")


def rank_with_restart(edges: DataFrame, run_dir: str, iterations: int = 10,
                      **options) -> DataFrame:
    """Conserving ranks that survive a stop: each round is saved in ``run_dir``.

    Calling again with the same ``run_dir`` continues after the last saved
    round; a run stopped after round k and restarted gives the same ranks as
    one that ran through, with every round applied exactly once.
    """
    opts = RankOptions(iterations=iterations, **options)
    return rank_pages(edges.select("src", "dst"), opts, run_dir=run_dir, resume=True).ranks


def language_edges(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Default-cleaned edges with the language of their file; unknown files dropped."""
    edges = dump_edges(lines)
    langs = manifest.select("file_name", "lang").dropDuplicates(["file_name"])
    return edges.join(langs, "file_name", "inner").select("lang", "src", "dst")


def link_rank_by_language(lines: DataFrame, manifest: DataFrame, **options) -> DataFrame:
    """``(lang, id, rank)``: each language edition's own graph ranked separately."""
    opts = RankOptions(group_cols=("lang",), **options)
    return rank_pages(language_edges(lines, manifest), opts).ranks


def top_k_by_language(lines: DataFrame, manifest: DataFrame, k: int = 10) -> DataFrame:
    """``(lang, position, id, rank)``: the k leaders of every language edition."""
    ranks = link_rank_by_language(lines, manifest)
    return top_k_per_group(ranks, ["lang"], k, tie=RANK_TIE).select("lang", "position", "id", "rank")


def compare_dump_modes(lines: DataFrame) -> DataFrame:
    """Default against alternative job, page by page: ``(id, rank_a, rank_b, ratio)``."""
    # Ids without any bracket are those trimmed at their ends without the rest, so both jobs take the same edges.
    edges = saved(dump_edges(lines, STRIP).select("src", "dst"), "dump-modes")
    scrubbed = drop_empty_endpoints(edges.select(scrub(F.col("src")).alias("src"), scrub(F.col("dst")).alias("dst")))
    a = rank_edges(scrubbed).select("id", F.col("rank").alias("rank_a"))
    b = rank_edges(edges, dedup=True, dangling=LAGGED).select(
        "id", F.col("rank").alias("rank_b")
    )
    return a.join(b, "id", "full").select(
        "id", "rank_a", "rank_b", (F.col("rank_b") / F.col("rank_a")).alias("ratio")
    )


def merge_rank_snapshot(spark: SparkSession, table_dir: str, newer: DataFrame,
                        newer_name: str) -> DataFrame:
    """Upsert a newer run's ``(id, rank)`` into the rank table at ``table_dir``.

    The table holds ``(page, rank, snapshot)``.  Pages of the newer run take
    its rank and name; pages it lacks keep their row untouched.  The merged
    version replaces the table atomically, and merging the same run again
    changes nothing.
    """
    current = read_published(spark, table_dir)
    fresh = newer.select(F.col("id").alias("page"), F.col("rank").alias("_new"))
    merged = current.join(fresh, "page", "full").select(
        "page",
        F.coalesce("_new", "rank").alias("rank"),
        F.when(F.col("_new").isNotNull(), F.lit(newer_name))
        .otherwise(F.col("snapshot"))
        .alias("snapshot"),
    )
    publish_table(merged, table_dir)
    return read_published(spark, table_dir)


def seed_rank_table(spark: SparkSession, table_dir: str, history: DataFrame,
                    snapshot: str) -> DataFrame:
    """Publish one stored run as the current rank table ``(page, rank, snapshot)``."""
    ranks = snapshot_ranks(history, snapshot).select(
        F.col("id").alias("page"), "rank", "snapshot"
    )
    publish_table(ranks, table_dir)
    return read_published(spark, table_dir)


def publish_rank_snapshot(history_dir: str, ranks: DataFrame, snapshot: str,
                          computed_at: datetime | None = None) -> DataFrame:
    """Replace the rows of run ``snapshot`` in the history table at ``history_dir``.

    Every run of the history is a published table of its own, so this one is
    replaced in one step and the others aren't touched.
    """
    when = computed_at or datetime.now(timezone.utc).replace(microsecond=0)
    rows = ranks.select(
        F.lit(snapshot).alias("snapshot"), F.col("id").alias("page"), "rank", F.lit(when).cast("timestamp").alias("computed_at")
    )
    publish_table(rows, os.path.join(history_dir, quote(snapshot, safe="")))
    return read_history(ranks.sparkSession, history_dir)


def write_history(history: DataFrame, history_dir: str) -> None:
    """Store a rank history, run by run."""
    for row in history.select("snapshot").distinct().collect():  # one for each ranking run
        run = history.where(F.col("snapshot").eqNullSafe(row["snapshot"])).select("snapshot", "page", "rank", "computed_at")
        publish_table(run, os.path.join(history_dir, quote(row["snapshot"] or "", safe="")))


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """``(snapshot, page, rank, computed_at)`` of every run under ``history_dir``."""
    runs = [read_published(spark, os.path.join(history_dir, name)) for name in child_folders(spark, history_dir)]
    return reduce(DataFrame.unionByName, [r for r in runs if r is not None])


def rank_checked_dump(lines: DataFrame, manifest: DataFrame, target_dir: str) -> DataFrame:
    """Rank the pages of those dump files that pass the delivery check: ``(id, rank)``.

    Under ``target_dir`` it publishes ``ranks``, ``refused`` (the other files with
    their status) and ``quarantine`` (admitted lines without an edge).
    """
    spark = lines.sparkSession
    admitted = admitted_lines(lines, manifest)
    publish_table(refused_files(validate_dump_manifest(manifest, lines)), os.path.join(target_dir, "refused"))
    publish_table(quarantine_bad_lines(admitted), os.path.join(target_dir, "quarantine"))
    publish_table(rank_edges(dump_edges(admitted)), os.path.join(target_dir, "ranks"))
    return read_published(spark, os.path.join(target_dir, "ranks"))


#: Monday, in UTC, of the week in which a line was loaded; 1970-01-05 was a Monday.
WEEK = "date_add(date'1970-01-05', cast(floor((unix_seconds(loaded_at) - 345600) / 604800) as int) * 7)"


def backfill_rank_history(lines: DataFrame, table_dir: str, **options) -> DataFrame:
    """``(week, id, rank)``: the ranks at the end of each week in which lines were loaded.

    All weeks are ranked in one loop, each over the lines as they stood then.  The
    history at ``table_dir`` is replaced as a whole, so a second run repeats nothing.
    """
    week = F.expr(WEEK)
    weeks = sorted(r["week"] for r in lines.where("loaded_at is not null").select(week.alias("week")).distinct().collect())  # one row a week
    known = F.array(*map(F.lit, weeks)).cast("array<date>")
    holds = F.filter(known, lambda w: (w >= F.col("since")) & (F.col("until").isNull() | (w < F.col("until"))))
    edges = edges_over_time(lines, week).select(F.explode(holds).alias("week"), "src", "dst")
    publish_table(rank_pages(edges, RankOptions(group_cols=("week",), **options)).ranks.select("week", "id", "rank"), table_dir)
    return read_published(lines.sparkSession, table_dir)


def number_link_graph(lines: DataFrame, target_dir: str) -> DataFrame:
    """``(src_no, dst_no, links)``: the link graph with numbers for page ids.

    Under ``target_dir`` it publishes these ``edges`` and the ``pages`` ``(id, page_no)``.
    """
    spark = lines.sparkSession
    edges = saved(dump_edges(lines).select("src", "dst"), "page-numbers")
    publish_table(number_pages(edges), os.path.join(target_dir, "pages"))
    publish_table(number_edges(edges, read_published(spark, os.path.join(target_dir, "pages"))), os.path.join(target_dir, "edges"))
    return read_published(spark, os.path.join(target_dir, "edges"))


def load_statements(lines: DataFrame, target_dir: str) -> DataFrame:
    """Every statement of the dump with all its parts.

    Under ``target_dir`` it publishes ``statements`` and ``quarantine``, the lines
    that are neither a statement, blank nor a comment.
    """
    read = saved(read_statements(dedupe_redelivered_lines(lines)), "statements")
    publish_table(statements(read), os.path.join(target_dir, "statements"))
    publish_table(read.where("not valid").drop("statement", "valid"), os.path.join(target_dir, "quarantine"))
    return read_published(lines.sparkSession, os.path.join(target_dir, "statements"))
