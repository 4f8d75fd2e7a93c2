"""Named queries over a folder of tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write files put them in a fresh folder under :func:`linkrank.session.output_root`.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import aliases, approx, communities, components, cycles, graph, hubs, lines, mirrors, propagate, related, snapshots, validate
from linkrank.operators.ranking import CONSERVE, LAGGED, PreparedGraph, RankOptions, rank_pages, rank_prepared
from linkrank.operators.topk import RANK_TIE, top_k_per_group
from linkrank.plans import ingest, jobs
from linkrank.session import new_run_dir, output_root, saved
from linkrank.sources import tables
from linkrank.sources.sinks import publish_table, read_published, read_single_csv, write_single_csv

OLDER_RUN = "2026-02-run"
NEWER_RUN = "2026-03-run"
PUBLISHED_RUN = "2026-04-run"


def _out(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)


def _edge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned upstream edge list: rows with two non-empty ids."""
    return lines.drop_empty_endpoints(tables.read_link_edges(spark, folder))


def _dump_edges(spark: SparkSession, folder: str, cleaning: str = lines.SCRUB) -> DataFrame:
    return jobs.dump_edges(tables.read_link_lines(spark, folder), cleaning)


def _graph_and_ranks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The edge graph and the ranks ``(id, rank)`` of the newer stored run."""
    stored = tables.read_page_ranks(spark, folder).where(F.col("snapshot") == NEWER_RUN)
    return _edge_graph(spark, folder), stored.select(F.col("page").alias("id"), "rank")


# Reading and parsing dump lines

def scan_lines(spark, folder):
    """Every loaded line with its provenance, exactly as stored."""
    return tables.read_link_lines(spark, folder).select("line_id", "file_name", "line_no", "value")


def dedupe_redelivered_lines(spark, folder):
    """One row per (file_name, line_no): the latest delivered copy."""
    return lines.dedupe_redelivered_lines(tables.read_link_lines(spark, folder))


def endpoints_scrub(spark, folder):
    return lines.endpoints_scrub(tables.read_link_lines(spark, folder))


def endpoints_strip(spark, folder):
    return lines.endpoints_strip(tables.read_link_lines(spark, folder))


def drop_short_lines(spark, folder):
    return lines.drop_short_lines(tables.read_link_lines(spark, folder)).select("line_id", "value")


def extract_edges_scrub(spark, folder):
    return lines.extract_edges_scrub(tables.read_link_lines(spark, folder))


def extract_edges_strip(spark, folder):
    return lines.extract_edges_strip(tables.read_link_lines(spark, folder))


def cleaning_mode_diff(spark, folder):
    return lines.cleaning_mode_diff(tables.read_link_lines(spark, folder))


def bad_line_rate_by_file(spark, folder):
    return lines.bad_line_rate_by_file(tables.read_link_lines(spark, folder))


def quarantine_bad_lines(spark, folder):
    """Lines without an edge, written as a table of their own."""
    target = _out(spark, "quarantine_bad_lines")
    publish_table(lines.quarantine_bad_lines(tables.read_link_lines(spark, folder)), target)
    return read_published(spark, target)


# Graph structure of the upstream edge list

def drop_empty_endpoints(spark, folder):
    return _edge_graph(spark, folder)


def vertices(spark, folder):
    return graph.vertices(_edge_graph(spark, folder))


def vertex_count(spark, folder):
    return graph.vertex_count(_edge_graph(spark, folder))


def distinct_edges(spark, folder):
    return graph.distinct_edges(_edge_graph(spark, folder))


def out_degrees(spark, folder):
    return graph.out_degrees(_edge_graph(spark, folder))


def adjacency_lists(spark, folder):
    return graph.adjacency_lists(_edge_graph(spark, folder))


def complete_adjacency(spark, folder):
    return graph.complete_adjacency(_edge_graph(spark, folder))


def sink_vertices(spark, folder):
    return graph.sink_vertices(_edge_graph(spark, folder))


def repeated_edges(spark, folder):
    return graph.repeated_edges(_edge_graph(spark, folder))


def validate_link_edges(spark, folder):
    """Reason counts; rows with a null or empty id are also written aside."""
    edges = tables.read_link_edges(spark, folder)
    validate.rejected_edges(edges).write.mode("overwrite").parquet(
        _out(spark, "validate_link_edges")
    )
    return validate.validate_link_edges(edges)


# Graph structure of the dump

def top_in_degree(spark, folder):
    degrees = graph.in_degrees(_dump_edges(spark, folder))
    return top_k_per_group(degrees, [], 10, "in_degree", "id").select(
        "position", "id", "in_degree"
    )


def graph_summary(spark, folder):
    return graph.graph_summary(_dump_edges(spark, folder))


def approx_vertex_count(spark, folder):
    return approx.approx_vertex_count(_dump_edges(spark, folder))


def approx_heavy_targets(spark, folder):
    return approx.approx_heavy_targets(_dump_edges(spark, folder))


def approx_distinct_pages_by_language(spark, folder):
    edges = jobs.language_edges(
        tables.read_link_lines(spark, folder), tables.read_dump_manifest(spark, folder)
    )
    return approx.approx_distinct_pages_by_group(edges, "lang")


def validate_dump_manifest(spark, folder):
    """Per-file delivery report, also written as a table."""
    report = validate.validate_dump_manifest(
        tables.read_dump_manifest(spark, folder), tables.read_link_lines(spark, folder)
    )
    target = _out(spark, "validate_dump_manifest")
    report.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# One ranking round, step by step, from the newer stored run

def init_ranks(spark, folder):
    return propagate.init_ranks(_edge_graph(spark, folder))


def ranks_with_degree(spark, folder):
    return propagate.ranks_with_degree(*_graph_and_ranks(spark, folder))


def edge_contributions(spark, folder):
    return propagate.edge_contributions(*_graph_and_ranks(spark, folder))


def adjacency_contributions(spark, folder):
    edges, ranks = _graph_and_ranks(spark, folder)
    return propagate.edge_contributions(graph.distinct_edges(edges), ranks)


def sum_contributions(spark, folder):
    return propagate.sum_contributions(edge_contributions(spark, folder))


def received_mass(spark, folder):
    return propagate.received_mass(edge_contributions(spark, folder))


def dangling_mass(spark, folder):
    return propagate.dangling_mass(received_mass(spark, folder))


def mass_deficit(spark, folder):
    return propagate.mass_deficit(*_graph_and_ranks(spark, folder))


def damped_update(spark, folder):
    return propagate.damped_update(received_mass(spark, folder))


# Ranking the edge graph

def _rank(spark, folder, **options) -> DataFrame:
    return rank_pages(_edge_graph(spark, folder), RankOptions(**options)).ranks


def link_rank_conserve(spark, folder):
    return _rank(spark, folder)


def link_rank_lagged(spark, folder):
    return _rank(spark, folder, dedup=True, dangling=LAGGED)


def link_rank_conserve_dedup(spark, folder):
    return _rank(spark, folder, dedup=True, dangling=CONSERVE)


def link_rank_lagged_multigraph(spark, folder):
    return _rank(spark, folder, dedup=False, dangling=LAGGED)


def link_rank_all_modes(spark, folder):
    """Each page's rank under every combination of the options; a graph serves both dangling rules."""
    parts = []
    for dedup in (False, True):
        run_dir = new_run_dir(spark, "all-modes")
        prepared = PreparedGraph(_edge_graph(spark, folder), RankOptions(dedup=dedup), run_dir)
        for dangling in (CONSERVE, LAGGED):
            options = RankOptions(dedup=dedup, dangling=dangling)
            ranks = rank_prepared(prepared, options, os.path.join(run_dir, dangling)).ranks
            parts.append(ranks.select(F.lit(dedup).alias("dedup"), F.lit(dangling).alias("dangling"), "id", "rank"))
        prepared.release()
    return reduce(DataFrame.unionByName, parts)


def link_rank_to_convergence(spark, folder):
    result = rank_pages(_edge_graph(spark, folder), RankOptions(tolerance=1e-10))
    return result.ranks.select("id", "rank", F.lit(result.rounds).cast("int").alias("rounds"))


def rank_convergence_trace(spark, folder):
    """Per-round total rank and movement of the converging ranking.

    One row per round of the run that stops once no rank moves by more than
    1e-10 relative: ``iteration, total_rank, l1_change,
    max_relative_change``.  Used to choose a tolerance or a round count.
    """
    result = rank_pages(_edge_graph(spark, folder), RankOptions(tolerance=1e-10, record_changes=True))
    return result.changes


def rank_trace(spark, folder):
    result = rank_pages(
        _edge_graph(spark, folder), RankOptions(dedup=True, dangling=LAGGED, trace_k=5)
    )
    return result.trace.select("iteration", "position", "id", "rank")


def rank_edge_table(spark, folder):
    return jobs.rank_edge_table(tables.read_link_edges(spark, folder), _out(spark, "rank_edge_table"))


# Whole jobs over the dump

def rank_link_dump(spark, folder):
    return jobs.rank_link_dump(
        tables.read_link_lines(spark, folder).select(*lines.LINE_KEY, "line_id", "loaded_at", "value"),
        _out(spark, "rank_link_dump"),
    )


def rank_link_dump_strip(spark, folder):
    return jobs.rank_link_dump_strip(
        tables.read_link_lines(spark, folder), _out(spark, "rank_link_dump_strip")
    )


def rank_link_dump_full(spark, folder):
    return jobs.rank_link_dump_full(
        tables.read_link_lines(spark, folder), _out(spark, "rank_link_dump_full")
    )


def rank_link_dump_lagged_full(spark, folder):
    return jobs.rank_link_dump_full(
        tables.read_link_lines(spark, folder), _out(spark, "rank_link_dump_lagged_full"),
        cleaning=lines.STRIP, dedup=True, dangling=LAGGED, id_name="page",
    )


def graph_center(spark, folder):
    ranks = jobs.rank_edges(_dump_edges(spark, folder))
    return top_k_per_group(ranks, [], 1, tie=RANK_TIE).select("id", "rank")


def rank_checked_dump(spark, folder):
    """Ranks from the files that pass the delivery check alone."""
    return jobs.rank_checked_dump(
        tables.read_link_lines(spark, folder), tables.read_dump_manifest(spark, folder), _out(spark, "rank_checked_dump")
    )


def connected_components(spark, folder):
    """Islands of the dump's link graph: each page's component, by its smallest id, and the component's size."""
    edges = _dump_edges(spark, folder).select("src", "dst")
    pages = saved(components.component_of_pages(edges), "islands")
    sizes = pages.groupBy("component").agg(F.count("*").alias("size"))
    return pages.join(sizes, "component").select("id", "component", "size")


def link_cycles(spark, folder):
    """Groups of pages within which a reader can click from any page to any other and back."""
    return cycles.link_cycles(saved(_dump_edges(spark, folder).select("src", "dst"), "cycles"))


def page_communities(spark, folder):
    """Sets of pages that link far more among themselves than to the rest."""
    return communities.page_communities(saved(_dump_edges(spark, folder).select("src", "dst"), "communities"))


def page_spellings(spark, folder):
    """Pages whose links are split over several spellings of one id."""
    return aliases.page_spellings(_dump_edges(spark, folder))


def resolve_redirects(spark, folder):
    """Where the redirects of each redirecting page finally lead."""
    edges = jobs.named_edges(tables.read_link_lines(spark, folder))
    return aliases.resolve_redirects(edges.where("redirects"))


def rank_resolved_dump(spark, folder):
    """Ranks of real pages, their spellings and redirects merged."""
    return jobs.rank_resolved_dump(tables.read_link_lines(spark, folder), _out(spark, "rank_resolved_dump"))


def related_pages(spark, folder):
    """The ten pages most closely related to each of the ten leaders."""
    edges = saved(_dump_edges(spark, folder).select("src", "dst"), "related")
    return related.related_pages(edges, top_k_per_group(jobs.rank_edges(edges), [], 10, tie=RANK_TIE))


def leader_backers(spark, folder):
    """The five pages that give each of the ten leaders most of its rank."""
    return related.leader_backers(_dump_edges(spark, folder))


def hubs_and_authorities(spark, folder):
    """Each page's scores as a good list and as a page that good lists point to."""
    return hubs.hubs_and_authorities(_dump_edges(spark, folder))


def mirror_pages(spark, folder):
    """Groups of pages with nearly the same outgoing links."""
    return mirrors.mirror_pages(_dump_edges(spark, folder))


def number_link_graph(spark, folder):
    """The link graph with dense numbers for page ids."""
    return jobs.number_link_graph(tables.read_link_lines(spark, folder), _out(spark, "number_link_graph"))


def load_statements(spark, folder):
    """The dump's statements with predicates, literals, languages and graphs."""
    return jobs.load_statements(tables.read_link_lines(spark, folder), _out(spark, "load_statements"))


def backfill_rank_history(spark, folder):
    """Ranks of all pages at the end of each week."""
    return jobs.backfill_rank_history(tables.read_link_lines(spark, folder), _out(spark, "backfill_rank_history"))


def update_ranks(spark, folder):
    """Converged ranks before and after the newest dump file."""
    return jobs.update_ranks(tables.read_link_lines(spark, folder), _out(spark, "update_ranks"))


def compare_dump_modes(spark, folder):
    return jobs.compare_dump_modes(tables.read_link_lines(spark, folder))


def resume_ranking_after_stop(spark, folder):
    return jobs.rank_with_restart(_dump_edges(spark, folder), _out(spark, "resume_ranking"))


def ingest_link_files(spark, folder):
    return ingest.ingest_link_files(
        tables.read_link_lines(spark, folder), _out(spark, "ingest_link_files")
    )


def link_rank_by_language(spark, folder):
    return jobs.link_rank_by_language(
        tables.read_link_lines(spark, folder), tables.read_dump_manifest(spark, folder)
    )


def top_k_by_language(spark, folder):
    return jobs.top_k_by_language(
        tables.read_link_lines(spark, folder), tables.read_dump_manifest(spark, folder)
    )


# Stored rank vectors

def top_k(spark, folder):
    return snapshots.stored_top_k(tables.read_page_ranks(spark, folder), NEWER_RUN)


def leaderboard(spark, folder):
    return snapshots.snapshot_leaderboards(tables.read_page_ranks(spark, folder))


def export_csv(spark, folder):
    board = snapshots.stored_top_k(tables.read_page_ranks(spark, folder), NEWER_RUN)
    target = _out(spark, "export_csv")
    write_single_csv(board, target)
    return read_single_csv(spark, target, "id STRING, rank DOUBLE")


def compare_rankings(spark, folder):
    history = tables.read_page_ranks(spark, folder)
    a = snapshots.snapshot_ranks(history, OLDER_RUN, keep_null=True)
    b = snapshots.snapshot_ranks(history, NEWER_RUN, keep_null=True)
    return snapshots.compare_rankings(a, b)


def rank_movers(spark, folder):
    history = tables.read_page_ranks(spark, folder)
    return snapshots.rank_movers(
        snapshots.snapshot_ranks(history, OLDER_RUN), snapshots.snapshot_ranks(history, NEWER_RUN)
    )


def top_k_overlap(spark, folder):
    boards = snapshots.snapshot_leaderboards(tables.read_page_ranks(spark, folder))
    return snapshots.top_k_overlap(
        boards.where(F.col("snapshot") == OLDER_RUN), boards.where(F.col("snapshot") == NEWER_RUN)
    )


def validate_rank_snapshot(spark, folder):
    return snapshots.validate_rank_snapshot(tables.read_page_ranks(spark, folder))


def approx_rank_percentiles(spark, folder):
    ranks = snapshots.snapshot_ranks(tables.read_page_ranks(spark, folder))
    return approx.approx_percentiles(ranks, "snapshot")


def merge_rank_snapshot(spark, folder):
    history = tables.read_page_ranks(spark, folder)
    table_dir = _out(spark, "merge_rank_snapshot")
    jobs.seed_rank_table(spark, table_dir, history, OLDER_RUN)
    newer = snapshots.snapshot_ranks(history, NEWER_RUN).select("id", "rank")
    return jobs.merge_rank_snapshot(spark, table_dir, newer, NEWER_RUN)


def publish_rank_snapshot(spark, folder):
    history_dir = _out(spark, "rank_history")
    jobs.write_history(tables.read_page_ranks(spark, folder), history_dir)
    ranks = jobs.rank_edges(_edge_graph(spark, folder))
    when = datetime.now(timezone.utc).replace(microsecond=0)
    return jobs.publish_rank_snapshot(history_dir, ranks, PUBLISHED_RUN, when)
