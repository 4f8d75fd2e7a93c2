"""Files written by the jobs, restarts and incremental loads."""

import datetime as dt
import bz2
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.ranking import RankOptions, rank_pages
from linkrank.plans import ingest, jobs
from linkrank.sources.dumps import scan_text_dump, scan_text_dump_with_file
from linkrank.sources.sinks import publish_table, read_published, read_single_csv, write_single_csv, write_version

from small_graphs import edge_df, ranks_of

T = dt.datetime(2026, 3, 1)
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"


def _dump(spark):
    # Made-up dump: ids with a comma and a quote, a repeated link, a re-delivery.
    values = [
        '<a,1> <p> <b"q> .', "<b\"q> <p> <c> .", "<c> <p> <a,1> .", "<c> <p> <d> .",
        "<a,1> <p> <b\"q> .", "", "<e> <p>",
    ]
    rows = [(i + 1, "f1", i + 1, v, T) for i, v in enumerate(values)]
    rows.append((100, "f1", 1, values[0], T + dt.timedelta(days=3)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_csv_round_trip_and_overwrite(spark, scratch):
    target = os.path.join(scratch, "board")
    df = spark.createDataFrame([("x,y", 2.5), ('say "hi"', 1.0 / 3.0), ("line\nbreak", 0.1)], "id STRING, rank DOUBLE")
    write_single_csv(spark.createDataFrame([("old", 1.0)], "id STRING, rank DOUBLE"), target)
    write_single_csv(df, target)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,rank"
    back = read_single_csv(spark, target, "id STRING, rank DOUBLE").collect()
    assert [(r["id"], r["rank"]) for r in back] == [("x,y", 2.5), ('say "hi"', 1.0 / 3.0), ("line\nbreak", 0.1)]


def test_csv_keeps_odd_ids(spark, scratch):
    ids = [" lead", "trail ", "tab\t", "cr\r", "", "a", " "]
    write_single_csv(spark.createDataFrame([(i, 1.0) for i in ids], "id STRING, rank DOUBLE"), os.path.join(scratch, "ids"))
    back = read_single_csv(spark, os.path.join(scratch, "ids"), "id STRING, rank DOUBLE").collect()
    assert [r["id"] for r in back] == ids


def test_rank_link_dump_writes_ordered_board(spark, scratch):
    target = os.path.join(scratch, "out")
    board = jobs.rank_link_dump(_dump(spark), target).collect()
    assert [r["position"] for r in board] == list(range(1, len(board) + 1))
    assert len(board) == 4
    back = read_single_csv(spark, target, "id STRING, rank DOUBLE").collect()
    assert [(r["id"], r["rank"]) for r in back] == [(r["id"], r["rank"]) for r in board]
    strip = jobs.rank_link_dump_strip(_dump(spark), os.path.join(scratch, "alt")).collect()
    assert strip[0].asDict().keys() == {"position", "page", "rank"}
    with open(glob.glob(os.path.join(scratch, "alt", "part-*"))[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "page,rank"


def test_publish_table_switches_versions(spark, scratch):
    target = os.path.join(scratch, "table")
    publish_table(spark.createDataFrame([("a", 1.0)], "id STRING, rank DOUBLE"), target)
    publish_table(spark.createDataFrame([("b", 2.0), ("c", 3.0)], "id STRING, rank DOUBLE"), target)
    assert sorted(r["id"] for r in read_published(spark, target).collect()) == ["b", "c"]
    # a writer that stopped midway left an unmarked version
    broken = write_version(spark.range(1), target, 7)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert sorted(r["id"] for r in read_published(spark, target).collect()) == ["b", "c"]
    publish_table(read_published(spark, target).where("id = 'c'"), target)
    assert [r["id"] for r in read_published(spark, target).collect()] == ["c"]


def test_restart_gives_same_ranks(spark, scratch):
    edges = edge_df(spark, "ab ab ac bc ca cc cd ea")
    full = ranks_of(rank_pages(edges, RankOptions()).ranks)
    run_dir = os.path.join(scratch, "resumable")
    # Stop after round 4, then restart and finish.
    jobs.rank_with_restart(edges, run_dir, iterations=4)
    resumed = ranks_of(jobs.rank_with_restart(edges, run_dir, iterations=10))
    assert resumed == pytest.approx(full, rel=1e-12)
    again = ranks_of(jobs.rank_with_restart(edges, run_dir, iterations=10))
    assert again == pytest.approx(full, rel=1e-12)


def test_ingest_is_incremental_and_idempotent(spark, scratch):
    target = os.path.join(scratch, "ingest")
    first = _dump(spark)
    edges1 = sorted(tuple(r) for r in ingest.ingest_link_files(first, target).collect())
    edges2 = sorted(tuple(r) for r in ingest.ingest_link_files(first, target).collect())
    assert edges1 == edges2 and len(edges1) == 5
    more = first.unionByName(spark.createDataFrame([(200, "f2", 1, "<x> <p> <y> .", T)], LINES_SCHEMA))
    edges3 = ingest.ingest_link_files(more, target).collect()
    assert len(edges3) == 6
    assert ingest.read_quarantine(spark, target).count() == 2


def test_ingest_follows_redeliveries(spark, scratch):
    """A later copy may repair a line or break it; a rejected row is kept once."""
    target = os.path.join(scratch, "ingest")
    rows = [(1, "f", 1, "", T), (2, "f", 2, "<a> <p> <b> .", T), (3, "f", None, "<x> <p> <y> .", T), (4, "g", 1, "<g> <p> <h> .", T)]

    def load(rows):
        edges = ingest.ingest_link_files(spark.createDataFrame(rows, LINES_SCHEMA), target).collect()
        aside = ingest.read_quarantine(spark, target).collect()
        assert ingest.read_quarantine(spark, target, ingest.REJECTED).count() == 1
        return sorted((r["file_name"], r["line_no"]) for r in edges), [(r["file_name"], r["line_no"]) for r in aside]

    assert load(rows) == ([("f", 2), ("g", 1)], [("f", 1)])
    later = T + dt.timedelta(days=1)
    rows += [(5, "f", 1, "<c> <p> <d> .", later), (6, "f", 2, "<a>", later)]
    assert load(rows) == load(rows) == ([("f", 1), ("g", 1)], [("f", 2)])


def test_checked_dump_refuses_whole_files(spark, scratch):
    rows = [(1, "ok", 1, "<a> <p> <b> .", T), (2, "ok", 2, "", T), (3, "cut", 1, "<x> <p> <y> .", T), (4, "stray", 1, "<q> <p> <r> .", T)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    manifest = spark.createDataFrame([("ok", 2), ("cut", 2), ("absent", 1)], "file_name STRING, expected_lines BIGINT")
    assert ranks_of(jobs.rank_checked_dump(lines, manifest, scratch)).keys() == {"a", "b"}
    refused = {tuple(r) for r in read_published(spark, os.path.join(scratch, "refused")).collect()}
    assert refused == {("cut", "truncated"), ("stray", "unannounced"), ("absent", "missing")}
    assert read_published(spark, os.path.join(scratch, "quarantine")).count() == 1
    loaded = ingest.ingest_link_files(lines, os.path.join(scratch, "ingest"), manifest)
    assert {r["file_name"] for r in loaded.collect()} == {"ok"}


def test_modes_compared_page_by_page(spark):
    # without sinks, repeats or odd brackets both jobs rank alike; the repeat below sets them apart
    def lines(*values):
        return spark.createDataFrame([(i, "f", i, v, T) for i, v in enumerate(values)], LINES_SCHEMA)

    circle = ["<a> <p> <b> .", "<b> <p> <a> .", "<a> <p> <c> .", "<c> <p> <a> ."]
    assert [r["ratio"] for r in jobs.compare_dump_modes(lines(*circle)).collect()] == pytest.approx([1.0] * 3)
    ratios = {r["id"]: r["ratio"] for r in jobs.compare_dump_modes(lines(*circle, circle[0])).collect()}
    assert ratios["b"] < 1 < ratios["c"]


def test_text_dump_scan(spark, scratch):
    plain = os.path.join(scratch, "d1.nt")
    with open(plain, "w", encoding="utf-8") as fh:
        fh.write("<a> <p> <b> .\n<b> <p> <c> .\n")
    with gzip.open(os.path.join(scratch, "d2.nt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("<c> <p> <a> .\n")
    lines = scan_text_dump(spark, os.path.join(scratch, "d*.nt*"))
    assert lines.columns == ["value"] and lines.count() == 3
    files = {r["file_name"] for r in scan_text_dump_with_file(spark, os.path.join(scratch, "d*")).collect()}
    assert files == {"d1.nt", "d2.nt.gz"}


def test_text_dump_job_equals_loaded_dump_job(spark, scratch):
    # The same made-up lines as the loaded dump (its re-delivery repeats line 1
    # unchanged), spread over a plain, a gzip and a bzip2 file.
    values = [r["value"] for r in _dump(spark).where("line_id < 100").orderBy("line_no").collect()]
    folder = os.path.join(scratch, "text-dump")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.nt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(values[:3]) + "\n")
    with gzip.open(os.path.join(folder, "b.nt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(values[3:5]) + "\n")
    with bz2.open(os.path.join(folder, "c.nt.bz2"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(values[5:]) + "\n")
    got = jobs.rank_text_dump(spark, os.path.join(folder, "*"), os.path.join(scratch, "text-out")).collect()
    want = jobs.rank_link_dump(_dump(spark), os.path.join(scratch, "loaded-out")).collect()
    assert [(r["position"], r["id"]) for r in got] == [(r["position"], r["id"]) for r in want]
    assert [r["rank"] for r in got] == pytest.approx([r["rank"] for r in want], rel=1e-12)
    back = read_single_csv(spark, os.path.join(scratch, "text-out"), "id STRING, rank DOUBLE").collect()
    assert [(r["id"], r["rank"]) for r in back] == [(r["id"], r["rank"]) for r in got]


def test_history_publish_replaces_one_run(spark, scratch):
    history_dir = os.path.join(scratch, "history")
    history = spark.createDataFrame(
        [("r1", "a", 1.0, T), ("r1", "a", 1.0, T), ("r2", "b", 2.0, T)],
        "snapshot STRING, page STRING, rank DOUBLE, computed_at TIMESTAMP",
    )
    jobs.write_history(history, history_dir)
    ranks = spark.createDataFrame([("x", 0.5), ("y", 1.5)], "id STRING, rank DOUBLE")
    when = dt.datetime(2026, 4, 1)
    once = sorted(tuple(r) for r in jobs.publish_rank_snapshot(history_dir, ranks, "r2", when).collect())
    twice = sorted(tuple(r) for r in jobs.publish_rank_snapshot(history_dir, ranks, "r2", when).collect())
    assert once == twice
    assert [r for r in once if r[0] == "r1"] == [("r1", "a", 1.0, T), ("r1", "a", 1.0, T)]
    assert sorted(r[1] for r in once if r[0] == "r2") == ["x", "y"]


def test_merge_snapshot_twice_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "current")
    history = spark.createDataFrame(
        [("old", "a", 1.0, T), ("old", "b", 2.0, T), ("new", "b", 3.0, T), ("new", "c", None, T)],
        "snapshot STRING, page STRING, rank DOUBLE, computed_at TIMESTAMP",
    )
    jobs.seed_rank_table(spark, table, history, "old")
    newer = history.where("snapshot = 'new' AND rank IS NOT NULL").select(F.col("page").alias("id"), "rank")
    once = sorted(tuple(r) for r in jobs.merge_rank_snapshot(spark, table, newer, "new").collect())
    twice = sorted(tuple(r) for r in jobs.merge_rank_snapshot(spark, table, newer, "new").collect())
    assert once == twice == [("a", 1.0, "old"), ("b", 3.0, "new")]


def test_both_dump_modes_are_compared_over_edges_taken_once(spark, monkeypatch):
    # Made-up lines: brackets inside and around ids, an empty id, a short line, a line delivered again.
    values = ["<a> <p> <b> .", "<<a> <p> <c<d>> .", "<> <p> <b> .", "<b> <p>", "<b> <p> <a> ."]
    rows = [(i, "f1", i, v, T) for i, v in enumerate(values)] + [(9, "f1", 4, "<b> <p> <e> .", T + dt.timedelta(days=1))]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    a = ranks_of(jobs.rank_edges(jobs.dump_edges(lines)))
    b = ranks_of(jobs.rank_edges(jobs.dump_edges(lines, jobs.STRIP), dedup=True, dangling=jobs.LAGGED))
    real, modes = jobs.dump_edges, []
    monkeypatch.setattr(jobs, "dump_edges", lambda lines, cleaning=jobs.SCRUB: modes.append(cleaning) or real(lines, cleaning))
    got = {r["id"]: (r["rank_a"], r["rank_b"]) for r in jobs.compare_dump_modes(lines).collect()}
    assert set(got) == {"a", "b", "e", "cd", "c<d", ""} and len(modes) == 1
    for page, both in got.items():
        assert both == (pytest.approx(a[page]) if page in a else None, pytest.approx(b[page]) if page in b else None)
