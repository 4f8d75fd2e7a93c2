"""Physical plans: no Python in the hot path, no edge shuffle per round, pushdown."""

import os

from pyspark.sql import functions as F

from linkrank.operators import ranking as P
from linkrank.operators.lines import extract_edges_scrub
from linkrank.session import new_run_dir, saved
from linkrank.sources import tables

from small_graphs import edge_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_stays_in_the_jvm_and_reuses_edge_partitioning(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = edge_df(spark, "ab ab ac bc ca cc cd ea")
        graph = P.PreparedGraph(edges, P.RankOptions(), new_run_dir(spark, "plan"))
        plan = _plan(P.one_round(graph, graph.first_state(), F.lit(0.0), 0.85))
        graph.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    # The cached edges feed a join that can spill, neither shuffled nor sorted again.
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "weight" in line)
    join = max(i for i in range(scan) if "SortMergeJoin" in lines[i])
    assert not any("Exchange" in line or "Sort " in line for line in lines[join + 1 : scan])


def test_edges_lie_in_no_more_tasks_than_run_at_once(spark):
    graph = P.PreparedGraph(edge_df(spark, "ab bc ca"), P.RankOptions(), new_run_dir(spark, "plan"))
    tasks = graph.edges.select(F.spark_partition_id()).rdd.getNumPartitions()
    graph.release()
    assert tasks == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_of_a_line_are_sorted_only_after_the_shuffle(spark):
    columns = "file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP, line_id BIGINT"
    plan = _plan(extract_edges_scrub(spark.createDataFrame([("f", 1, "a p b", None, 1)], columns))).splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "Exchange" in line)
    assert any("Sort" in line for line in plan[:shuffle]) and not any("Sort" in line for line in plan[shuffle:])


def test_saved_tables_are_compressed_with_zstd(spark):
    assert all(f.endswith(".zstd.parquet") for f in saved(spark.range(3), "plan").inputFiles())


def test_dump_scan_reads_the_declared_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(extract_edges_scrub(tables.read_link_lines(spark, folder)).select("src"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<line_id:bigint,file_name:string,line_no:bigint,value:string,loaded_at:timestamp>" in scan


def test_filter_reaches_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ranks = tables.read_page_ranks(spark, folder).where(F.col("snapshot") == "2026-03-run").select("page")
    plan = _plan(ranks)
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,2026-03-run)]" in plan
    assert "ReadSchema: struct<snapshot:string,page:string>" in plan
