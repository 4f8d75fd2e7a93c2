"""Damped random-surfer ranking, on the scale of the page count.

Update rule, for every page v of the graph, starting from r_0(v) = 1::

    recv_t(v)  = sum over edges (u, v) of r_t(u) * w(u, v)
    r_{t+1}(v) = (1 - d) + d * (recv_t(v) + D_t / N)

``w(u, v)`` is the share of u's rank that travels along the pair: the number
of edge rows (u, v) over the out-degree of u, or 1 over the number of
distinct targets of u when repeats are collapsed (``dedup=True``).

``D_t``, the mass to spread evenly, has two definitions:

* ``"conserve"``: ``N - sum(recv_t)``, the rank held by pages that link
  nowhere, so the total stays N in every round;
* ``"lagged"``: ``N - sum(r_t)``, the mass missing before the round starts.
  Sink mass comes back one round late and damped twice, so the total drops
  below N whenever a sink exists.  This is the documented behaviour of that
  mode and is kept as it is.

Plan:

1. The edges are written once to the checkpoint folder.  From there on a 64-bit
   hash stands for each page, checked to differ between pages, so ids move only
   when the ranks are handed over.  Distinct pairs ``(src, salt, dst, weight)``
   are cached, partitioned and sorted by ``(src, salt)``, so no round shuffles or
   sorts the edges.  A source with more than ``split_threshold`` links has
   several salts and lies in several tasks.
2. Each round joins the linking pages' ranks to the cached pairs and sums what
   every page receives, per task first: a hot target costs one row per task.
3. The new state is written under the checkpoint folder, which cuts the lineage;
   a lost executor costs at most one round.

A run to a tolerance leaps now and then (reduced rank extrapolation).  A round is
a linear map, so a weighted mean of the last ranks moves by the same mean of their
last moves; the leap goes to the mean that moves least.  The rows carry the ranks
since the last leap, and only the sums of products of their moves reach the driver.
Plain rounds follow each leap, and only they decide whether the ranks have settled.

Several independent graphs (for example one per language edition) are
ranked in one pass by giving ``group_cols``; N and D are then per group.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.numbering import page_key, with_names
from linkrank.operators.topk import RANK_TIE, top_k_per_group
from linkrank.session import new_run_dir, saved, setting
from linkrank.sources.sinks import delete_path, folder_bytes, latest_version, path_exists, write_version

CONSERVE = "conserve"
LAGGED = "lagged"
#: Written bytes of edges that one task joins in a round.
PARTITION_BYTES = 64 << 20
#: Rounds from one leap to the next, and those before the first of them: most pages settle in these anyway.
LEAP_ROUNDS, PLAIN_ROUNDS = 6, 4


@dataclass
class RankOptions:
    """Options of one ranking run; the defaults are the standard job."""

    iterations: int = 10
    damping: float = 0.85
    dedup: bool = False
    dangling: str = CONSERVE
    group_cols: tuple[str, ...] = ()
    # A source with more links than this is spread over several tasks.
    split_threshold: int = 200_000
    num_partitions: int | None = None
    # Run until no rank moves by more than this (relative) instead of ``iterations`` rounds.
    tolerance: float | None = None
    max_iterations: int = 500
    # Record the top ``trace_k`` pages after every round, if set.
    trace_k: int | None = None
    # Record each round's total rank and how far the ranks moved.
    record_changes: bool = False

    def __post_init__(self) -> None:
        if self.dangling not in (CONSERVE, LAGGED):
            raise ValueError(f"dangling must be 'conserve' or 'lagged', not {self.dangling!r}")
        if not 0.0 <= self.damping <= 1.0:
            raise ValueError("damping must lie in [0, 1]")


class NotConverged(RuntimeError):
    """A run to a tolerance used up its rounds while ranks still moved."""


@dataclass
class RankResult:
    """Final ranks, the number of rounds applied, and what was recorded on the way."""

    ranks: DataFrame
    rounds: int
    trace: DataFrame | None = None
    # ``iteration, total_rank, l1_change, max_relative_change`` per round
    changes: DataFrame | None = None


class PreparedGraph:
    """Weighted, partitioned, cached form of an edge table (step 1 above).

    * ``edges``: ``(*group_cols, src, salt, dst, weight)``, ``weight`` edge rows for each pair;
    * ``pages``: ``(*group_cols, id, out, fanout)`` with the outgoing weight and the number of salts;
    * ``names``: ``(id, name)``, the page id that each key stands for.
    """

    def __init__(self, edges: DataFrame, opts: RankOptions, run_dir: str):
        spark = edges.sparkSession
        g = self.group_cols = list(opts.group_cols)
        self.spark = spark
        # The input, possibly a long parse-and-dedupe plan, is read once.
        self.path = os.path.join(run_dir, f"edges-{uuid.uuid4().hex}")
        edges.select(*g, "src", "dst").write.option("compression", "zstd").parquet(self.path)
        rows = spark.read.parquet(self.path)
        # Every task sends a row for each page that its edges lead to, and each round starts all tasks anew,
        # so edges and pages lie in no more tasks than run at once or than the edges fill.
        parts = self.parts = opts.num_partitions or max(spark.sparkContext.defaultParallelism, folder_bytes(spark, self.path) // PARTITION_BYTES)

        def kept(df: DataFrame, *keys: str) -> DataFrame:
            df = df.repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
            df.count()  # only once it is filled does Spark know that it needs no shuffle or sort
            return df

        names = rows.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
        for self.attempt in count():
            self.names = kept(names.select(self.key("name").alias("id"), "name"), "id")
            if self.names.groupBy("id").count().where("count > 1").isEmpty():
                break
            self.names.unpersist()  # two pages share a key

        keyed = rows.select(*g, self.key("src").alias("src"), self.key("dst").alias("dst")).where("src is not null")
        hubs = keyed.groupBy(*g, "src").agg(F.ceil(F.count("*") / F.lit(opts.split_threshold)).cast("int").alias("fanout")).where("fanout > 1")
        # at most one hub for every `split_threshold` edges
        salted = keyed.join(F.broadcast(hubs), [*g, "src"], "left").select(
            *g, "src", F.pmod(F.xxhash64("dst"), F.coalesce("fanout", F.lit(1))).cast("int").alias("salt"), "dst"
        )
        weight = F.lit(1).cast("bigint") if opts.dedup else F.count("*")
        pairs = salted.repartition(parts, *g, "src", "salt").groupBy(*g, "src", "salt", "dst").agg(weight.alias("weight"))
        self.edges = pairs.sortWithinPartitions(*g, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        self.edges.count()
        degree = self.edges.groupBy(*g, F.col("src").alias("id")).agg(F.sum("weight").alias("out"), (F.max("salt") + 1).alias("fanout"))
        ids = self.names.select("id")
        if g:
            ids = rows.select(*g, F.explode(F.array(self.key("src"), self.key("dst"))).alias("id")).distinct()
        pages = ids.join(degree, [*g, "id"], "left").select(*g, "id", "out", F.coalesce("fanout", F.lit(0)).alias("fanout"))
        self.pages = kept(saved(pages, "ranking"), *g, "id")

    def key(self, column: str) -> Column:
        """The key of the page whose id is in ``column``."""
        return page_key(F.col(column), self.attempt)

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with page ids in place of the keys in ``id``."""
        return with_names(rows, self.names)

    def first_state(self, start: DataFrame | None = None) -> DataFrame:
        """Rank 1 for every page, or the rank that ``start`` has for it."""
        g = self.group_cols
        if start is None:
            return self.pages.select(*g, "id", F.lit(1.0).alias("rank"), "out", "fanout")
        known = start.select(*g, self.key("id").alias("id"), "rank")
        return self.pages.join(known, [*g, "id"], "left").select(*g, "id", F.coalesce("rank", F.lit(1.0)).alias("rank"), "out", "fanout")

    def senders(self, pages: DataFrame, value: str, *more: str) -> DataFrame:
        """``(src, salt, sent)`` of linking ``pages``: what of ``value`` each of their edge rows carries."""
        return pages.where("fanout > 0").select(
            *self.group_cols, *more, F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"),
            (F.col(value) / F.col("out")).alias("sent"),
        )

    def release(self) -> None:
        for table in (self.edges, self.pages, self.names):
            table.unpersist()
        delete_path(self.spark, self.path)


def _totals() -> list[Column]:
    sent = F.when(F.col("fanout") > 0, F.col("rank")).otherwise(F.lit(0.0))
    return [F.count("*").alias("n"), F.sum("rank").alias("total"), F.sum(sent).alias("sent")]


def _moves() -> list[Column]:
    """Sum of absolute moves and largest move relative to the new rank."""
    moved = F.abs(F.col("rank") - F.col("before"))
    return [F.sum(moved).alias("moved"), F.max(moved / F.abs("rank")).alias("largest")]


def _even_share(totals, opts: RankOptions, first_round: bool):
    """``D / N`` from the totals of the state before the round, as columns or as numbers."""
    if opts.dangling == LAGGED and first_round:
        return F.lit(0.0)
    return (totals["n"] - totals["sent" if opts.dangling == CONSERVE else "total"]) / totals["n"]


def one_round(graph: PreparedGraph, state: DataFrame, share: Column | DataFrame, damping: float) -> DataFrame:
    """The state after a round; ``share`` is ``D / N``, for groups a table with a ``share`` each."""
    g = graph.group_cols
    received = (
        graph.edges.join(graph.senders(state, "rank"), [*g, "src", "salt"])
        .groupBy(*g, F.col("dst").alias("id")).agg(F.sum(F.col("sent") * F.col("weight")).alias("received"))
    )
    joined = graph.pages.join(received, [*g, "id"], "left")
    if isinstance(share, DataFrame):
        joined, share = joined.join(share, g), F.col("share")
    rank = F.lit(1.0 - damping) + F.lit(damping) * (F.coalesce("received", F.lit(0.0)) + share)
    return joined.select(*g, "id", rank.alias("rank"), "out", "fanout")


def _products(ranks: list[str]) -> list[Column]:
    """Sum over all pages of the product of each two moves, from one of the columns ``ranks`` to the next."""
    moves = [F.col(new) - F.col(old) for old, new in pairwise(ranks)]
    return [F.sum(a * b).alias(f"product_{i}_{j}") for i, a in enumerate(moves) for j, b in enumerate(moves[: i + 1])]


def _leap_weights(seen: dict) -> list[float]:
    """Weights of the last ranks, 1 in all, with which their moves add up to the least."""
    turns = range(LEAP_ROUNDS)
    products = np.array([[seen[f"product_{max(i, j)}_{min(i, j)}"] for j in turns] for i in turns])
    # The small addition decides between moves that depend on one another.
    weights = np.linalg.solve(products + 1e-13 * np.trace(products) * np.eye(LEAP_ROUNDS), np.ones(LEAP_ROUNDS))
    return (weights / weights.sum()).tolist()


def rank_prepared(graph: PreparedGraph, opts: RankOptions, run_dir: str, resume: bool = False,
                  start: DataFrame | None = None) -> RankResult:
    """Rank the pages of a prepared graph; see :func:`rank_pages`."""
    with setting(graph.spark, "spark.sql.shuffle.partitions", graph.parts):  # as many as the pages have, which then stay where they are
        return _rank(graph, opts, run_dir, resume, start)


def _rank(graph: PreparedGraph, opts: RankOptions, run_dir: str, resume: bool, start: DataFrame | None) -> RankResult:
    spark, g = graph.spark, graph.group_cols
    rounds_dir, trace_dir = os.path.join(run_dir, "rounds"), os.path.join(run_dir, "trace")
    last = latest_version(spark, rounds_dir) if resume else None
    t, folder = last or (0, write_version(graph.first_state(start), rounds_dir, 0))
    state = spark.read.parquet(folder).select(*g, "id", "rank", "out", "fanout")
    made = [] if last else [folder]
    totals = None if g else state.agg(*_totals()).first().asDict()
    limit = opts.max_iterations if opts.tolerance is not None else opts.iterations
    changes: list[tuple] = []
    converged = state.isEmpty()
    watched = opts.tolerance is not None or opts.record_changes
    # recorded changes are those of plain rounds
    leaps = opts.tolerance is not None and opts.dangling == CONSERVE and not (g or opts.record_changes)
    passed: list[dict] = []  # totals after each round towards the next leap; the rows hold the ranks before it
    while t < limit and not converged:
        if g:
            sums = state.groupBy(*g).agg(*_totals())
            share = sums.select(*g, _even_share(sums, opts, t == 0).alias("share"))
        else:
            share = _even_share(totals, opts, t == 0)
            share = share if isinstance(share, Column) else F.lit(share)
        step, seen, measures = one_round(graph, state, share, opts.damping), Observation(), _totals()
        past, towards_leap = [f"past_{i}" for i in range(len(passed))], leaps and t >= PLAIN_ROUNDS
        if watched:
            step = step.join(state.select(*g, "id", F.col("rank").alias("before"), *past), [*g, "id"], "left")
            measures += _moves()
        if len(past) == LEAP_ROUNDS - 1:
            measures += _products([*past, "before", "rank"])
        # The next round's totals and the moves are observed while this one is written: one job a round.
        step = step.observe(seen, *measures)
        step = step.withColumnRenamed("before", f"past_{len(past)}") if towards_leap else step.drop("before")
        folder = write_version(step, rounds_dir, t + 1)
        t, totals, state = t + 1, seen.get, spark.read.schema(step.schema).parquet(folder)
        if opts.trace_k:
            board = top_k_per_group(graph.named(state.select(*g, "id", "rank")), g, opts.trace_k, tie=RANK_TIE)
            board.select(F.lit(t).alias("iteration"), *g, "position", "id", "rank").write.mode("append").parquet(trace_dir)
        if watched:
            changes.append((t, *(totals[c] or 0.0 for c in ("total", "moved", "largest"))))
            converged = opts.tolerance is not None and changes[-1][3] <= opts.tolerance
        for old in made:
            delete_path(spark, old)
        made = [folder]
        if towards_leap:
            passed.append(totals)
        if len(passed) == LEAP_ROUNDS and not converged:
            weights = _leap_weights(totals)
            ranks = [*(f"past_{i}" for i in range(1, LEAP_ROUNDS)), "rank"]
            state = state.select("id", sum(w * F.col(c) for w, c in zip(weights, ranks)).alias("rank"), "out", "fanout")
            totals = {c: sum(w * seen[c] for w, seen in zip(weights, passed)) for c in ("n", "total", "sent")}
            passed = []
    if opts.tolerance is not None and not converged:
        raise NotConverged(f"ranks still move by more than {opts.tolerance} after {t} rounds")
    trace = None
    if opts.trace_k:
        columns = "iteration INT, " + "".join(f"{c} STRING, " for c in g) + "position INT, id STRING, rank DOUBLE"
        trace = spark.read.schema(columns).parquet(trace_dir) if path_exists(spark, trace_dir) else spark.createDataFrame([], columns)
    recorded = None
    if opts.record_changes:
        recorded = spark.createDataFrame(changes, "iteration INT, total_rank DOUBLE, l1_change DOUBLE, max_relative_change DOUBLE")
    return RankResult(saved(graph.named(state.select(*g, "id", "rank")), "ranks"), t, trace, recorded)


def rank_pages(edges: DataFrame, opts: RankOptions | None = None, run_dir: str | None = None, resume: bool = False,
               start: DataFrame | None = None) -> RankResult:
    """Rank every page of ``edges`` (``(*group_cols, src, dst)``).

    ``run_dir`` is the folder for the run's tables (a fresh one under the
    checkpoint folder by default).  With ``resume=True`` and a ``run_dir``
    that holds saved rounds, the run continues after the last completed
    round instead of starting over, so every round is applied exactly once.
    A run to a tolerance that it doesn't reach raises :class:`NotConverged`; with
    ``start``, the ranks ``(*group_cols, id, rank)`` of a similar graph, it takes fewer rounds.
    """
    opts = opts or RankOptions()
    run_dir = run_dir or new_run_dir(edges.sparkSession, "ranking")
    graph = PreparedGraph(edges.select(*opts.group_cols, "src", "dst"), opts, run_dir)
    try:
        return rank_prepared(graph, opts, run_dir, resume, start)
    finally:
        graph.release()
