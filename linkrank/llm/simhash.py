"""Near duplicates by SimHash: fingerprints within a few bits, found with BK-trees.

Documents become 64-bit fingerprints, equal ones are merged, and two
fingerprints are linked when they differ in at most ``radius`` bits.

A BK-tree keeps each fingerprint under a parent, on the edge numbered with the
Hamming distance between the two; a search follows only edges whose number is
within the radius of the distance to the node at hand.  One tree over
everything would prune little, so there is one per shard: the 64 bits are cut
into ``radius + 2`` blocks, and fingerprints within the radius agree in at
least two of them.  Each pair of blocks is an index, and the fingerprints that
agree in both form a shard.

A shard larger than ``tree_size`` is grown as several trees, and every tree is
sent the shard's other fingerprints as queries.  A shard reports links that
connect what its trees connect, at most one per query and tree, never all
pairs; the linked groups are then joined up as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.exact_dedup import without
from linkrank.operators.components import connected_components
from linkrank.session import saved

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is set in over half of the shingles' XXH64, repeats included.  Fewer words
    than ``shingle`` make one shingle; none make 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


class Tree:
    """A BK-tree: children keyed by their Hamming distance to the parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})

    def near(self, value: int) -> Iterator[int]:
        """Every value of the tree within the radius."""
        todo = [self.root] if self.root else []
        while todo:
            held, children = todo.pop()
            distance = (held ^ value).bit_count()
            if distance <= self.radius:
                yield held
            for edge in range(max(0, distance - self.radius), distance + self.radius + 1):
                if edge in children:
                    todo.append(children[edge])


def _links_of_shard(rows: Iterator[tuple[int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect one tree's members and queries as all their close pairs would.

    ``rows`` are ``(value, is_member)`` with the members first.
    """
    tree, above = Tree(radius), {}

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    for value, member in rows:
        mine = above.setdefault(value, value)
        for other in tree.near(value):
            theirs = top(other)
            if theirs != top(mine):
                above[theirs] = top(mine)
                yield value, other
        if member:
            tree.add(value)


def links(values: DataFrame, radius: int = 3, tree_size: int = 4000) -> DataFrame:
    """``(src, dst)`` links that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for i in pair for b in range(edges[i], edges[i + 1])) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def masked(mask: int, index: int) -> Column:
        return F.struct(F.lit(index).alias("index"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("key"))

    rows = values.select("fingerprint", F.inline(F.array(*[masked(m, i) for i, m in enumerate(signed)])))
    sizes = rows.groupBy("index", "key").count().where("count > 1").withColumn("trees", F.expr(f"int((count - 1) div {tree_size}) + 1"))
    sharded = rows.join(sizes.drop("count"), ["index", "key"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int"))
    sent = sharded.select("index", "key", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("tree")).select(
        "index", "key", "tree", (F.col("own") != F.col("tree")).alias("asks"), "fingerprint"
    )
    order = ["index", "key", "tree"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(zip(b["index"], b["key"], b["tree"]), b["asks"], b["fingerprint"].tolist()))
        found = []
        for _, shard in groupby(rows, key=lambda r: r[0]):
            for a, b in _links_of_shard(((v & (1 << BITS) - 1, not asks) for _, asks, v in shard), radius):
                found.append((a, b))
                if len(found) >= 10_000:
                    yield pd.DataFrame(np.array(found, dtype=np.uint64).view(np.int64), columns=["src", "dst"])
                    found = []
        if found:
            yield pd.DataFrame(np.array(found, dtype=np.uint64).view(np.int64), columns=["src", "dst"])

    return sent.repartition(*order).sortWithinPartitions(*order, "asks").mapInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.  A null ``doc_id`` is never the smallest.  Repeated rows
    share a component, extra columns are ignored, an empty table gives no rows.
    """
    marked = saved(fingerprints(docs, shingle), "simhash")
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    # vertices that sort by document: a component's smallest vertex then names its smallest document
    vertex = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "fingerprint")
    found = links(values.select("fingerprint"), radius)
    ends = (
        found.join(values.select(F.col("fingerprint").alias("src"), vertex.alias("a")), "src")
        .join(values.select(F.col("fingerprint").alias("dst"), vertex.alias("b")), "dst")
    )
    linked = connected_components(ends, "a", "b").select("id.fingerprint", F.col("component.first_id").alias("linked_id"))
    labels = values.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows and columns of ``docs`` that come first, by ``doc_id``, in their component."""
    return without(docs, near_duplicates(docs, shingle, radius), "doc_id <=> component_id")
