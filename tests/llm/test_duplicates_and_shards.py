import random
import zlib
from itertools import combinations

import xxhash

from linkrank.llm import exact_dedup, shards, simhash

ODD = [(1, None), (2, ""), (3, "Same"), (4, "sAME"), (5, "É"), (6, "é"), (6, "é"), (None, "same"), (8, "w " * 50_000)]


def test_exact_copies_against_grouping(documents):
    docs = documents(ODD, clash="digest keep_id holder copies kept")
    groups = {}
    for i, t in ODD:
        key = "".join(c.lower() if c.isascii() else c for c in t or "")
        groups.setdefault(key, []).append(i)
    want = sorted((str(i), str(max(x for x in g if x is not None)), len(g)) for g in groups.values() for i in g)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in found) == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 5, 6, 6, 8]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_tree_merge_with_many_runs(documents):
    rng = random.Random(4)
    rows = [(i, rng.choice("abcdefgh")) for i in range(300)]
    digests = exact_dedup.digests(documents(rows, partitions=20))
    texts = [t for _, t in rows]
    for fan_in, block in [(2, 2000), (2, 1), (4, 3)]:
        found = exact_dedup.merge_runs(digests, keep="min", fan_in=fan_in, tasks=16, block=block).collect()
        assert sorted((r["keep_id"], r["copies"]) for r in found) == sorted((texts.index(t), texts.count(t)) for t in set(texts))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_against_all_pairs(documents, monkeypatch):
    rng = random.Random(7)
    bases = [rng.choices("abcdefghijklmnopq", k=150) for _ in range(12)]
    rows = list(ODD)
    for i in range(10, 130):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(150)] = "new"
        rows.append((i, " ".join(words)))
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    component = {m: m for _, m in marks}
    for a, b in combinations(set(component), 2):
        if (a ^ b).bit_count() <= 3 and component[a] != component[b]:
            old, new = component[a], component[b]
            component = {m: new if c == old else c for m, c in component.items()}
    assert len(set(component.values())) < len(component)  # there is something to link
    first = {c: min(i for i, m in marks if i is not None and component[m] == c) if any(i is not None and component[m] == c for i, m in marks) else None
             for c in set(component.values())}
    # small trees, so that groups take several
    few = simhash.links
    monkeypatch.setattr(simhash, "links", lambda values, radius: few(values, radius, tree_size=3))
    docs = documents(rows, clash="fingerprint index key tree first_id")
    found = simhash.near_duplicates(docs).collect()
    want = [(str(i), m, first[component[m]]) for i, m in marks]
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, r["component_id"]) for r in found) == sorted(want)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_contiguous_and_balanced(documents):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 300)) for i in range(200)] + [(500, None), (500, None), (None, "x"), (501, "y" * 9000)]
    found = shards.balanced_shards(documents(rows, clash="size start row one"), shards=7).collect()
    order = sorted(found, key=lambda r: (r["shard"], r["slot"]))
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in order] == sorted(
        [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows], key=lambda r: (r[0] is not None, r)
    )
    total = sum(r["size"] for r in found)
    for shard in range(7):
        own = [r for r in order if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= 9008
    assert shards.balanced_shards(documents(rows).limit(0), 3).count() == 0
