"""Spellings and redirects of pages, distances, related pages and backers, each against a plain computation."""

import random
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from linkrank.operators import aliases, related
from linkrank.operators.ranking import RankOptions, rank_pages
from linkrank.plans import jobs

from small_graphs import edge_df, ranks_of


def plainly(page):
    def spelled(run):
        try:
            return unquote_to_bytes(run[0]).decode("utf-8")
        except UnicodeDecodeError:
            return run[0]

    return re.sub("(?:%[0-9A-Fa-f]{2})+", spelled, page)


def random_links(seed, pages=40, links=120):
    rng = random.Random(seed)
    return [(f"p{rng.randrange(pages) ** 2 // pages:02}", f"p{rng.randrange(pages):02}") for _ in range(links)]


def test_plain_forms_decode_valid_runs_once(spark):
    rng = random.Random(9)
    pages = ["Caf%C3%A9", "Caf%c3%a9", "Café", "100%", "%", "%%41", "%2541", "a%FFb", "%C3%A9%FF", "%ED%A0%80", "%C0%80", "%F0%9F%98%80", "a+b%20c", "%00", ""]
    pages += ["".join(rng.choice(["%", "%C3", "%A9", "%41", "%e2%82%ac", "é", "4", "1", "x"]) for _ in range(rng.randrange(9))) for _ in range(500)]
    rows = spark.createDataFrame([(p,) for p in pages], "page string").select("page", aliases.plain_form(F.col("page")).alias("plain"))
    assert "Python" not in rows._jdf.queryExecution().toString()
    assert {tuple(r) for r in rows.collect()} == {(p, plainly(p)) for p in pages}


def test_spellings_count_each_link_row_once(spark):
    links = [("Caf%C3%A9", "Café"), ("Caf%c3%a9", "Café"), ("x", "Caf%C3%A9"), ("x", "Café"), ("x", "Café"), ("x", "y"), ("%78", "%FF")]
    found = aliases.page_spellings(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r["id"]: (r["spellings"], r["link_rows"]) for r in found} == {
        "Café": (["Caf%C3%A9", "Caf%c3%a9", "Café"], 5), "x": (["%78", "x"], 5),
    }


def followed(links):
    step = {}
    for a, b in links:
        if a != b:
            step[a] = min(b, step.get(a, b))
    ends = {}
    for page in step:
        seen, at = [page], step[page]
        while at in step and at not in seen:
            seen.append(at)
            at = step[at]
        ends[page] = (min(seen[seen.index(at):]), True) if at in step else (at, False)
    return ends


@pytest.mark.parametrize("case", ["short", "chain", "loops", "random"])
def test_redirects_end_where_following_them_ends(spark, monkeypatch, case):
    links = {
        "short": [("a", "b"), ("b", "c"), ("x", "y"), ("y", "x"), ("s", "s"), ("t", "v"), ("t", "u"), ("t", "t"), ("a", "b")],
        "chain": [(f"{i:04}", f"{i + 1:04}") for i in range(1000)],
        "loops": [(f"b{i:03}", f"b{(i + 1) % 70:03}") for i in range(70)] + [(f"a{i:03}", f"a{i + 1:03}") for i in range(90)] + [("a090", "b050")],
        "random": random_links(10, 200, 150),
    }[case]
    rounds = []
    for name in ("saved", "saved_and_counted"):
        plain = getattr(aliases, name)
        monkeypatch.setattr(aliases, name, lambda *args, plain=plain: rounds.append(1) or plain(*args))
    found = aliases.resolve_redirects(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r["id"]: (r["final_id"], r["in_loop"]) for r in found} == followed(links)
    assert len(found) == len(followed(links)) and len(rounds) <= 13


def test_links_to_old_names_count_for_the_page(spark, scratch):
    def ranked(name, links):
        lines = [f"<{a}> <{p}> <{b}> ." for a, p, b in links]
        rows = [("f", i, i, line, None) for i, line in enumerate(lines)]
        table = spark.createDataFrame(rows, "file_name string, line_no long, line_id long, value string, loaded_at timestamp")
        return ranks_of(jobs.rank_resolved_dump(table, f"{scratch}/{name}"))

    to = jobs.REDIRECTS_TO.strip("<>")
    moved = [("old", to, "Caf%C3%A9"), ("older", to, "old")]
    plain = ranked("plain", [("a", "l", "Café"), ("b", "l", "Café"), ("Café", "l", "a"), ("b", "l", "a"), *moved])
    named = ranked("named", [("a", "l", "older"), ("b", "l", "Caf%c3%a9"), ("old", "l", "a"), ("b", "l", "%61"), *moved])
    assert set(plain) == {"a", "b", "Café"} and sum(plain.values()) == pytest.approx(3)
    assert named == pytest.approx(plain)


def spread(links, seed, rounds=10):
    out, scores = Counter(a for a, _ in links), {seed: 1.0}
    for _ in range(rounds):
        new = Counter()
        for a, b in links:
            new[b] += 0.85 * scores.get(a, 0.0) / out[a]
        new[seed] += 1 - sum(new.values())
        scores = new
    return sorted(((p, s) for p, s in scores.items() if p != seed and s > 0), key=lambda x: (-round(x[1], 12), x[0]))


def test_related_pages_equal_separate_rankings(spark):
    seeds = spark.createDataFrame([("a",), ("c",)], "id string")
    found = related.related_pages(edge_df(spark, "ab bc"), seeds).collect()
    assert [(r["seed"], r["position"], r["id"]) for r in found] == [("a", 1, "b"), ("a", 2, "c")]
    assert [r["score"] for r in found] == pytest.approx([0.450762, 0.215804], abs=1e-6)
    links = random_links(12)
    edges = spark.createDataFrame(links, "src string, dst string")
    found = related.related_pages(edges, spark.createDataFrame([("p00",), ("p05",)], "id string"), k=6).collect()
    for seed in ("p00", "p05"):
        want = spread(links, seed)[:6]
        own = sorted((r["position"], r["id"], r["score"]) for r in found if r["seed"] == seed)
        assert [r[1] for r in own] == [p for p, _ in want]
        assert [r[2] for r in own] == pytest.approx([s for _, s in want])


def test_seeds_share_the_row_of_a_page(spark, monkeypatch):
    rows, save = [], related.saved
    monkeypatch.setattr(related, "saved", lambda df, job: rows.append((made := save(df, job)).count()) or made)
    monkeypatch.setattr(related, "SIDE_BY_SIDE", 2)
    links = ["ab", "bc", "ca", "ac"]
    found = related.related_pages(edge_df(spark, " ".join(links)), spark.createDataFrame([(s,) for s in "abc"], "id string"), rounds=4).collect()
    for seed in "abc":
        own = {r["id"]: r["score"] for r in found if r["seed"] == seed}
        assert own == pytest.approx(dict(spread([tuple(e) for e in links], seed, 4)))
    assert max(rows[1:-1]) <= 2 * 3  # three pages, and two rows for three seeds


def test_backers_give_what_the_last_round_sent(spark):
    links = random_links(13)
    edges = spark.createDataFrame(links, "src string, dst string")
    nine, ten = (ranks_of(rank_pages(edges, RankOptions(iterations=n)).ranks) for n in (9, 10))
    out, rows = Counter(a for a, _ in links), Counter(links)
    found = related.leader_backers(edges, leaders=3, k=4).collect()
    leaders = sorted(ten, key=lambda p: (-round(ten[p], 9), p))[:3]
    assert {r["leader"] for r in found} == set(leaders)
    for leader in leaders:
        given = {a: (n, 0.85 * n * nine[a] / out[a]) for (a, b), n in rows.items() if b == leader}
        want = sorted(given, key=lambda a: (-round(given[a][1], 9), a))[:4]
        own = sorted((r for r in found if r["leader"] == leader), key=lambda r: r["position"])
        assert [(r["backer"], r["links"]) for r in own] == [(a, given[a][0]) for a in want]
        assert [r["given"] for r in own] == pytest.approx([given[a][1] for a in want])
        assert [r["share"] for r in own] == pytest.approx([given[a][1] / ten[leader] for a in want])
