import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm import repeated_text
from linkrank.llm.suffix_groups import suffix_arrays


def test_suffix_arrays_against_plain_sorting():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"ab\0"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [b"a" * 500, b"ab" * 200, b"abaab" * 50]
    for text, found in zip(texts, suffix_arrays(texts)):
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_arrays([]) == []


def brute(rows, length):
    """Per row ``(id, bytes, spans, kept)``; ids are unique, None comes first."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        spans = [len(s) for s in bytes(gone).split(b"\0") if s]
        out.append((doc_id, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def found(docs, length):
    rows = repeated_text.remove_repeats(docs, length).collect()
    return sorted(((r["doc_id"], r["n_bytes"], [s["length"] for s in r["removed"]], bytes(r["kept"])) for r in rows), key=lambda r: (r[0] is not None, r[0]))


def corpus(rng, n):
    """Texts that share passages, lines and whole copies, in ever new surroundings."""
    def prose(size):
        return "".join(rng.choice("abcdefgh é") for _ in range(size))

    common, rare = prose(170), [prose(rng.randint(60, 400)) for _ in range(12)]
    rows = []
    for i in range(n):
        parts = [prose(rng.randint(0, 150))]
        if rng.random() < 0.6:
            parts += [common, prose(rng.randint(0, 90))]
        if rng.random() < 0.5:
            parts += [rng.choice(rare)[rng.randint(0, 30) :], prose(5)]
        if rng.random() < 0.1:
            parts += ["=" * rng.randint(50, 300)]
        rows.append((i, "".join(parts)))
    return rows + [(n + i, rng.choice(rows)[1]) for i in range(n // 5)]


@pytest.mark.parametrize("together", [4, 64])
def test_matches_brute_force(documents, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    monkeypatch.setattr(repeated_text, "BLOCK", 5000)
    rows = corpus(random.Random(together), 250)
    rng = random.Random(1)
    rng.shuffle(rows)
    assert found(documents(rows, partitions=5), 100) == brute(rows, 100)


def test_odd_rows(documents, spark):
    rng = random.Random(2)
    long = "x" * 40_000 + "".join(rng.choices("abcdef", k=300_000))
    rows = [(None, "n" * 101 + "o"), (1, None), (2, ""), (3, "short"), (4, "short"), (5, long), (6, "start " + long), (7, "n" * 130)]
    assert found(documents(rows), 100) == brute(rows, 100)

    # the same row twice is one document; texts that share an id stay apart
    text = "".join(rng.choices("abcdef", k=250))
    twice = found(documents([(1, text), (1, text), (2, text)]), 100)
    assert [r[3] for r in twice] == [text.encode(), text.encode(), b""]
    shared = found(documents([(1, text), (1, "_" + text)]), 100)
    assert sorted(len(r[3]) for r in shared) in ([0, 251], [1, 250])

    clash = documents(rows).withColumns({c: F.lit(1) for c in ("anchor", "body", "doc", "at", "version", "kept", "runs")})
    assert found(clash, 100) == brute(rows, 100)
    assert found(documents([(1, "a")]).limit(0), 100) == []


@pytest.mark.parametrize("ids", [range(6), [1, 1, 2, 2, None, None]])
def test_segments_carry_checksums_only_where_texts_share_an_id(spark, documents, monkeypatch, ids):
    kept, plain = [], repeated_text.saved
    monkeypatch.setattr(repeated_text, "saved", lambda df, job: kept.append(plain(df, job)) or kept[-1])
    passage = "the same long passage in all of them"
    found = repeated_text.remove_repeats(documents([(i, f"{n} {passage} {n}") for n, i in enumerate(ids)]), length=30)
    assert sorted(len(r["removed"]) for r in found.collect()) == [0, 1, 1, 1, 1, 1]
    assert (kept[0].agg(F.max("at")).first()[0] >= 1 << 31) == (len(set(ids)) < len(ids))
