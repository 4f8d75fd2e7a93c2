import hashlib
import random
import re

import pytest

from linkrank.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """The same rearrangement, written with lists of tokens."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or any(m in text for m in fim.MARKS) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_plain_rearrangement(documents):
    rng = random.Random(1)
    texts = [None, "", " ", "word", "a <P> mark", "<", "<S", "ends in <", "é", "a b 😀 c", "S>P>M> <<PS", "..." * 40_000, "ab " * 50_000, "x" * 200_000]
    # long texts that need every kind of container, and random ones that try to look like marks
    texts.append("".join(rng.choice(["word ", ", ", "1234567890 " * 9, "longerword" * 400]) for _ in range(9000)))
    texts += ["".join(rng.choice("<>PSM ab.é") for _ in range(rng.randrange(30))) for _ in range(300)]
    rows = [*enumerate(texts), (1, "the same id again"), (1, "the same id again"), (None, "no id at all")]
    docs = documents(rows, clash="output form cut tokens")
    found = fim.fill_in_middle(docs)
    found = found.withColumn("back", fim.restored(found["form"], found["output"])).collect()

    def key(row):
        return str(row)

    want = sorted([(i, *plainly(i, t), t or "") for i, t in rows], key=key)
    assert sorted([tuple(r) for r in found], key=key) == want
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_every_container_selects_its_members():
    rng = random.Random(2)
    kinds = set()
    for text in ["ab " * 30_000, "." * 70_000, "a word", "".join(rng.choice("ab..") for _ in range(140_000))]:
        places = fim.Boundaries(text)
        kinds |= {type(c) for c in places.containers}
        ends = [0, *(m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text))]
        assert len(places) == len(ends)
        for k in [0, 1, len(ends) - 1, *rng.choices(range(len(ends)), k=200)]:
            assert places.select(k) == ends[k]
    assert kinds == {fim.ArrayContainer, fim.BitmapContainer, fim.RunContainer}


def test_overlapping_marks_are_refused(documents):
    with pytest.raises(ValueError):
        fim.fill_in_middle(documents([(1, "text")]), marks=("<a>", ">b<", "<c>"))
