import random
import re
from collections import Counter

import pytest
from linkrank.llm import spelling


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plainly(texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: c for w, c in lowered.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_comparing_all_words(documents):
    rng = random.Random(5)
    texts = [None, "", " ", "short words only", "À×÷éïöü " * 40, "À×÷éïö " * 3, "Ünïtedly " * 2, "ünïtedly " * 30]
    # a chain of forms, ties between forms, and many words close to each other
    texts += ["abcdefgh " * 2 + "abcdefgx " * 20 + "abcdefyx " * 200 + "abcdezyx " * 2000, "tiedword " * 2 + "tiedwora tiedworb " * 25]
    texts += [" ".join("".join(rng.choices("ab", k=rng.randrange(6, 10))) for _ in range(60)) for _ in range(20)]
    texts += [" ".join(rng.choice(["Letters", "lettres", "LETTER", "letterss", "better", "betters"]) for _ in range(60)) for _ in range(20)]
    rows = [*enumerate(texts), (3, texts[3]), (9, texts[9])]
    docs = documents(rows, clash="word n form root")
    found = spelling.spelling_variants(docs).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == plainly([t for _, t in rows])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spare", [1, 2, 3])
def test_near_words_share_a_signature(spare):
    rng = random.Random(6)
    for _ in range(3000):
        a = "".join(rng.choices("abcdeé", k=rng.randrange(1, 12)))
        i, letter = rng.randrange(len(a)), rng.choice("xaé")
        for b, distance in ((a[:i] + letter + a[i:], 1), (a[:i] + letter + a[i + 1 :], 2)):
            shared = [set(spelling.signatures(w, len(b), distance, distance + spare)) for w in (a, b)]
            assert shared[0] & shared[1]
