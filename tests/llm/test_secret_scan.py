"""All credentials here are made up for the tests."""

import base64
import random
import re

from pyspark.sql import functions as F

from linkrank.llm import secret_scan

NAMED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plainly(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in NAMED.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_known_forms_equal_plain_search(documents):
    rng = random.Random(3)
    parts = ["token", "SECRET", "api_key", "apikey", '"', "'", " ", ":", "=", " = ", "abcdef", "0123456789", "AKIA", "ZZ9", ".", "é😀", "short", "x" * 9]
    texts = [None, "", "no secret: here", "secret: token: abcdefghijklmnop", "AKIA", "f" * 40_000, "0123456789abcdef " * 1500, "token=" * 900]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    docs = documents([*enumerate(texts), (3, texts[3])], clash="secrets named known levels")
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert [tuple(s) for s in row["secrets"] if s["kind"] != "random"] == plainly(texts[row["doc_id"]])
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_stand_out_from_ordinary_ones(documents):
    rng = random.Random(4)
    words = "customer order delivery report page index value total count user name state color first last update".split()
    keys = [base64.urlsafe_b64encode(rng.randbytes(33)).decode() for _ in range(60)]
    keys += ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(60)]
    ordinary = ["_".join(rng.sample(words, 5)) for _ in range(300)] + ["".join(w.title() for w in rng.sample(words, 6)) for _ in range(300)]
    ordinary += ["/".join(rng.sample(words, 5)) for _ in range(300)] + ["a" * 40, "abcdefghijklmnopqrstuvwxyz0123456789", "0" * 50, "-" * 80, "1234567890" * 4]
    texts = [f"before {s} after" for s in keys + ordinary]
    found = secret_scan.find_secrets(documents(enumerate(texts))).where(F.size("secrets") > 0).collect()
    reported = {r["doc_id"] for r in found}
    caught = len(reported & set(range(len(keys))))
    assert caught >= 0.9 * len(keys)
    assert len(reported) - caught <= 0.03 * caught
    row = next(r for r in found if r["doc_id"] == min(reported))
    assert [tuple(s) for s in row["secrets"]] == [(7, 7 + len(keys[row["doc_id"]]), "random")]
