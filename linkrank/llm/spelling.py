"""Groups the spellings of a corpus: typing errors with the word that was meant.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  To find such pairs without comparing all words, a word is seen as
the multiset of its letters, a binary vector with a place for the first, second,
... occurrence of each letter.  Near words differ in at most two places.

PartEnum gives such vectors signatures: the places are split into parts, and
every choice of enough parts, with the word's values there, is one signature.
Near words differ in so few parts that some choice is equal in both.

Signatures say more when less can differ.  So words are compared in two ways:
with those of the same length, from which they differ in two places, and with
those one letter longer, from which they differ in one.  And as one changed
letter leaves one half of a word alone, each signature comes once with either
half.  That keeps common combinations of letters from gathering a large part of
the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.exact_dedup import LOWER, UPPER
from linkrank.session import saved

LETTERS = r"[A-Za-zÀ-ÿ]"
#: How a word takes part in a comparison.
SAME, SHORTER, LONGER = 0, 1, 2


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough, with A-Z lower-cased."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS + "{%d,}" % min_length), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def signatures(word: str, longer: int, distance: int, parts: int) -> list[int]:
    """Hashes that a word shares with one of ``distance`` other places, if the longer of both has ``longer`` letters."""
    values: list[list[str]] = [[] for _ in range(parts)]
    letters = sorted(word)
    for i, letter in enumerate(letters):
        place = f"{letter}{i - letters.index(letter)}"
        values[xxhash.xxh32_intdigest(place) % parts].append(place)
    half = longer // 2
    found = []
    for choice in combinations(range(parts), parts - distance):
        held = "|".join("".join(values[part]) for part in choice)
        for kept in (f"{word[:half]}-", f"-{word[half - longer:]}"):
            found.append(xxhash.xxh64_intdigest(f"{longer}{distance}{choice}{held} {kept}") - (1 << 63))
    return found


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for word in batch["word"]:
            n = len(word)
            rows += [(word, SAME, s) for s in signatures(word, n, 2, 4)]
            rows += [(word, SHORTER, s) for s in signatures(word, n + 1, 1, 2)]
            rows += [(word, LONGER, s) for s in signatures(word, n, 1, 2)]
        yield pd.DataFrame(rows, columns=["word", "role", "signature"])


def near_pairs(words: DataFrame) -> DataFrame:
    """``(a, b)``, each once and in one order, of the distinct ``word`` values that are near."""
    keyed = saved(words.select("word").mapInPandas(_signed, "word string, role int, signature long"), "spelling")
    near = f"((l.role = {SAME} and r.role = {SAME} and l.word < r.word) or (l.role = {SHORTER} and r.role = {LONGER})) and levenshtein(l.word, r.word, 1) = 1"
    pairs = keyed.alias("l").join(keyed.alias("r"), F.expr(f"l.signature = r.signature and {near}"))
    return pairs.select(F.col("l.word").alias("a"), F.col("r.word").alias("b")).distinct()


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` that :func:`word_counts` lists.

    ``form`` is the most frequent near word (of several, the first in code-point
    order) if it is at least ``ratio`` times as frequent as the word; ``root``
    follows forms to the last one and is the word itself if it has none.
    ``n_near`` counts the near words.  Null and empty texts hold no words,
    repeated rows count each time, extra columns are ignored, and a table
    without words gives no rows.
    """
    words = saved(word_counts(docs, min_length, min_count), "spelling")
    sides = near_pairs(words).selectExpr("inline(array(struct(a as word, b as near), struct(b as word, a as near)))")
    best = sides.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    formed = -F.col("best.rank") >= ratio * F.col("n")
    rows = saved(
        words.join(best, "word", "left").select(
            "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling",
    )
    # every form is `ratio` times as frequent, which bounds the steps to the root; each round doubles those taken
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    most = rows.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
