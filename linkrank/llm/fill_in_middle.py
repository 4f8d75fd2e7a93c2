"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the
middle is moved behind the suffix, with marks between the parts.

The boundaries are kept as a set of positions in containers of 65,536 each,
every one in the form that takes the fewest bytes: an array of positions, a
bitmap, or runs of neighbouring positions.  The containers' cumulative counts
lead to the one that holds the k-th boundary, and a local search finds it
there.  A text of any length is read one container at a time; only the two
offsets leave Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SPAN = 1 << 16
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class ArrayContainer:
    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.positions[k])


class BitmapContainer:
    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members)

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(upto, k, side="right"))
        before = int(upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[k - before])


class RunContainer:
    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.upto = starts.astype(np.uint16), np.cumsum(lengths)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, side="right"))
        before = int(self.upto[run - 1]) if run else 0
        return int(self.starts[run]) + k - before


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the positions where ``members`` is true."""
    positions = np.flatnonzero(members)
    breaks = np.flatnonzero(np.diff(positions) > 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(positions), SPAN // 8):
        first = np.concatenate(([0], breaks))
        return RunContainer(positions[first], np.diff(np.append(first, len(positions))))
    return ArrayContainer(positions) if 2 * len(positions) <= SPAN // 8 else BitmapContainer(members)


class Boundaries:
    """The places in a text, 0 and its end included, where a token may end.

    Tokens are runs of A-Z and a-z, and every other character by itself.
    """

    def __init__(self, text: str):
        self.containers, counts = [], []
        for base in range(0, len(text) + 1, SPAN):
            # the characters on both sides of each place from `base` on
            around = text[max(0, base - 1) : base + SPAN].encode("utf-32-le", "surrogatepass")
            letter = (np.frombuffer(around, "<u4") | 32) - np.uint32(97) < 26
            inner = ~(letter[:-1] & letter[1:])
            ends = [[True]] * (base == 0) + [inner] + [[True]] * (base + SPAN > len(text) > 0)
            members = np.concatenate(ends).astype(bool)
            self.containers.append(container(members))
            counts.append(np.count_nonzero(members))
        self.upto = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, k: int) -> int:
        """The ``k``-th place, from 0."""
        at = int(np.searchsorted(self.upto, k, side="right"))
        before = int(self.upto[at - 1]) if at else 0
        return at * SPAN + self.containers[at].select(k - before)


CUTS = StructType([StructField(name, LongType()) for name in ("tokens", "low", "high")])


@F.pandas_udf(CUTS)
def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """The number of tokens, and the two places that the draws ``first`` and ``second`` choose."""
    rows = []
    for text, a, b in zip(texts, first, second):
        places = Boundaries(text)
        low, high = sorted((int(a) % len(places), int(b) % len(places)))
        rows.append((len(places) - 1, places.select(low), places.select(high)))
    return pd.DataFrame(rows, columns=["tokens", "low", "high"])


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20,
                   marks: Sequence[str] = MARKS) -> DataFrame:
    """``(doc_id, tokens, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first (``spm``), the others with the prefix first (``psm``).  The
    rest are ``plain``, as are empty and null texts (both give an empty output)
    and texts that hold one of the ``marks``, so :func:`restored` can undo every
    form.  Lengths are in code points, and null for plain texts.

    All choices follow from ``seed`` and ``doc_id``: rows that repeat an id and
    a text get equal outputs, and a null id counts as an empty one.  Extra
    columns are ignored; an empty table gives no rows.
    """
    for a in marks:
        for b in marks:
            if any(a.endswith(b[:n]) for n in range(1, len(b) + (a != b))):
                raise ValueError(f"marks must not overlap: {a!r} and {b!r}")
    p, s, m = map(F.lit, marks)
    text, low, high = F.col("text"), F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", cuts("text", _draw(F.col("doc_id"), seed, 0), _draw(F.col("doc_id"), seed, 1)).alias("cut"))
    marked = F.contains(text, p) | F.contains(text, s) | F.contains(text, m)
    form = (
        F.when((text == "") | marked | (_draw(F.col("doc_id"), seed, 2) % 100 >= percent), PLAIN)
        .when(_draw(F.col("doc_id"), seed, 3) % 100 < spm_percent, SPM).otherwise(PSM)
    )
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    output = (
        F.when(F.col("form") == PLAIN, text)
        .when(F.col("form") == PSM, F.concat(p, prefix, s, suffix, m, middle))
        .otherwise(F.concat(s, suffix, p, prefix, m, middle))
    )
    moved = F.col("form") != PLAIN
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.tokens").alias("tokens"), "form",
        F.when(moved, F.col("cut.low")).alias("prefix_chars"),
        F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(form: Column, output: Column, marks: Sequence[str] = MARKS) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    p, s, m = map(F.lit, marks)
    one, two = F.lit(1), F.lit(2)
    front, middle = F.split_part(output, m, one), F.split_part(output, m, two)
    psm = F.concat(F.split_part(F.split_part(front, s, one), p, two), middle, F.split_part(front, s, two))
    spm = F.concat(F.split_part(front, p, two), middle, F.split_part(F.split_part(front, p, one), s, two))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)
