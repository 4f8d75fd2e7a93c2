"""Removes passages that occurred earlier in the corpus, byte by byte, with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

One suffix array of the whole corpus fits in no task, so text is first dealt out
such that equal strings meet.  In every string of ``length`` bytes one of its
``ANCHOR``-byte pieces has the lowest hash: its anchor.  Neighbouring strings
mostly share their anchor and form a *segment*, known by the hashes of its anchor
and of its text.

1. Segments of equal text are merged: only the first can hold anything new.
2. Where several texts surround one anchor, they may still share some strings.
   These texts are fetched and suffix-sorted together, and equal strings then lie
   side by side.
3. A common passage in ever new surroundings gives an anchor any number of texts.
   They are dealt to several suffix arrays; what is left of each is compared
   between them by the strings' hashes.

A passage that a third of all documents share never meets in one task: copies
are merged before anything is shuffled, and where many texts surround an anchor,
they are dealt out by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.suffix_groups import suffix_arrays
from linkrank.session import saved

ANCHOR = 24
#: Bytes hashed at once, segments merged at once, and bytes suffix-sorted at once.
BLOCK, MERGED, SORTED = 1 << 18, 1 << 20, 1 << 20
#: Texts around one anchor within a task from which on they are dealt out by text.
CROWD = 16
#: Texts that share a suffix array.
TOGETHER = 64

FIRST, LATER, CROWDED = 0, 1, 2
NO_ID = -(1 << 63)

SEGMENTS = "doc long, at long, strings long, anchor long, share long, body long, kind long"
FOUND = "doc long, at long, strings long, anchor long, name long"


def _hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    h = xxhash.xxh3_64_intdigest
    return np.array([h(data[i : i + n]) for i, n in zip(starts.tolist(), sizes.tolist())], dtype=np.uint64).view(np.int64)


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, where its anchor begins; the first of equals."""
    mixed = data.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    mixed ^= mixed >> np.uint32(15)
    span, factor = 1, 0x85EBCA6B
    while span < ANCHOR:  # hashes of `span` bytes make those of up to twice as many
        step = min(span, ANCHOR - span)
        mixed = mixed[:-step] * np.uint32(factor) + mixed[step:]
        mixed ^= mixed >> np.uint32(13)
        span, factor = span + step, factor * factor & 0xFFFFFFFF
    lowest = mixed.astype(np.uint64) << np.uint64(32) | np.arange(len(mixed), dtype=np.uint64)
    window, span = length - ANCHOR + 1, 1
    while span < window:
        step = min(span, window - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _segments(pieces: list[tuple[int, int, bytes]], length: int) -> np.ndarray:
    """Rows ``document, at, strings, anchor, body`` of ``(document, at, bytes)`` pieces, in their order."""
    data = b"".join(p[2] for p in pieces)
    documents, ats, sizes = np.array([(d, at, len(text)) for d, at, text in pieces]).T
    anchors = _anchors(np.frombuffer(data, dtype=np.uint8), length)
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(anchors)]
    ends = np.cumsum(sizes)
    first = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(piece) != 0)))
    owner = piece[first]
    strings = np.minimum(np.append(first[1:], len(anchors)), ends[owner] - length + 1) - first
    real = strings > 0  # others run over the end of their text
    first, owner, strings = first[real], owner[real], strings[real]
    return np.column_stack([
        documents[owner], ats[owner] + first - (ends - sizes)[owner], strings,
        _hashes(data, anchors[first], np.full(len(first), ANCHOR)), _hashes(data, first, strings + length - 1),
    ])


def _runs(rows: np.ndarray) -> np.ndarray:
    """``document, at, strings`` rows, those that touch or overlap joined."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.append(True, (np.diff(rows[:, 0]) != 0) | (rows[1:, 1] > (rows[:, 1] + rows[:, 2])[:-1]))
    begin = np.flatnonzero(new[: len(rows)])
    if not len(begin):
        return rows
    stop = np.maximum.reduceat(rows[:, 1] + rows[:, 2], begin)
    return np.column_stack([rows[begin, 0], rows[begin, 1], stop - rows[begin, 1]])


def _merged(rows: np.ndarray) -> Iterator[np.ndarray]:
    """``SEGMENTS`` columns of segments given in the order of their places."""
    rows = rows[np.argsort(rows[:, 3] ^ rows[:, 4] * 0x5851F42D4C957F2D, kind="stable")]
    new = np.append(True, (rows[1:, 3:] != rows[:-1, 3:]).any(axis=1))
    leader = np.flatnonzero(new)[np.cumsum(new) - 1]
    first, later = rows[new], _runs(rows[(rows[:, :2] != rows[leader, :2]).any(axis=1), :3])

    anchors, texts = np.unique(first[:, 3], return_counts=True)
    crowded = anchors[texts > CROWD]
    share = np.where(np.isin(first[:, 3], crowded), first[:, 4], 0)
    yield np.column_stack([first[:, :4], share, first[:, 4], np.full(len(first), FIRST)])
    # the anchors of copies don't matter any more: their places deal them out evenly
    spread = later[:, 0] * 0x5851F42D4C957F2D ^ later[:, 1] * 0x2545F4914F6CDD1D
    yield np.column_stack([later, spread, *np.full((2, len(later)), 0), np.full(len(later), LATER)])
    yield np.column_stack([*np.full((3, len(crowded)), 0), crowded, *np.full((2, len(crowded)), 0), np.full(len(crowded), CROWDED)])


def _record(rows: np.ndarray, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=[c.split()[0] for c in schema.split(", ")])


def segments(texts: DataFrame, length: int) -> DataFrame:
    """The ``SEGMENTS`` of ``texts`` (``doc, version, text``), merged as far as each task can see.

    ``at`` holds the text's ``version`` above bit 31 and the place in the text below.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            held, waiting, pieces, size = [], 0, [], 0
            for i in np.lexsort((versions, docs)).tolist():
                text = batch.column(2)[i].as_py()
                # very long texts go in parts that overlap, so that no string is lost
                for at in range(0, len(text) - length + 1, BLOCK):
                    pieces.append((docs[i], (versions[i] << 31) + at, text[at : at + BLOCK + length - 1]))
                    size += len(pieces[-1][2])
                    if size >= BLOCK:
                        held.append(_segments(pieces, length))
                        waiting += len(held[-1])
                        pieces, size = [], 0
                if waiting >= MERGED:
                    yield from (_record(rows, SEGMENTS) for rows in _merged(np.concatenate(held)))
                    held, waiting = [], 0
            if pieces:
                held.append(_segments(pieces, length))
            if held:
                yield from (_record(rows, SEGMENTS) for rows in _merged(np.concatenate(held)))

    return texts.select("doc", "version", "text").mapInArrow(cut, SEGMENTS)


def _compared(parts: DataFrame) -> DataFrame:
    """``(doc, at, strings, anchor, body)`` of later copies and, with an ``anchor``, of texts to look into."""
    around = Window.partitionBy("anchor", "share")
    ordered = around.orderBy("kind", "body", "doc", "at")
    first = F.col("kind") == FIRST
    seen = parts.withColumns({f"last_{c}": F.lag(c).over(ordered) for c in ("body", "doc", "at")}).withColumns({
        "least": F.min(F.when(first, F.col("body"))).over(around),
        "most": F.max(F.when(first, F.col("body"))).over(around),
        "crowded": F.max((F.col("kind") == CROWDED) | (F.col("share") != 0)).over(around),
    })
    copy = first & F.col("last_body").eqNullSafe(F.col("body"))
    repeated = copy & (F.col("last_doc") == F.col("doc")) & (F.col("last_at") == F.col("at"))
    later = copy | (F.col("kind") == LATER)
    asks = first & (F.col("crowded") | (F.col("least") != F.col("most")))
    return seen.where(~repeated & (later | asks)).select("doc", "at", "strings", F.when(~later, F.col("anchor")).alias("anchor"), "body")


def _sorted_out(parts: list[tuple], length: int) -> Iterator[np.ndarray]:
    """``FOUND`` columns of ``(anchor, array, arrays, doc, at, text)`` rows, whole arrays in order."""
    keys = [p[:2] for p in parts]
    begin = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
    joined = [b"".join(p[5] for p in parts[a:b]) for a, b in zip(begin, [*begin[1:], None])]
    offsets = np.cumsum([0, *map(len, joined)])[:-1]
    order = np.concatenate([a + o for a, o in zip(suffix_arrays(joined), offsets)])
    anchors, _, arrays, docs, ats = np.array([p[:5] for p in parts], dtype=np.int64).T
    sizes = np.array([len(p[5]) for p in parts])
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[inside[order] <= sizes[owner[order]] - length]  # strings that don't run into the next text

    data = b"".join(joined)
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), length)
    array = np.searchsorted(offsets, order, side="right")
    like_last = np.append(False, (strings[order[1:]] == strings[order[:-1]]).all(axis=1) & (array[1:] == array[:-1]))
    several = like_last | np.append(like_last[1:], False)
    shared, number = order[several], np.cumsum(~like_last)[several]
    doc, at = docs[owner[shared]], ats[owner[shared]] + inside[shared]
    by_place = np.lexsort((at, doc, number))
    shared, doc, at, number = shared[by_place], doc[by_place], at[by_place], number[by_place]
    new = np.append(True, np.diff(number) != 0)[: len(number)]
    leader = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[leader]) | (at != at[leader])
    gone = _runs(np.column_stack([doc, at, np.ones_like(at)])[later])
    yield np.column_stack([gone, *np.full((2, len(gone)), 0)])

    left = np.zeros(len(owner), dtype=bool)
    left[order] = True
    left[shared[later]] = False
    left = np.flatnonzero(left & (arrays > 1)[owner])
    # zero strings: nothing to remove yet
    names = _hashes(data, left, np.full(len(left), length))
    yield np.column_stack([docs[owner[left]], ats[owner[left]] + inside[left], np.zeros_like(left), anchors[owner[left]], names])


def _in_arrays(asked: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``FOUND``: later copies among the strings of ``asked``, and with 0 ``strings`` what may have one in another array."""
    sizes = asked.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("texts"), F.ceil(F.count(F.lit(1)) / TOGETHER).alias("arrays")
    )
    dealt = asked.join(sizes, "anchor").select(
        "doc", F.shiftright("at", 31).alias("version"), F.struct(
            F.least("texts", F.lit(TOGETHER)).alias("texts"), "anchor", F.pmod("body", "arrays").alias("array"), "arrays", "doc", "at",
            F.col("at").bitwiseAND((1 << 31) - 1).cast("int").alias("start"), (F.col("strings") + length - 1).cast("int").alias("size"),
        ).alias("ask"),
    )
    by_text = dealt.groupBy("doc", "version").agg(F.collect_list("ask").alias("asks"))  # bounded by the text's length
    cut = F.transform("asks", lambda a: a.dropFields("start", "size").withField("text", F.substring(F.col("text"), a["start"] + 1, a["size"])))
    parts = texts.join(by_text, ["doc", "version"]).select(F.inline(cut))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if size >= SORTED and row[:2] != held[-1][:2]:
                    yield from (_record(rows, FOUND) for rows in _sorted_out(held, length))
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield from (_record(rows, FOUND) for rows in _sorted_out(held, length))

    # arrays of like size lie together, which keeps their side-by-side sorting busy
    return parts.repartition("anchor", "array").sortWithinPartitions("texts", "anchor", "array").mapInArrow(sort, FOUND)


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, at, strings)``: runs of strings of ``length`` bytes that also start earlier."""
    compared = saved(_compared(segments(texts, length)), "repeated-text")
    found = saved(_in_arrays(compared.where("anchor is not null"), texts, length), "repeated-text")
    left = found.where("strings = 0")
    place = F.struct("doc", "at")
    # each array leaves a string once, so a common one has a row for every array
    so_far = Window.partitionBy("anchor", "name").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = left.withColumn("first", F.first(place).over(so_far)).where(place != F.col("first"))
    return (
        compared.where("anchor is null").select("doc", "at", "strings")
        .unionAll(found.where("strings > 0").select("doc", "at", "strings"))
        .unionAll(across.select("doc", "at", F.lit(1).cast("long")))
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` lists the maximal removed byte ranges as ``(start, length)``, and
    ``kept`` is what remains of the text's UTF-8 bytes, joined; it may break a
    character.  A null text is empty, a null ``doc_id`` comes before all others.
    Rows that repeat both id and text count as one document; texts that share an
    id are ordered by their checksums.  Extra columns are ignored, an empty table
    gives no rows.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), binary.alias("text"), "doc_id")
    # checksums are carried along with every segment, but only texts that share an id need them
    shared = not texts.groupBy("doc").count().where("count > 1").isEmpty()
    texts = texts.select("doc", (F.crc32("text") if shared else F.lit(0).cast("long")).alias("version"), "text", "doc_id")

    runs = repeated_runs(texts.select("doc", "version", "text"), length)
    by_text = runs.groupBy("doc", F.shiftright("at", 31).alias("version")).agg(
        F.collect_list(F.struct(F.col("at").bitwiseAND((1 << 31) - 1).alias("start"), "strings")).alias("runs")  # bounded by the text's length
    )

    @F.pandas_udf("starts array<long>, lengths array<long>, kept binary")
    def clean(text: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, first, number in zip(text, starts, strings):
            if first is None:
                rows.append(([], [], whole))
                continue
            _, first, covered = _runs(np.column_stack([np.zeros_like(first), first, number + length - 1])).T
            edges = [0, *np.column_stack([first, first + covered]).ravel().tolist(), len(whole)]
            rows.append((first, covered, b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["starts", "lengths", "kept"])

    joined = texts.join(by_text, ["doc", "version"], "left").withColumn("made", clean("text", "runs.start", "runs.strings"))
    removed = F.arrays_zip(F.col("made.starts").alias("start"), F.col("made.lengths").alias("length"))
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("removed"), "made.kept")
