"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only the number of pieces of each length matters for the packing, so the plan
is made from that histogram, which has at most ``capacity`` rows however large
the corpus is:

1. Large lengths are split into groups of equal piece count and rounded up to
   the group's largest length, which leaves few sizes.
2. For these sizes, configurations (sets of sizes that share a sequence) are
   chosen to fill sequences to the brim, each used as often as counts allow.
3. Actual pieces replace the rounded ones, which frees what rounding wasted.
4. Small pieces go, largest first, where the least room is left that holds them.

The plan is a short list of intervals "the pieces numbered from ``a`` to ``b``
among those of length L go to the sequences from ``s``"; one broadcast join on
the length applies it to all pieces.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.ordering import running_totals
from linkrank.session import saved

#: Runs of blanks and line feeds with the word after them: no token spans two.
CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Chunks whose ids a worker remembers; frequent ones are among the first it meets.
REMEMBERED = 900_000
END_OF_DOCUMENT = 0

#: Tokens that a worker hands over together.
HANDED = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, row long, ids array<int>"


@cache
def _encoder(path: str):
    """A function from a text to its ids as little-endian 32-bit numbers.

    Most words recur, so the ids of each chunk are remembered; splitting there
    gives the ids of the whole text, as byte-level tokens never run from a
    word into the space behind it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def ids_of(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode(text: str) -> bytes:
        if OTHER_SPACE.search(text):
            return ids_of([text])[0]
        chunks = CHUNKS.findall(text)
        new = list({c for c in chunks if c not in known})
        found = dict(zip(new, ids_of(new)))
        if len(known) < REMEMBERED:
            known.update(found)
            return b"".join(map(known.__getitem__, chunks))
        return b"".join([found[c] if c in found else known[c] for c in chunks])

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, row, ids)`` of every document.

    A document is its text's ids and a closing 0.  One longer than ``capacity``
    is cut into full pieces, of which only the first may be shorter.  ``row`` is a
    number of its own for each piece; ``ids`` is null unless ``with_ids``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer)
        row, tokens, rows = TaskContext.get().partitionId() << 40, 0, []

        def handed() -> pd.DataFrame:
            columns = ["doc_id", "piece", "start", "length", "ids_crc32", "row", "ids"]
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                n = len(ids) // 4
                first = n % capacity or capacity
                edges = [0, *range(first, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), row, np.frombuffer(part, "<i4") if with_ids else None))
                    row += 1
                tokens += n
                if tokens >= HANDED:
                    yield handed()
                    tokens, rows = 0, []
        yield handed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def _fullest(sizes: list[int], left: dict[int, int], room: int) -> list[int]:
    """The sizes, each at most as often as ``left`` allows, that fill ``room`` best."""
    reach, steps = 1, []
    whole = (1 << (room + 1)) - 1
    for size in sizes:
        if size > room:
            continue
        for _ in range(min(left[size], room // size)):
            more = (reach | reach << size) & whole
            if more == reach:
                break
            steps.append((size, reach))
            reach = more
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def plan(counts: dict[int, int], capacity: int, groups: int = 256, small: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """Intervals ``(length, first, pieces, sequence, offset)`` that place all pieces.

    ``counts`` gives the number of pieces of each length.  The ``pieces`` pieces
    of that length from number ``first`` on go to as many sequences from
    ``sequence`` on, each at ``offset``.  ``small`` is the largest length that
    waits for step 4 (by default a sixteenth of the capacity).
    """
    small = capacity // 16 if small is None else small
    large = sorted((n for n in counts if n > small), reverse=True)
    share = max(1, sum(counts[n] for n in large) // groups)

    members: dict[int, list[list[int]]] = {}  # rounded size: [length, next number, pieces left]
    size, held = 0, share
    for length in large:
        if held >= share:
            size, held = length, 0
        members.setdefault(size, []).append([length, 0, counts[length]])
        held += counts[length]

    left = {s: sum(m[2] for m in own) for s, own in members.items()}
    intervals: list[tuple[int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (sequence, how many)
    sequences = 0
    while left:
        first = max(left)
        left[first] -= 1
        chosen = [first, *_fullest(sorted((s for s in left if left[s]), reverse=True), left, capacity - first)]
        left[first] += 1
        uses = {s: chosen.count(s) for s in chosen}
        times = min(left[s] // k for s, k in uses.items())
        for s, k in uses.items():
            left[s] -= k * times
            if not left[s]:
                del left[s]
        while times:
            # as many sequences in a row as get the same actual lengths
            run = min([times, *(max(1, members[s][0][2] // k) for s, k in uses.items())])
            offset = 0
            for s in chosen:
                own = members[s][0]
                intervals.append((own[0], own[1], run, sequences, offset))
                own[1] += run
                own[2] -= run
                offset += own[0]
                if not own[2]:
                    members[s].pop(0)
            gaps[capacity - offset].append((sequences, run))
            sequences += run
            times -= run

    for length in sorted((n for n in counts if n <= small), reverse=True):
        number, todo = 0, counts[length]
        room = length
        while todo:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:
                opened = -(-todo // (capacity // length))
                gaps[capacity].append((sequences, opened))
                sequences += opened
                room = capacity
            at, n = gaps[room].pop()
            used = min(n, todo)
            if used < n:
                gaps[room].append((at + used, n - used))
            intervals.append((length, number, used, at, capacity - room))
            gaps[room - length].append((at, used))
            number, todo = number + used, todo - used
            room = max(length, room - length)
    return intervals


def sequences_of(intervals: list[tuple[int, int, int, int, int]]) -> int:
    """How many sequences a plan fills."""
    return max((sequence + n for _, _, n, sequence, _ in intervals), default=0)


def shortest_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The best of several plans, which differ in the lengths that wait for step 4.

    In the last one all do, so it is never worse than best-fit decreasing.
    """
    return min((plan(counts, capacity, small=s) for s in (capacity // 16, capacity // 4, capacity)), key=sequences_of)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, and
    shuffles all columns.  Sequences are filled from 0 without gaps; none
    exceeds ``capacity``.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    before, starts = 0, {}
    for length in sorted(counts):
        starts[length], before = before, before + counts[length]
    rows = [
        (length, starts[length] + first, starts[length] + first + n, sequence - starts[length] - first, offset)
        for length, first, n, sequence, offset in shortest_plan(counts, capacity)
    ]
    intervals = pieces.sparkSession.createDataFrame(rows, "length long, low long, high long, shift long, offset long")
    numbered = running_totals(
        pieces.withColumn("_one", F.lit(1).cast("long")), ["length", "doc_id", "piece"], {"_number": "_one"}
    )
    # the intervals follow from the lengths that exist, at most `capacity` of them, not from the number of pieces
    return (
        numbered.join(F.broadcast(intervals), "length").where("_number >= low and _number < high")
        .select(*pieces.columns, (F.col("_number") + F.col("shift")).alias("sequence_id"), "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with the sequence and offset where each one goes.

    Columns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and,
    with ``with_ids``, ``ids``.  A null or empty text is one piece holding only
    the closing 0.  Extra columns are ignored; an empty table gives no rows.
    Rows that repeat a ``doc_id`` are packed each for itself.
    """
    pieces = token_pieces(docs, tokenizer, capacity, with_ids)
    if not with_ids:
        return pack(saved(pieces.drop("row", "ids"), "packing"), capacity)
    pieces = saved(pieces, "packing")
    # the ids move once, to their places, and stay out of the ordering
    places = saved(pack(pieces.select("row", "length", "doc_id", "piece"), capacity).select("row", "sequence_id", "offset"), "packing")
    return pieces.join(places, "row").select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
