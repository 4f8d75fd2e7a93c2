r"""Benchmark passages in training documents, also with other numbers, names or units.

Texts become templates: words are lower-cased and stripped of punctuation, and
numbers, names and units give way to typed placeholders.  Windows of template
words are hashed, and documents are hash-joined to the benchmark on them.

A window with the item's own values is a copy.  One with other values may be
chance ("<name> has <number> ...").  It therefore counts only if it has enough
words outside slots, and if the values correspond one to one over the run of
such windows: wherever the item repeats a value, the document repeats its own,
and where the item's differ, so do the document's.

Stock phrases ("She was born in <name> on <number> <name>") pass that test too.
A document is dropped for changed passages only if they are long, or most of an item.

A name is a capitalised word inside a sentence, a number any word with a digit,
a unit one of ``UNITS`` after a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words read as units when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams ounce ounces lb lbs pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes min hour hours h day days "
    "week weeks month months year years percent dollar dollars euro euros cent cents degrees watts volts"
).split()

NAME, UNIT = "\u0001", "\u0002"
SLOT = rf"^[{NAME}{UNIT}]|\p{{Nd}}"

#: Rows of benchmark windows up to which they are sent to every task (some 40 bytes each).
BROADCAST_ROWS = 1_000_000

#: Windows after which a changed passage is too long for a stock phrase.
LONG = 3


def marked_words(text: Column) -> Column:
    """The text's words, bare and in lower case, names and units led by their mark."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;]\s{1,4})", NAME)
    marked = F.regexp_replace(marked, rf"(?<=\p{{Nd}}\s)(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", UNIT)
    bare = F.regexp_replace(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}]+", " ")
    return F.lower(F.trim(bare))


def template(words: Column) -> Column:
    """The same words with a placeholder in each slot."""
    words = F.regexp_replace(words, rf"{NAME}\S++", "<name>")
    words = F.regexp_replace(words, rf"{UNIT}\S++", "<unit>")
    return F.regexp_replace(words, r"(?<!\S)[^\s\p{Nd}]*+\p{Nd}\S*+", "<number>")


def _windows(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``(key, words, size, at, hash)``: every window of the given lengths, ``at`` from 1."""
    words = texts.select(F.col(key), marked_words(F.col("text")).alias("text"))
    words = words.select(key, F.split("text", " ").alias("words"), F.split(template(F.col("text")), " ").alias("template"))

    def of(size: int) -> Column:
        starts = F.when(F.size("template") >= size, F.sequence(F.lit(1), F.size("template") - (size - 1)))
        found = F.transform(starts, lambda i: F.xxhash64(F.slice("template", i, size)))
        return F.coalesce(found, F.array().cast("array<long>"))

    parts = [words.select(key, "words", "template", F.lit(size).alias("size"), F.posexplode(of(size)).alias("at", "hash")) for size in lengths]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    return whole.withColumn("at", F.col("at") + 1)


def _passages(docs: DataFrame, benchmark: DataFrame, window: int, literals: int) -> DataFrame:
    """What ``contaminated`` returns, and whether each passage is ``certain`` to come from the item."""
    items = benchmark.select("item_id", "text")
    n_words = F.size(F.split(marked_words(F.col("text")), " "))
    sizes = items.select(F.least(n_words, F.lit(window)).alias("size")).where(F.col("size") >= literals).distinct()
    lengths = sorted(r["size"] for r in sizes.collect()) or [window]  # at most `window` values

    # an item's first word may be a name too, which shows once the item stands inside a sentence
    quoted = items.select("item_id", F.explode(F.array("text", F.concat(F.lit(", "), "text"))).alias("text"))
    own = _windows(quoted, "item_id", lengths).where((F.col("size") == window) | (F.size("template") == F.col("size")))
    here = F.slice("words", F.col("at"), F.col("size"))
    bare = F.size(F.filter(F.slice("template", F.col("at"), F.col("size")), lambda w: ~w.startswith("<")))
    own = own.select(
        "item_id", F.col("at").alias("item_at"), "size", "hash", here.alias("item_words"),
        (bare < literals).alias("exact"), F.size("template").alias("item_length"),
    ).distinct()
    # templates of little but slots fit many texts, so windows of these are joined by their words
    key = F.when(F.col("exact"), F.xxhash64("item_words")).otherwise(F.col("hash"))
    templates = own.select("hash", "size", "exact").distinct()
    own = own.select("item_id", "item_at", "size", "item_words", "exact", "item_length", key.alias("key"))
    found = _windows(docs.select("doc_id", "text"), "doc_id", lengths)
    if own.count() <= BROADCAST_ROWS:
        own, templates = F.broadcast(own), F.broadcast(templates)
        found = found.join(templates, ["hash", "size"]).select("doc_id", "size", "at", "hash", "exact", here.alias("doc_words"))
    else:
        found = found.select("doc_id", "size", "at", "hash", here.alias("doc_words")).join(templates, ["hash", "size"])
    key = F.when(F.col("exact"), F.xxhash64("doc_words")).otherwise(F.col("hash"))
    matches = found.withColumn("key", key).join(own, ["key", "size", "exact"])
    changed = F.col("item_words") != F.col("doc_words")
    matches = matches.where(~(F.col("exact") & changed))

    places = F.sequence(F.col("at"), F.col("at") + F.col("size") - 1).alias("place")
    slots = F.filter(F.arrays_zip(places, "item_words", "doc_words"), lambda s: s["item_words"].rlike(SLOT))
    matches = matches.select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_length", changed.alias("changed"),
        F.col("at").alias("first"), (F.col("at") + F.col("size")).alias("end"), F.when(changed, slots).alias("slots"),
    )
    same = ["doc_id", "item_id", "shift", "item_length"]
    runs = _joined_up(matches, [*same, "changed"]).groupBy(*same, "changed", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["item_words"], s["doc_words"])))
    runs = runs.withColumn("pairs", pairs)
    one_to_one = (F.size(F.array_distinct("pairs.item_words")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.doc_words")) == F.size("pairs"))
    length = F.col("end") - F.col("first")
    outside = length - F.size(F.array_distinct("slots.place"))
    telling = (outside >= window) & ((length >= LONG * window) | (2 * length >= F.col("item_length")))
    runs = runs.where(~F.col("changed") | one_to_one).select(*same, "changed", "first", "end", (~F.col("changed") | telling).alias("certain"))
    return _joined_up(runs, same).groupBy(*same, "run").agg(
        F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("n_words"),
        F.max("changed").alias("changed"), F.max("certain").alias("certain"),
    ).select("doc_id", "item_id", "first_word", "n_words", "changed", "certain")


def _joined_up(spans: DataFrame, key: list[str]) -> DataFrame:
    """``spans`` (``first``, and ``end`` behind the last word) with a ``run`` that those which touch or overlap share."""
    order = Window.partitionBy(*key).orderBy("first", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= before, 0).otherwise(1)
    return spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).drop("starts")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, literals: int = 5) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, changed)`` for each benchmark passage in a document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  A
    passage is ``window`` or more template words in a row, or a whole item that
    is shorter but has at least ``literals`` words.  Windows in which a slot
    holds another value than the item's need ``literals`` words outside slots;
    ``changed`` tells that the passage has such windows.  Null and empty texts
    match nothing, a null id is a value like any other, rows that repeat an id
    count as one, and extra columns are ignored.
    """
    return _passages(docs, benchmark, window, literals).drop("certain")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, literals: int = 5) -> DataFrame:
    """The rows and columns of ``docs`` without benchmark passages.

    Passages with the item's own values always count.  Changed ones count if
    they have ``window`` words outside slots and are ``LONG`` windows long or
    half of their item; shorter ones may be stock phrases.
    """
    found = _passages(docs, benchmark, window, literals).where("certain").select(F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found_id"]), "left_anti")
