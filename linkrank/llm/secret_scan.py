"""Finds credentials in texts: by their known forms, and by how random they look.

Three patterns find what is called a password or token, access keys, and long
hexadecimal strings.  Other long strings go through a battery of tests.  The
alphabet that a string uses (hexadecimal, base 32, 36, 62 or 64) says how a
random one would look; each test then asks whether an ordinary string could
look as random as this one does:

* chi-squared: are the letters of the alphabet used evenly, or as in language?
* runs: does it change between small letters, capitals and digits as often as
  chance does, or keep to one kind as names do?
* serial correlation: is a character independent of the one before, or do they
  count up or repeat?

A string is only as suspicious as its weakest test.  Longer strings give the
tests more to go on, and short ordinary strings are far more frequent than
short secrets, so the level is set for each length band: by Benjamini and
Hochberg's rule over the strings of the whole corpus, at most ``error`` of those
reported are expected to be ordinary.

Everything is a column expression over the text.  Only counts by length band
and strength, a bounded table, are shuffled, and no secret is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import saved

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

#: (characters, size of the alphabet, chance that two random neighbours are of different kinds)
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.47),
    (r"^[A-Z2-7]+$", 32, 0.30),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.40),
    (r"^[0-9A-Za-z]+$", 62, 0.62),
    (r"^([0-9A-Za-z+/]+|[0-9A-Za-z_-]+)$", 64, 0.64),
]
#: How often two letters of written language are equal.
LANGUAGE = 0.065
#: Neighbours that are correlated this much, or more, are a pattern.
ORDERED = 0.7
#: Strengths are counted in steps of a tenth of a standard deviation.
STEPS = 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running_sums(values: Column, width: int = 500) -> Column:
    """Sums up to and including each element, in blocks, so that long arrays aren't copied for each element."""

    def sums(of: Column) -> Column:
        return F.aggregate(of, F.array().cast("array<int>"), lambda done, v: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + v))

    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(width)), lambda first: sums(F.slice(values, first, width)))
    return _let(blocks, lambda parts: _let(sums(F.transform(parts, lambda p: F.element_at(p, -1))), lambda totals: F.flatten(
        F.transform(parts, lambda p, i: F.transform(p, lambda v: v + F.when(i > 0, totals[i - 1]).otherwise(0))))))


def _pieces(text: Column, pattern: str) -> Column:
    """The text as an array of ``(gap, hit)``, each match after the gap before it; null without a match."""
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, F.zip_with(F.split(text, pattern), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))))


def _spans(pieces: Column) -> Column:
    """``(start, end, hit)`` of every match, in code points."""
    sizes = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))
    placed = _let(sizes, lambda s: F.zip_with(pieces, _running_sums(s), lambda p, end: F.struct(
        (end - F.length(p["hit"])).alias("start"), end.alias("end"), p["hit"].alias("hit"))))
    return F.coalesce(F.filter(placed, lambda s: s["hit"].isNotNull()), F.array().cast("array<struct<start:int,end:int,hit:string>>"))


def _is_assigned(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 12


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))


def _by_encoding(text: Column, position: int) -> Column:
    """The value of the first encoding whose characters suffice; null if none do, or for digits alone, which number things."""
    value = F.when(text.rlike("^[0-9]+$"), F.lit(None))
    for encoding in ENCODINGS:
        value = value.when(text.rlike(encoding[0]), F.lit(float(encoding[position])))
    return value


def strength(text: Column) -> Column:
    """Standard deviations by which the weakest test speaks against an ordinary string; null if no encoding fits."""
    n = F.length(text).cast("double")

    def evenness(size: Column) -> Column:
        same = F.greatest(F.lit(LANGUAGE), 2 / size)
        squares = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda done, c: done + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2)))
        # chi-squared is size / n * squares - n; its law follows from the number of equal pairs
        chi, usual = size / n * squares - n, size * (1 + (n - 1) * same) - n
        pairs = n * (n - 1) * (2 * same * (1 - same) + (n - 2) * same * same / 4)
        return (usual - chi) / (size / n * F.sqrt(pairs))

    def variety(chance: Column) -> Column:
        changes = F.length(F.regexp_replace(text, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", ".")) - 1
        usual = chance / 2
        return (changes - (n - 1) * usual) / F.sqrt((n - 1) * usual * (1 - usual))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("double"))
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("products"))
    moments = F.aggregate(codes, start, lambda m, c: F.struct(
        c.alias("last"), (m["sum"] + c).alias("sum"), (m["squares"] + c * c).alias("squares"), (m["products"] + m["last"] * c).alias("products")))

    def independence(m: Column) -> Column:
        around = m["products"] + m["last"] * F.ascii(text)
        spread = n * m["squares"] - m["sum"] * m["sum"]
        correlation = F.when(spread > 0, F.abs((n * around - m["sum"] * m["sum"]) / spread)).otherwise(1.0)
        return (F.atanh(F.lit(ORDERED)) - F.atanh(F.least(correlation, F.lit(0.999)))) * F.sqrt(n - 3)

    return _let(_by_encoding(text, 1), lambda size: F.when(
        size.isNotNull(), F.least(evenness(size), variety(_by_encoding(text, 2)), _let(moments, independence))))


def _tail(deviations: Column) -> Column:
    """Chance that a normal value exceeds its mean by so many standard deviations (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * deviations + 0.07056 * F.pow(deviations, F.lit(3))))


def _levels(marked: DataFrame, error: float) -> DataFrame:
    """One row ``(levels)``: the least strength step that counts, by length band."""
    steps = marked.select(F.inline("candidates")).groupBy("band", "step").count()
    stronger = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = steps.withColumn("found", F.sum("count").over(stronger)).withColumn("tested", F.sum("count").over(Window.partitionBy("band")))
    passed = ranked.where(_tail(F.col("step") / STEPS) * F.col("tested") <= error * F.col("found"))
    lowest = passed.groupBy("band").agg(F.min("step").alias("step"))
    return lowest.agg(F.map_from_entries(F.collect_list(F.struct("band", "step"))).alias("levels"))


def find_secrets(docs: DataFrame, error: float = 0.01) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``.

    ``secrets`` lists ``(start, end, kind)`` by start, in code points with the
    end exclusive.  Each of the three patterns takes its leftmost matches that
    don't overlap; a named value has 12 characters or more.  Kind ``random``
    never overlaps those.  A null or empty text has none.  Rows that repeat are
    each searched; extra columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select("doc_id", text.alias("text"), _pieces(text, ASSIGNED).alias("named"))
    blanked = F.array_join(F.flatten(F.transform("named", lambda p: F.array(
        p["gap"], F.when(_is_assigned(p["hit"]), F.repeat(F.lit(" "), F.length(p["hit"]))).otherwise(p["hit"])))), "")
    known = F.concat(
        _of_kind(F.filter(_spans(F.col("named")), lambda s: _is_assigned(s["hit"])), "assign"),
        _of_kind(_let(_pieces(F.col("text"), ACCESS), _spans), "access"),
        _of_kind(_let(_pieces(F.col("text"), HEX), _spans), "hex"),
    )
    others = F.filter(
        _let(_pieces(F.coalesce(blanked, "text"), CANDIDATE), _spans), lambda s: ~s["hit"].rlike(f"{ACCESS}|{HEX}")
    )
    rated = F.transform(others, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.floor(F.log2(F.length(s["hit"]))).cast("int").alias("band"), F.floor(strength(s["hit"]) * STEPS).cast("int").alias("step")))
    marked = saved(
        named.select("doc_id", known.alias("known"), F.filter(rated, lambda s: s["step"].isNotNull()).alias("candidates")), "secrets"
    )
    random = F.filter("candidates", lambda s: s["step"] >= F.col("levels")[s["band"]])
    spans = F.array_sort(F.concat("known", _of_kind(random, "random")))
    kinds = F.array(*map(F.lit, KINDS))
    # the levels are a single row
    return marked.crossJoin(F.broadcast(_levels(marked, error))).select(
        "doc_id", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kinds[s["rank"]].alias("kind"))).alias("secrets")
    )
