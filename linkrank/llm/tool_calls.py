"""Conversations with tool calls as canonical JSON messages, ready for training.

Calls are hash-joined to their results by identifier and put in an order in
which every call comes after those whose results it uses.  Arguments are checked
against the tool's schema.  Each message becomes one line of JSON with sorted
keys and no blanks, so equal messages are equal strings.

A call uses an earlier result by naming it, as in ``{"page": "$call_7"}``.  What
an earlier turn returned is there already, so only calls of one turn need
ordering, in rounds: each settles the calls whose needs are met.  The number of
rounds is the longest chain within a turn, and only unsettled calls take part.

Identifiers may start again in every turn.  A result then belongs to the latest
call of its name, and a call that names one means that of its own turn, if any.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import saved

REFERENCE = r'"\$([^"\\]+)"'
HALF_PAIR = re.compile("[\ud800-\udfff]")
#: JSON types by their schema names.
TYPES: dict[str, tuple[type, ...]] = {
    "string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,), "array": (list,), "object": (dict,),
    "null": (type(None),),
}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no blanks and plain Unicode; halves of surrogate pairs, as in cut-off output, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _fits(value: Any, kind: str | list[str] | None) -> bool:
    """Whether a value has the type, or one of the types, that a schema names."""
    if isinstance(kind, list):
        return any(_fits(value, k) for k in kind)
    return isinstance(value, TYPES.get(kind, (object,))) and (kind in ("boolean", None) or not isinstance(value, bool))


def argument_problem(arguments: Any, schema: dict | None, references: Collection[str] = ()) -> str | None:
    """The first way in which parsed ``arguments`` break ``schema``, or None.

    ``$`` and one of ``references`` stands for a value of any kind.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    properties, further = schema.get("properties", {}), schema.get("additionalProperties", True)
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing argument {name}"
    for name in sorted(arguments):
        value, rule = arguments[name], properties.get(name, further)
        if rule is False:
            return f"unexpected argument {name}"
        if rule is True or isinstance(value, str) and value.startswith("$") and value[1:] in references:
            continue
        if not _fits(value, rule.get("type")):
            return f"argument {name} is not of type {rule['type']}"
        if value not in rule.get("enum", [value]):
            return f"argument {name} is not an allowed value"
    return None


def checked_call(call_id: str | None, tool: str | None, arguments: str | None, schema: str | None,
                 references: Collection[str] | None = None) -> tuple[str, str | None]:
    """The call as a canonical assistant message, and what is wrong with its arguments.

    Arguments that aren't JSON stay in the message as the string they are.
    """
    try:
        parsed = json.loads(arguments or "")
        text = canonical(parsed)
    except (ValueError, RecursionError):
        text, problem = arguments, "arguments are not JSON"
    else:
        try:
            problem = argument_problem(parsed, json.loads(schema) if schema else None, () if references is None else set(references))
        except (ValueError, TypeError, AttributeError, KeyError, RecursionError):
            problem = "the tool's schema is broken"
    call = {"id": call_id, "type": "function", "function": {"name": tool, "arguments": text}}
    return canonical({"role": "assistant", "content": None, "tool_calls": [call]}), problem


def linked_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct calls (``part`` 1) and the distinct results that belong to one (``part`` 2).

    Both have ``conv_id, at, call_id``, where ``at`` wraps the call's turn, so that
    a null turn equals another; ``n_calls`` and ``n_results`` count what shares these.
    A result belongs to the latest call of its name up to its own turn, else to the first.
    """
    nothing, at, key = F.lit(None).cast("string"), F.struct("turn").alias("at"), ["conv_id", "call_id"]
    asked = calls.select(*key, at, F.lit(1).alias("part"), "tool", "arguments", nothing.alias("content")).distinct()
    turns = asked.groupBy(*key).agg(F.collect_set("at").alias("asked_at"))  # a conversation's turns at most
    owner = F.coalesce(F.array_max(F.filter("asked_at", lambda t: t <= F.struct("turn"))), F.array_min("asked_at"))
    given = results.join(turns, key).select(
        *key, owner.alias("at"), F.lit(2).alias("part"), nothing.alias("tool"), nothing.alias("arguments"), "content"
    )
    rows = asked.unionByName(given.distinct())
    group = Window.partitionBy("conv_id", "call_id", "at")
    return rows.withColumns({f"n_{name}": F.count(F.when(F.col("part") == part, 1)).over(group) for name, part in (("calls", 1), ("results", 2))})


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, at, call_id, waits, unmet, references, level)`` of the calls that use results.

    ``level`` is one above the highest level of its own turn that a call
    ``waits`` for, and null for calls in a circle or behind one.  ``unmet``
    tells that a call uses a result of a later turn, and ``references``
    lists the calls it names.
    """
    key = ["conv_id", "at", "call_id"]
    named = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))
    places = calls.select("conv_id", "at", F.col("call_id").alias("needed")).distinct()
    first = places.groupBy("conv_id", "needed").agg(F.min("at").alias("first_at"))
    needs = calls.select(*key, F.explode(named).alias("needed")).distinct()
    # what no call of the conversation is named, such as "$100", is plain text
    needs = needs.join(first, ["conv_id", "needed"]).join(places.withColumn("here", F.lit(True)), ["conv_id", "at", "needed"], "left")
    earlier = F.coalesce(F.col("first_at") < F.col("at"), F.lit(False))
    own_turn = F.col("here").isNotNull() & ~((F.col("needed") == F.col("call_id")) & earlier)  # its own name means an earlier call
    needs = saved(needs.select(*key, "needed", own_turn.alias("own_turn"), (~own_turn & ~earlier).alias("unmet")), "tool-calls")
    waiting = needs.where("own_turn").select(*key, "needed")
    levels = waiting.select(*key, F.lit(0).alias("level")).limit(0)
    callers, level = saved(waiting.select(*key).distinct(), "tool-calls"), 1
    while not callers.isEmpty():
        blocked = saved(
            waiting.join(callers, key, "left_semi")
            .join(callers.select("conv_id", "at", F.col("call_id").alias("needed")), ["conv_id", "at", "needed"], "left_semi")
            .select(*key).distinct(),
            "tool-calls",
        )
        settled = saved(callers.join(blocked, key, "left_anti").withColumn("level", F.lit(level)), "tool-calls")
        if settled.isEmpty():  # only circles are left
            break
        levels, callers, level = levels.unionByName(settled), blocked, level + 1
    users = needs.groupBy(*key).agg(F.max("own_turn").alias("waits"), F.max("unmet").alias("unmet"), F.collect_set("needed").alias("references"))
    return users.join(levels, key, "left")


def chat_messages(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(conv_id, turn, level, call_id, part, json, problem)``, one row per message.

    Takes ``messages`` (``conv_id, turn, role, text``), ``calls`` (``conv_id, turn,
    call_id, tool, arguments``), ``results`` (``conv_id, turn, call_id, content``)
    and ``schemas`` (``tool, schema``, a JSON schema of the arguments).

    A conversation reads in the order of ``turn, level, call_id, part``: part 0 is
    the turn's own text, 1 a call and 2 its result.  Calls that agree in turn,
    identifier, tool and arguments are one.  ``problem`` names the first thing
    wrong with a call: an identifier that other calls of the turn have too or that
    has several results, its arguments, what it needs, or a missing result.
    Results of no known call are left out.  Null texts become empty, rows with a
    null ``conv_id`` or ``call_id`` where one is needed are ignored, repeated
    messages are one, extra columns are ignored, empty tables give no rows.
    """

    @F.pandas_udf("json string, problem string")
    def call_message(ids: pd.Series, tools: pd.Series, arguments: pd.Series, schema: pd.Series, references: pd.Series) -> pd.DataFrame:
        rows = [checked_call(*r) for r in zip(ids, tools, arguments, schema, references)]
        return pd.DataFrame(rows, columns=["json", "problem"], dtype=object)

    @F.pandas_udf("string")
    def plain_message(roles: pd.Series, texts: pd.Series, ids: pd.Series) -> pd.Series:
        rows = zip(roles, texts, ids)
        return pd.Series(
            [canonical({"role": r, "content": t or ""} | ({"tool_call_id": i} if i is not None else {})) for r, t, i in rows], dtype=object
        )

    known = calls.where("conv_id is not null and call_id is not null")
    answers = results.where("conv_id is not null and call_id is not null")
    linked = saved(linked_calls(known, answers), "tool-calls")
    levels = call_levels(linked.where("part = 1"))
    level = F.when(F.col("waits"), F.col("level")).otherwise(0)
    linked = linked.join(levels, ["conv_id", "at", "call_id"], "left").withColumns({"level": level, "turn": F.col("at.turn")})
    rules = schemas.where("tool is not null").groupBy("tool").agg(F.min("schema").alias("schema"))
    checked = linked.where("part = 1").join(rules, "tool", "left").withColumn("made", call_message("call_id", "tool", "arguments", "schema", "references"))
    problem = F.coalesce(
        F.when(F.col("n_calls") > 1, "identifier names several calls"),
        F.when(F.col("n_results") > 1, "identifier has several results"),
        "made.problem",
        F.when(F.col("level").isNull(), "calls use each other's results"),
        F.when(F.col("unmet"), "uses a result that isn't there yet"),
        F.when(F.col("n_results") == 0, "no result"),
    )
    nothing = F.lit(None).cast("string")
    order = ["conv_id", "turn", "level", "call_id"]
    asked = checked.select(*order, F.lit(1).alias("part"), "made.json", problem.alias("problem"))
    answered = linked.where("part = 2").select(
        *order, F.lit(2).alias("part"), plain_message(F.lit("tool"), "content", "call_id").alias("json"), nothing.alias("problem")
    )
    said = messages.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", F.lit(-1).alias("level"), nothing.alias("call_id"), F.lit(0).alias("part"),
        plain_message("role", "text", nothing).alias("json"), nothing.alias("problem"),
    )
    return said.unionByName(asked).unionByName(answered)
