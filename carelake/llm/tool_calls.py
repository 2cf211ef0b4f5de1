"""Linking tool calls to their results for chat training data.

Calls and results meet by identifier. A call may use the result of another one
by naming it in its arguments as ``"$<call id>"``; such calls come after the
ones they name. Arguments are checked against the tool's JSON schema, and each
linked call is written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "number": (int, float), "integer": int}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_CHECKED = pa.struct([("arguments", pa.string()), ("problem", pa.string()), ("uses", pa.list_(pa.string()))])


def canonical(value: Any) -> str:
    """JSON with sorted keys and no optional white space; equal values give equal text.

    Half of a surrogate pair, as in text that was cut off, stays an escape.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _LONE_SURROGATE.sub(lambda c: f"\\u{ord(c[0]):04x}", text)


def problem_with(value: Any, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which ``value`` departs from ``schema``, or None.

    Knows type, enum, properties, required, additionalProperties, items, minimum
    and maximum.
    """
    kind = schema.get("type")
    kinds = kind if isinstance(kind, list) else [kind] if kind else []
    if kinds and not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("number", "integer")) for k in kinds):
        return f"{where} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not one of the allowed values"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{where} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in sorted(schema.get("required", [])):
            if name not in value:
                return f"{where}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{where}.{name} is not known"
            if found := problem_with(value[name], known.get(name, {}), f"{where}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := problem_with(item, schema.get("items", {}), f"{where}[{i}]"):
                return found
    return None


def _named(value: Any) -> list[str]:
    """Call ids that the value names."""
    if isinstance(value, str):
        return [value[1:]] if value[:1] == "$" and len(value) > 1 else []
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return [n for x in inner for n in _named(x)]


def _reject_constant(name: str) -> None:
    raise ValueError(name)


def check_call(name: str | None, arguments: str | None, tools: dict[str, dict]) -> dict:
    """Canonical arguments (null if they are no JSON), the first problem, and the calls they name."""
    try:
        value = json.loads(arguments or "", parse_constant=_reject_constant)
        text, uses = canonical(value), sorted({_LONE_SURROGATE.sub("\ufffd", n) for n in _named(value)})
    except (ValueError, RecursionError):
        return {"arguments": None, "problem": "arguments are not JSON", "uses": []}
    problem = problem_with(value, tools[name]) if name in tools else "unknown tool"
    return {"arguments": text, "problem": problem and _LONE_SURROGATE.sub("\ufffd", problem), "uses": uses}


def checked(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    @F.arrow_udf("struct<arguments:string,problem:string,uses:array<string>>")
    def check(names: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([check_call(n, a, tools) for n, a in zip(names.to_pylist(), texts.to_pylist())], _CHECKED)

    return check(name, arguments)


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, nth, step) so that (step, turn) puts every call after those it uses.

    Takes calls (conv_id, call_id, nth, turn, uses), where ``nth`` counts the calls
    that share an identifier, by turn. A name means the latest call of an earlier
    turn that has it, or else the first one. Where calls only use earlier turns,
    the turns are an order already and every step is 0. The other conversations
    are taken apart in rounds, each with all calls that wait for none left. Calls
    that wait for each other have a null step.
    """
    call = F.struct("call_id", "nth").alias("call")
    nodes = calls.select("conv_id", call)
    # names and the calls that have them, in order: a name comes before the calls of its turn
    uses = calls.select("conv_id", F.explode("uses").alias("name"), "turn", call, F.lit(None).cast("long").alias("has"))
    having = calls.select("conv_id", F.col("call_id").alias("name"), "turn", F.lit(None).alias("call"), F.col("nth").alias("has"))
    same = W.partitionBy("conv_id", "name")
    so_far = same.orderBy("turn", F.col("has").asc_nulls_first()).rowsBetween(W.unboundedPreceding, W.currentRow)
    named = (uses.unionByName(having).withColumns({"earlier": F.max("has").over(so_far), "any": F.max("has").over(same)})
             .filter("call IS NOT NULL AND any IS NOT NULL"))
    used = F.struct(F.col("name").alias("call_id"), F.coalesce("earlier", F.lit(1)).alias("nth"))
    waits = checkpointed(named.select("conv_id", "call", F.col("earlier").isNotNull().alias("earlier"), used.alias("used")))
    tangled = waits.filter("NOT earlier").select("conv_id").distinct()
    waits = checkpointed(waits.join(tangled, "conv_id", "left_semi").select("conv_id", "call", "used"))
    left, step = checkpointed(waits.select("conv_id", "call").distinct()), 0
    done = nodes.join(left, ["conv_id", "call"], "left_anti").withColumn("step", F.lit(0))
    while remaining := left.count():
        step += 1
        blocked = waits.join(left.select("conv_id", F.col("call").alias("used")), ["conv_id", "used"], "left_semi")
        after = checkpointed(left.join(blocked, ["conv_id", "call"], "left_semi"))
        stuck = after.count() == remaining
        ready = left if stuck else left.join(after, ["conv_id", "call"], "left_anti")
        done = done.unionByName(ready.withColumn("step", F.lit(None if stuck else step).cast("int")))
        if stuck:
            break
        if step % 10 == 0:
            done = checkpointed(done)
        left = after
    return done.select("conv_id", "call.*", "step")


def linked_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """(conv_id, step, turn, call_id, name, problem, record), one row per call or unclaimed result.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content; ``tools`` maps a name to
    the schema of its arguments. Within a conversation, (step, turn, call_id) is
    an order in which every call follows those it uses. ``record`` is canonical
    JSON of the call and its result. ``problem`` tells what is wrong: arguments
    against the schema, an unknown tool, no result, no call, or calls in a
    circle. Identifiers may repeat, as in chats that number their calls afresh: a
    result belongs to the latest call of its identifier that is no later than it.
    Of several results of one call the first counts, and each other one has a row
    with a problem, like results before any call. Rows without conversation or
    identifier link to nothing.
    """
    key = ["conv_id", "call_id"]
    nameless = F.expr("conv_id IS NULL OR call_id IS NULL")
    made = calls.select(*key, "turn", "name", "arguments", F.lit(None).cast("string").alias("content"), F.lit(0).alias("is_result"))
    got = results.select(*key, "turn", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"),
                         "content", F.lit(1).alias("is_result"))
    # all calls and results of one identifier, in order: a call comes before the results of its turn
    order = W.partitionBy(*key).orderBy("turn", "is_result", "name", "arguments", "content")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    events = made.unionByName(got)
    placed = events.filter(~nameless).withColumn("nth", F.sum(1 - F.col("is_result")).over(so_far))
    answer = F.row_number().over(W.partitionBy(*key, "nth", "is_result").orderBy("turn", "content"))
    placed = checkpointed(placed.withColumn("answer", answer).unionByName(
        events.filter(nameless).withColumns({"nth": F.lit(None).cast("long"), "answer": F.lit(None).cast("int")})))
    called = placed.filter("is_result = 0").drop("content", "is_result", "answer")
    called = checkpointed(called.withColumn("checked", checked(F.col("name"), F.col("arguments"), tools))
                          .select(*key, "nth", "turn", "name", "checked.*"))
    steps = call_steps(called.filter(~nameless))
    first = placed.filter("is_result = 1 AND nth > 0 AND answer = 1").select(*key, "nth", "content", F.lit(True).alias("answered"))
    linked = called.join(steps, [*key, "nth"], "left").join(first, [*key, "nth"], "left")
    problem = (F.when(F.col("problem").isNotNull(), F.col("problem"))
               .when(F.col("step").isNull() & ~nameless, "calls wait for each other")
               .when(F.col("answered").isNull(), "no result"))
    rest = (placed.filter("is_result = 1 AND NOT coalesce(nth > 0 AND answer = 1, false)")
            .select(*key, F.lit(None).cast("int").alias("step"), "turn", "name", "arguments", "content",
                    F.when(F.col("nth") > 0, "second result of a call").otherwise("result without a call").alias("problem")))
    record = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("content").alias("result")),
                       {"ignoreNullFields": "false"})
    rows = linked.withColumn("problem", problem).select(rest.columns).unionByName(rest)
    return rows.select("conv_id", "step", "turn", "call_id", "name", "problem", record.alias("record"))
