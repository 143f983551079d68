"""Tool calls of chat conversations: linked to their results, ordered, checked and written as canonical JSON.

Calls and results meet in a hash join on conversation and call id, so a very
long conversation is spread over many tasks.  A call may build on others: calls
that build on none form layer 0, and each further layer holds the calls whose
needs lie in earlier ones.  Sorting a conversation by layer and call id gives a
topological order.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from ingot.session import checkpoint_root

_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "integer": int,
    "number": (int, float),
    "null": type(None),
}


def problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a JSON value breaks a schema, or None.

    Understands type, enum, properties, required, additionalProperties and items.
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                found = problem(value[name], known[name], f"{at}.{name}")
                if found:
                    return found
            elif not schema.get("additionalProperties", True):
                return f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := problem(v, schema["items"], f"{at}[{i}]"))), None)
    return None


# Calls of a conversation that are put in order by one task, at most.
ORDINARY_CALLS = 10_000


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks; equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def checked_call(call_id: str, name: str | None, arguments: str | None, results: list[str] | None, schemas: dict) -> tuple[str | None, str]:
    """What is wrong with a call, and its message: the call with its arguments and result.

    Several different results are written as a list.
    """
    try:
        value = json.loads(arguments or "{}", parse_constant=lambda text: math.nan)
        canonical(value)
        wrong = problem(value, schemas[name]) if name in schemas else "unknown tool"
    except (ValueError, RecursionError):
        value, wrong = arguments, "arguments: not JSON"
    if wrong is None and not results:
        wrong = "no result"
    result = results if results and len(results) > 1 else results[0] if results else None
    return wrong, canonical({"id": call_id, "name": name, "arguments": value, "result": result})


def call_layers(calls: list[tuple[int, str, list[str] | None]]) -> dict[int, int]:
    """The layer of each call ``(row, id, needed ids)`` of one conversation, by the rules of ``layers``."""
    open_calls = Counter(call for _, call, _ in calls)
    name = {row: call for row, call, _ in calls}
    needs = {row: {need for need in after or () if need in open_calls} for row, _, after in calls}
    waiting: dict[str, list[int]] = {}
    for row, ids in needs.items():
        for need in ids:
            waiting.setdefault(need, []).append(row)
    missing = {row: len(ids) for row, ids in needs.items()}
    found, ready, number = {}, [row for row, n in missing.items() if not n], 0
    while ready:
        found.update(dict.fromkeys(ready, number))
        open_calls.subtract(name[row] for row in ready)
        after = []
        for call in {name[row] for row in ready}:
            for row in waiting.get(call, ()) if not open_calls[call] else ():
                missing[row] -= 1
                if not missing[row]:
                    after.append(row)
        ready, number = after, number + 1
    return found


@F.arrow_udf(ArrayType(StructType().add("_row", LongType()).add("layer", IntegerType())))
def _conversation_layers(conversations: pa.Array) -> pa.Array:
    found = [call_layers([(c["_row"], c["_call"], c["_after"]) for c in calls]) for calls in conversations.to_pylist()]
    kind = pa.list_(pa.struct([("_row", pa.int64()), ("layer", pa.int32())]))
    return pa.array([[{"_row": row, "layer": layer} for row, layer in own.items()] for own in found], kind)


def layers(calls: DataFrame) -> DataFrame:
    """``(_row, layer)`` of calls; calls in or behind a circle get none.

    A need is met once all calls of that id are done.  Needs that name no call
    of the conversation are ignored.  Each conversation of up to
    ``ORDINARY_CALLS`` calls is ordered by itself; longer ones, which may not
    fit one task, are ordered by joins.
    """
    sizes = calls.groupBy(F.col("_conv").alias("_long")).agg(F.count(F.lit(1)).alias("_size"))
    long = sizes.where(F.col("_size") > ORDINARY_CALLS).select("_long").checkpoint()
    ordinary = calls.join(long, F.col("_conv") == F.col("_long"), "left_anti")
    whole = ordinary.groupBy("_conv").agg(F.collect_list(F.struct("_row", "_call", "_after")).alias("_calls"))
    ordered = whole.select(F.inline(_conversation_layers("_calls")))
    if long.isEmpty():
        return ordered
    return ordered.unionByName(joined_layers(calls.join(long, F.col("_conv") == F.col("_long"), "left_semi")))


def joined_layers(calls: DataFrame) -> DataFrame:
    """``layers`` with one round of joins for each layer, for conversations of any length."""
    ids = calls.select("_row", "_conv", "_call")
    named = lambda rows: rows.select("_conv", F.col("_call").alias("_needs"))
    needs = calls.select("_row", "_conv", F.explode("_after").alias("_needs")).distinct()
    needs = needs.join(named(ids), ["_conv", "_needs"], "left_semi").checkpoint()
    waiting, done, number = ids, None, 0
    while True:
        ready = waiting.join(needs, "_row", "left_anti").select("_row", F.lit(number).alias("layer")).checkpoint()
        done = ready if done is None else done.unionByName(ready)
        if ready.isEmpty():
            return done
        waiting = waiting.join(ready, "_row", "left_anti").checkpoint()
        needs = needs.join(named(waiting), ["_conv", "_needs"], "left_semi").checkpoint()
        number += 1


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: conv_id, call_id, layer, n_results, problem (NULL if sound) and message.

    ``calls`` has conv_id, call_id, name, arguments (JSON text) and after (ids of
    calls it builds on); ``results`` has conv_id, call_id and content;
    ``schemas`` maps tool names to the schemas of their arguments.  Fully equal
    calls count once.  Different calls with the same id keep a row each and say
    so; nothing tells whose their results are, so each has all of them.
    Calls without conversation or id are left out, for nothing can answer them.
    Calls that wait for each other in a circle have no layer and say so.
    """
    checkpoint_root(calls.sparkSession)
    conv, call = F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call")
    known = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    known = known.select(conv, call, "name", "arguments", F.col("after").alias("_after")).distinct()
    known = known.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    repeated = known.groupBy("_conv", "_call").agg(F.count(F.lit(1)).alias("_calls")).where("_calls > 1")
    answers = results.where("content IS NOT NULL").groupBy(conv, call)
    answers = answers.agg(F.count(F.lit(1)).alias("n_results"), F.array_sort(F.collect_set("content")).alias("_contents"))

    @F.arrow_udf(StructType().add("problem", StringType()).add("message", StringType()))
    def check(ids: pa.Array, names: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), names.to_pylist(), arguments.to_pylist(), contents.to_pylist())
        found = [checked_call(*row, schemas) for row in rows]
        columns = [pa.array([f[i] for f in found], pa.string()) for i in range(2)]
        return pa.StructArray.from_arrays(columns, ["problem", "message"])

    joined = known.join(answers, ["_conv", "_call"], "left").join(repeated, ["_conv", "_call"], "left").join(layers(known), "_row", "left")
    judged = joined.withColumn("_judged", check.asNondeterministic()("_call", "name", "arguments", "_contents"))
    wrong = F.when(F.col("layer").isNull(), "waits for itself").otherwise(F.col("_judged.problem"))
    return judged.select(
        F.col("_conv").alias("conv_id"),
        F.col("_call").alias("call_id"),
        "layer",
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.when(F.col("_calls").isNull(), wrong).otherwise(F.concat_ws("; ", F.lit("repeated id"), wrong)).alias("problem"),
        F.col("_judged.message").alias("message"),
    )
