"""Formatting conversations with tool calls as canonical JSON lines.

Calls and results are joined by identifier, calls are ordered so that each follows
those whose results it uses, and arguments are checked against the tools' schemas.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import Scratch

_KINDS = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}
MOST_LINKS = 200_000
_REFERENCE = r'"\$call"\s*:\s*"([^"]+)"'


def _is_a(value, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _KINDS[kind])


def schema_errors(value, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` departs from a JSON schema (type, enum, required, properties,
    additionalProperties and items are known).  A reference to another call's result,
    ``{"$call": id}``, fits any schema."""
    if isinstance(value, dict) and set(value) == {"$call"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = [] if value in schema.get("enum", [value]) else [f"{path}: not allowed"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{path}.{name}: unknown")
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{path}[{i}]")]
    return errors


def canonical(value) -> str:
    """JSON with sorted keys, no white space, and all characters as they are.

    A value that JSON or UTF-8 cannot hold, like an infinite number or half of a surrogate pair,
    raises a ValueError.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def parsed(arguments: str | None, schema: dict | None) -> tuple[object, list[str]]:
    """The arguments of a call and what is wrong with them; those that cannot be read stay a text."""
    try:
        value = json.loads(arguments or "")
        canonical(value)
        return value, ["unknown tool"] if schema is None else schema_errors(value, schema)
    except ValueError:
        return arguments, ["$: not JSON"]
    except RecursionError:
        return arguments, ["$: nested too deeply"]


def _call_levels(links: pd.DataFrame) -> pd.DataFrame:
    """``level`` of every call in ``links`` that uses another one; none in circles and behind them."""
    users, waits, level = defaultdict(list), defaultdict(int), defaultdict(int)
    for conv, call, used in zip(links["conv_id"], links["call_id"], links["used"]):
        users[conv, used].append((conv, call))
        waits[conv, call] += 1
    settled = [key for key in users if key not in waits]
    for key in settled:
        for user in users.get(key, ()):
            level[user] = max(level[user], level[key] + 1)
            waits[user] -= 1
            if not waits[user]:
                settled.append(user)
    return pd.DataFrame([(*key, None if left else level[key]) for key, left in waits.items()],
                        columns=["conv_id", "call_id", "level"]).astype({"level": "Int32"})


def _levels(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of the calls that use other calls' results.

    A call's level is one above the highest it uses; calls that wait for each other in a circle
    have none.  Conversations are ordered by themselves, many in a task; those with over
    ``MOST_LINKS`` links are spread over tasks and settled one level in each pass.
    """
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(_REFERENCE), F.lit(1)))).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used")).distinct()
    waits = scratch.keep(uses.join(known, ["conv_id", "used"]), "waits0")
    links = waits.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    long = scratch.keep(links.where(F.col("n") > MOST_LINKS).select("conv_id"), "long")
    tasks = 1 + waits.count() // MOST_LINKS
    ordered = waits.join(long, "conv_id", "left_anti").groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(tasks))).applyInPandas(
        _call_levels, waits.select("conv_id", "call_id", F.lit(None).cast("int").alias("level")).schema)
    return ordered if long.isEmpty() else ordered.unionByName(
        _levels_by_pass(known, waits.join(long, "conv_id", "left_semi"), scratch))


def _levels_by_pass(known: DataFrame, waits: DataFrame, scratch: Scratch) -> DataFrame:
    waiting = waits.select("conv_id", "call_id").distinct()
    ready = known.join(waiting.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_anti")
    found, level = waiting.limit(0).withColumn("level", F.lit(0)), 0
    while not waits.isEmpty():
        level += 1
        left = scratch.keep(waits.join(ready, ["conv_id", "used"], "left_anti"), f"waits{level}")
        done = scratch.keep(waits.select("conv_id", "call_id").distinct().join(
            left, ["conv_id", "call_id"], "left_anti"), f"level{level}")
        if done.isEmpty():
            return found.unionByName(left.select("conv_id", "call_id").distinct().withColumn(
                "level", F.lit(None).cast("int")))
        found = found.unionByName(done.withColumn("level", F.lit(level)))
        waits, ready = left, done.withColumnRenamed("call_id", "used")
    return found


def format_conversations(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One canonical JSON line for each message and each tool call with its result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``,
    ``name`` and ``arguments``, a JSON text) and ``tool_call_id`` on results.  ``schemas`` holds
    the JSON schema of each tool's arguments; a call uses another's result by an argument
    ``{"$call": id}``.

    Returns ``conv_id``, ``turn``, ``level``, ``place``, ``call_id``, ``errors`` and ``json``; a
    conversation reads in the order of ``turn``, ``level`` and ``place``.  Of several calls or
    results with one identifier the first are linked; each other one, and each without an identifier,
    is a line of its own.  Errors name unknown
    tools, bad arguments, missing results, results without a call, repeated
    identifiers, and circles.  Arguments that are no JSON, or nested too deeply to read, stay a text.
    """
    scratch = Scratch(messages.sparkSession, "chats")
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"), F.monotonically_increasing_id().alias("row"))
    calls = scratch.keep(calls, "calls")
    answers = scratch.keep(messages.where("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.col("text").alias("result"),
        F.monotonically_increasing_id().alias("row")), "answers")
    call, answer = F.struct("turn", "place", "name", "arguments", "row"), F.struct("turn", "result", "row")
    first_call = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(call).alias("call"), F.count(F.lit(1)).alias("calls"))
    first_answer = answers.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(answer).alias("answer"), F.count(F.lit(1)).alias("answers"))
    linked = first_call.join(first_answer.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
    # Everything else is a line of its own: what has no identifier, and what repeats one.
    repeated = F.col("call_id").isNotNull()
    more_calls = calls.join(first_call.where("calls > 1").select("conv_id", "call_id", F.col("call.row").alias("first")),
                            ["conv_id", "call_id"], "left").where("call_id IS NULL OR row <> first")
    more_answers = answers.join(
        first_answer.where("answers > 1").select("conv_id", "call_id", F.col("answer.row").alias("first")),
        ["conv_id", "call_id"], "left").where("call_id IS NULL OR row <> first")
    linked = linked.withColumn("repeated", F.lit(False)).unionByName(
        more_calls.select("conv_id", "call_id", call.alias("call"), F.lit(1).alias("calls"), repeated.alias("repeated")),
        allowMissingColumns=True).unionByName(
        more_answers.select("conv_id", "call_id", answer.alias("answer"), F.lit(1).alias("answers"),
                            repeated.alias("repeated")), allowMissingColumns=True)
    levels = _levels(calls.where("call_id IS NOT NULL"), scratch).withColumn("ordered", F.lit(True))
    linked = linked.join(levels, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce("call.turn", "answer.turn").alias("turn"),
        F.when(F.col("ordered").isNull(), 0).otherwise(F.col("level")).alias("level"),
        F.coalesce("call.place", F.lit(0)).alias("place"), "call_id", F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"), F.col("answer.result").alias("content"),
        F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("answers", F.lit(0)).alias("answers"),
        "repeated", F.lit("tool").alias("role"))
    plain = messages.where("role IS NULL OR role <> 'tool'").select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(-1).alias("place"), F.col("text").alias("content"), "role")
    lines = linked.unionByName(plain, allowMissingColumns=True)

    @F.pandas_udf("errors array<string>, json string")
    def render(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.astype(object).where(rows.notna(), None).itertuples():
            if row.calls is None:
                out.append(([], canonical({"role": row.role, "content": row.content})))
                continue
            errors, arguments = [], row.arguments
            if not row.calls:
                errors.append("repeated result" if row.repeated else "result without a call")
            else:
                arguments, errors = parsed(row.arguments, schemas.get(row.name))
                errors.append("repeated call") if row.repeated else errors.extend(["no result"] * (not row.answers))
                errors += ["waits for itself"] * (row.level is None)
            out.append((errors, canonical({"role": "tool", "id": row.call_id, "name": row.name,
                                           "arguments": arguments, "result": row.content})))
        return pd.DataFrame(out, columns=["errors", "json"])

    rendered = render(F.struct("role", "content", "call_id", "name", "arguments", "calls", "answers", "level",
                               "repeated"))
    return lines.withColumn("line", rendered).select(
        "conv_id", "turn", "level", "place", "call_id", "line.errors", "line.json")
