"""Chat transcripts with tool calls, linked, checked and written as canonical JSON lines.

Messages are ``(conv_id, turn, role, text, tool_calls, tool_call_id)``, where
``tool_calls`` is an array of ``(id, name, arguments)`` with the arguments as
JSON text, and ``tool_call_id`` names the call that a message of role ``tool``
answers. Results are joined to their calls by identifier. Sorting a
conversation by ``order_turn, order_call, order_step, turn`` is a topological order:
every result follows its call, also when it was logged before it, and nothing
else moves. Arguments are checked against the parameters of their tool.

Only column expressions and joins; a conversation is never gathered in one
task. Odd input: results without an identifier or without a call keep their
turn and have status ``no_call``; if an identifier is used twice, the first call
has it; malformed arguments, among them JSON followed by other text, unknown tools and missing or mistyped parameters
get their own status; null texts are null in the JSON; an empty table gives an
empty result; further columns are left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Types that a parameter can have, and what Spark calls such JSON values.
JSON_TYPES = {"string": r"STRING", "integer": r"BIGINT", "number": r"BIGINT|DOUBLE|DECIMAL.*", "boolean": r"BOOLEAN", "array": r"ARRAY.*", "object": r"OBJECT.*"}

#: Parameters of a tool: name -> (JSON type, whether it is required).
Tools = Mapping[str, Mapping[str, tuple[str, bool]]]


def parsed_json(text: Column) -> Column:
    """The JSON value that a text holds, NULL unless it holds one value and nothing else.

    The parser stops at the end of a value. The text is therefore read as the
    first of two elements of an array, the second being its own hash, which
    further text would push away or cut off.
    """
    end = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == end) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def argument_status(name: Column, arguments: Column, tools: Tools) -> Column:
    """``ok``, or what is wrong with the arguments of a call."""
    parsed = parsed_json(arguments)
    status = F.lit("unknown_tool")
    for tool, parameters in tools.items():
        wrong = F.lit(None).cast("string")
        for parameter, (kind, required) in parameters.items():
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{parameter}']", "variant"))
            missing = found.isNull() | (found == "VOID")
            bad = F.when(missing, F.lit("missing_argument") if required else F.lit(None)).when(~found.rlike(f"^(?:{JSON_TYPES[kind]})$"), "mistyped_argument")
            wrong = F.coalesce(wrong, bad)
        status = F.when(name == tool, F.coalesce(wrong, F.lit("ok"))).otherwise(status)
    return F.when(~F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False)), "malformed_arguments").otherwise(status)


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """``(conv_id, turn, order_turn, order_call, order_step, status, line)``: one row per message and per call."""
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("call", "tool_call")).select(
        "conv_id", "turn", "call", "tool_call.id", "tool_call.name", "tool_call.arguments"
    )
    none = F.lit(None).cast("string")

    def line(kind: str, **fields: Column) -> Column:
        held = {"kind": F.lit(kind), **fields}
        return F.to_json(F.struct(*(held[name].alias(name) for name in sorted(held))), {"ignoreNullFields": "false"})

    order = ["conv_id", "turn", "order_turn", "order_call", "order_step", "status", "line"]
    spoken = messages.where("role is null or role != 'tool'").select(
        "conv_id", "turn", F.col("turn").alias("order_turn"), F.lit(-1).alias("order_call"), F.lit(0).alias("order_step"), none.alias("status"),
        line("message", conv_id=F.col("conv_id"), role=F.col("role"), text=F.col("text")).alias("line"),
    )
    canonical = F.coalesce(F.to_json(parsed_json(F.col("arguments"))), F.col("arguments"))
    asked = calls.select(
        "conv_id", "turn", F.col("turn").alias("order_turn"), F.col("call").alias("order_call"), F.lit(0).alias("order_step"),
        argument_status(F.col("name"), F.col("arguments"), tools).alias("status"),
        line("call", conv_id=F.col("conv_id"), id=F.col("id"), name=F.col("name"), arguments=canonical).alias("line"),
    )
    first = calls.where("id is not null").groupBy("conv_id", F.col("id").alias("tool_call_id")).agg(F.min(F.struct("turn", "call", "name")).alias("asked"))
    results = messages.where("role = 'tool'").select("conv_id", "turn", "text", "tool_call_id")
    known = results.where("tool_call_id is not null and conv_id is not null").join(first, ["conv_id", "tool_call_id"], "left")
    nameless = results.where("tool_call_id is null or conv_id is null").withColumn("asked", F.lit(None).cast(first.schema["asked"].dataType))
    answered = known.unionByName(nameless).select(
        "conv_id", "turn", F.coalesce("asked.turn", "turn").alias("order_turn"), F.coalesce("asked.call", F.lit(-1)).alias("order_call"),
        F.lit(1).alias("order_step"), F.when(F.col("asked").isNull(), "no_call").otherwise("ok").alias("status"),
        line("result", conv_id=F.col("conv_id"), id=F.col("tool_call_id"), name=F.col("asked.name"), text=F.col("text")).alias("line"),
    )
    return spoken.select(*order).unionByName(asked.select(*order)).unionByName(answered.select(*order))
