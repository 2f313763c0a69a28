"""Link the tool calls of chat logs to their results, in an order that can be replayed.

Messages of role ``tool_call`` hold ``{"id", "name", "arguments"}`` as JSON, those of role
``tool_result`` hold ``{"id", "content"}``. An argument ``"$result:<id>"`` stands for the result of another
call of the conversation. For every call the job

* joins the first result with its identifier,
* finds its ``level``: 0 if it needs no other call, else one more than the highest level among those it
  needs, so sorting by level puts every call after what it needs,
* checks the arguments against the tool's schema,
* writes call and result as canonical JSON: keys in alphabetical order, no blanks.

Rows are joined and grouped by conversation and identifier together, so a conversation of any length
is spread over many tasks. Everything is built from DataFrame functions.

Defined results: messages without a readable identifier are left out; of calls or results that repeat an
identifier the one with the smallest turn counts; a result without a call gives no row; calls that need
each other in a circle, or need such calls, have no level; a missing or null argument object counts as
empty; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

#: Per tool its arguments: JSON type, and whether a call must have it.
Schemas = dict[str, dict[str, tuple[str, bool]]]
KEY = ["conv_id", "call_id"]
#: How a variant's type name begins, by JSON type.
TYPES = {"string": "STRING", "integer": "BIGINT$", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}
REFERENCE = r'"\$result:([^"\\]+)"'


def _messages(messages: DataFrame, role: str, *fields: str) -> DataFrame:
    """``conv_id, call_id`` and the first message of a role with that identifier."""
    body = messages.where(F.col("role") == role).select("conv_id", "turn", F.try_parse_json("text").alias("body"))
    # Content keeps its JSON type, so the text "42" doesn't become a number.
    value = lambda f: F.to_json(F.try_variant_get("body", "$.content", "variant")) if f == "content" else F.try_variant_get("body", f"$.{f}", "string")
    kept = [value(f).alias(f) for f in fields]
    rows = body.select("conv_id", F.try_variant_get("body", "$.id", "string").alias("call_id"), "turn", *kept)
    first = F.min(F.struct(F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"), *fields)).alias("first")
    return rows.where("call_id IS NOT NULL").groupBy(KEY).agg(first).select(*KEY, "first.*")


def _problems(schemas: Schemas) -> Column:
    """What is wrong with the arguments, as an array of ``<argument>: <what>``."""
    arguments, found = F.col("arguments_json"), F.array(F.lit("unknown tool"))
    for tool, schema in schemas.items():
        checks = []
        for name, (kind, needed) in schema.items():
            value = F.try_variant_get(arguments, f"$.{name}", "variant")
            text = F.try_variant_get(arguments, f"$.{name}", "string")
            fits = F.schema_of_variant(value).rlike(f"^(?:{TYPES[kind]})") | text.startswith("$result:")
            missing = F.lit(f"{name}: missing") if needed else F.lit(None).cast("string")
            checks.append(F.when(value.isNull() | (F.schema_of_variant(value) == "VOID"), missing).when(~fits, f"{name}: not {kind}"))
        given = F.coalesce(F.map_keys(F.from_json("arguments", "map<string,string>")), F.array().cast("array<string>"))
        others = F.transform(F.array_except(given, F.array(*map(F.lit, schema)).cast("array<string>")), lambda x: F.concat(x, F.lit(": unexpected")))
        found = F.when(F.col("name") == tool, F.array_compact(F.concat(F.array(*checks).cast("array<string>"), others))).otherwise(found)
    return found


def call_levels(needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` for the calls of ``needs`` (``conv_id, call_id, needed``); null level in a circle.

    A link says that a call comes ``steps`` after the one it needs, or at level ``steps`` if ``needed`` is null. Each round
    replaces a link to a call with at most one open need by that call's own links. So a chain gets half as long
    each round, whatever hangs on it; only calls with several open needs must wait for these. The number of links never
    more than doubles. More steps than a conversation has links lead around a circle.
    """
    checkpoint_root(needs.sparkSession)
    links = needs.distinct().withColumn("steps", F.lit(1).cast("long")).checkpoint()
    most = links.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    is_open = F.col("needed").isNotNull()
    link = lambda needed, steps: F.struct(needed.alias("needed"), steps.alias("steps"))
    while True:
        calls = links.groupBy(KEY).agg(
            F.count("needed").alias("n_open"), F.max("needed").alias("next"),
            F.max(F.when(is_open, F.col("steps"))).alias("ahead"), F.max(F.when(~is_open, F.col("steps"))).alias("level"),
        ).checkpoint()
        moving = links.where(is_open).join(calls.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        steps, n_open, nothing = F.col("steps"), F.coalesce("n_open", F.lit(0)), F.lit(None).cast("string")
        settled = F.when((n_open == 0) | F.col("level").isNotNull(), link(nothing, steps + F.coalesce("level", F.lit(0))))
        further = F.when(n_open == 1, link(F.col("next"), steps + F.col("ahead")))
        moved = F.when(n_open > 1, F.array(link(F.col("needed"), steps))).otherwise(F.array_compact(F.array(settled, further)))
        moved = moving.select("conv_id", "call_id", (n_open < 2).alias("moved"), F.inline(moved))
        moved = moved.unionByName(links.where(~is_open).select(*KEY, F.lit(False).alias("moved"), "needed", "steps"))
        around = F.col("steps") > most
        moved = moved.select(*KEY, "moved", F.when(~around, F.col("needed")).alias("needed"), F.least("steps", F.lit(most + 1)).alias("steps"))
        rest = moved.groupBy(*KEY, "needed").agg(F.max("steps").alias("steps"), F.max("moved").alias("moved")).checkpoint()
        links, state = rest.drop("moved"), rest.agg(F.count("needed").alias("n_open"), F.max("moved").alias("moved")).first()
        if not state["n_open"] or not state["moved"]:
            level = F.when((F.count("needed") == 0) & (F.max("steps") <= most), F.max("steps").cast("int"))
            return links.groupBy(KEY).agg(level.alias("level"))


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """``conv_id, call_id, turn, name, level, problems, answered, exchange`` for every call.

    ``messages`` has ``conv_id, turn, role, text``; ``exchange`` is the canonical JSON.
    """
    checkpoint_root(messages.sparkSession)
    calls = _messages(messages, "tool_call", "name", "arguments").checkpoint()
    results = _messages(messages, "tool_result", "content").select(*KEY, "content")
    wanted = calls.select(*KEY, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("needed"))
    needs = wanted.join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi").select(*KEY, "needed")
    levels = call_levels(needs).withColumn("has_needs", F.lit(True))
    linked = calls.join(results.hint("shuffle_hash"), KEY, "left").join(levels, KEY, "left")
    linked = linked.withColumn("arguments_json", F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.lit("{}"))))
    exchange = F.to_json(F.struct(F.col("arguments_json").alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("content").alias("result")))
    return linked.select(
        *KEY, "turn", "name", F.when(F.col("has_needs"), F.col("level")).otherwise(0).alias("level"),
        _problems(schemas).alias("problems"), F.col("content").isNotNull().alias("answered"), exchange.alias("exchange"),
    )
