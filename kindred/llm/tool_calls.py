"""Tool calls of chat transcripts, linked with their results and written as canonical JSON.

Everything here is DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.sources.workspace import cut_lineage

_KEY = ["conv_id", "call_id"]


def call_order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for a call that needs no other, else one more than the last it needs.

    ``after`` lists the identifiers that a call needs; those that no call of the
    conversation has are ignored.  A call in a cycle, or after one, has step null.
    """
    nodes = calls.select(*_KEY).distinct()
    needs = (
        calls.select(*_KEY, F.explode("after").alias("needed"))
        .join(nodes.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"])
        .distinct()
    )
    needs = cut_lineage(needs)
    waiting = needs.select(*_KEY).distinct()
    done = cut_lineage(nodes.join(waiting, _KEY, "left_anti").withColumn("step", F.lit(0)))
    steps, latest, step = done, done, 0
    # One pass for each link of the longest chain of calls.
    while not latest.isEmpty():
        step += 1
        reached = latest.select("conv_id", F.col("call_id").alias("needed"))
        candidates = needs.join(reached, ["conv_id", "needed"], "left_semi").select(*_KEY).distinct()
        open_needs = needs.join(candidates, _KEY, "left_semi").join(
            steps.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti"
        )
        latest = cut_lineage(
            candidates.join(open_needs.select(*_KEY).distinct(), _KEY, "left_anti").withColumn("step", F.lit(step))
        )
        steps = steps.union(latest)
    return nodes.join(steps, _KEY, "left")


def _entries(value: Column) -> Column:
    """The members of a variant that is an object, else null."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _fits(kind: Column, wanted: Column) -> Column:
    """Whether a type as ``schema_of_variant`` writes it will do for the wanted one: whole numbers also as DOUBLE."""
    as_double = F.regexp_replace(kind, r"BIGINT|DECIMAL\([^)]*\)|FLOAT", "DOUBLE")
    return (
        kind.startswith(wanted)
        | (wanted.contains("DOUBLE") & as_double.startswith(wanted))
        | ((kind == "ARRAY<VOID>") & wanted.startswith("ARRAY"))
    )


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, errors) of calls whose arguments do not fit their tool's parameters.

    ``schemas`` has a row per tool parameter: name, parameter, type (as
    ``schema_of_variant`` writes it: STRING, BIGINT, BOOLEAN, ARRAY<STRING>, OBJECT...)
    and required.  Two more columns are optional: ``parents`` (array) names the
    objects around a nested parameter, outermost first, and ``allowed`` (array of
    strings) its possible values.  A nested parameter is required only where its
    object is given.  An object without described members may hold anything.
    """
    for column in {"parents", "allowed"} - set(schemas.columns):
        schemas = schemas.withColumn(column, F.lit(None).cast("array<string>"))
    parsed = calls.select(*_KEY, "name", F.try_parse_json("arguments").alias("arguments"))
    is_object = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
    listed = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.struct(
        F.coalesce("parents", F.array().cast("array<string>")).alias("parents"), "parameter", "type", "required", "allowed",
    ))).alias("parameters"))
    joined = parsed.where(is_object).join(listed, "name", "left")

    def members(parents: Column) -> Column:
        return F.aggregate(parents, _entries(F.col("arguments")), lambda m, key: _entries(F.try_element_at(m, key)))

    def path(parents: Column, parameter: Column) -> Column:
        return F.array_join(F.concat(parents, F.array(parameter)), ".")

    def fault(p: Column) -> Column:
        given = F.array_contains(F.map_keys(members(p["parents"])), p["parameter"])
        value = F.try_element_at(members(p["parents"]), p["parameter"])
        allowed = F.array_contains(p["allowed"], F.try_variant_get(value, "$", "string"))
        kind = F.when(~given & p["required"], "missing ").when(
            given & ~_fits(F.schema_of_variant(value), p["type"]), "type of "
        ).when(given & p["allowed"].isNotNull() & ~F.coalesce(allowed, F.lit(False)), "value of ")
        return F.concat(kind, path(p["parents"], p["parameter"]))

    def unknown(parents: Column) -> Column:
        described = F.transform(F.filter("parameters", lambda p: p["parents"] == parents), lambda p: p["parameter"])
        others = F.array_except(F.map_keys(members(parents)), described)
        return F.coalesce(
            F.transform(F.sort_array(others), lambda key: F.concat(F.lit("unknown "), path(parents, key))),
            F.array().cast("array<string>"),
        )

    top = F.array().cast("array<string>")
    objects = F.array_union(F.array(top), F.transform("parameters", lambda p: p["parents"]))
    found = F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.concat(
        F.filter(F.transform("parameters", fault), lambda e: e.isNotNull()), F.flatten(F.transform(objects, unknown))
    ))
    return joined.select(*_KEY, found.alias("errors")).union(
        parsed.where(~is_object).select(*_KEY, F.array(F.lit("not an object")))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or result identifier: its step, status and canonical JSON.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON), after (identifiers
    it needs).  ``results``: conv_id, call_id, turn, content.  ``schemas``: see
    ``argument_errors``.  Identifiers hold within a conversation.  Of rows that
    repeat an identifier the one with the earliest turn counts.  status is the
    first that applies of 'no call', 'cycle', 'invalid', 'no result', 'early
    result' (not after the call) and 'ok'; a null identifier links nothing and its
    rows are left out.  ``message`` has sorted keys and no spaces, so equal calls
    are equal strings.  Other columns are ignored.
    """
    first_call = F.min_by(F.struct("turn", "name", "arguments", "after"), F.struct("turn", "name", "arguments"))
    first_result = F.min_by(F.struct("turn", "content"), F.struct("turn", "content"))
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = cut_lineage(
        calls.where(named).groupBy(*_KEY).agg(first_call.alias("call")).select(*_KEY, "call.*")
    )
    results = results.where(named).groupBy(*_KEY).agg(first_result.alias("result"))
    linked = (
        calls.join(argument_errors(calls, schemas), _KEY, "left")
        .join(call_order(calls), _KEY, "left")
        .withColumn("called", F.lit(True))
        .join(results, _KEY, "full")
    )
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("step").isNull(), "cycle")
        .when(F.size("errors") > 0, "invalid")
        .when(F.col("result").isNull(), "no result")
        .when(F.col("result.turn") <= F.col("turn"), "early result")
        .otherwise("ok")
    )
    # A variant keeps the keys of every object sorted, at all depths.
    message = F.to_json(F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("name"),
        F.col("result.content").alias("result"),
    ))
    return linked.select(
        *_KEY, "name", "step", status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        message.alias("message"),
    )
