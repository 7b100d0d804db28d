"""Formatting of tool calls in chats: linking, ordering, validation and canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.ordinal import blocked_dense_rank
from tradelake.session import stored

# JSON Schema type names and how the types of parsed values begin.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL",
    "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT", "null": "VOID",
}


def levels(calls: DataFrame) -> DataFrame:
    """(chat, call_id, level): how many earlier results a call rests on, one after another.

    In ``calls``, ``call_id`` and ``uses`` name one call each, whatever their type.
    Each round doubles the distance that a call looks back, so a chain of n calls takes
    log2(n) rounds. Calls on or behind a cycle have no level.
    """
    nodes = calls.select("chat", "call_id", F.col("uses").alias("back"),
                         F.col("uses").isNotNull().cast("long").alias("level"))
    nodes, waiting = stored(nodes, "levels"), None
    while (left := nodes.where("back is not null").count()) and left != waiting:
        waiting = left
        far = nodes.select("chat", F.col("call_id").alias("back"), F.col("back").alias("further"),
                           F.col("level").alias("more"))
        nodes = stored(nodes.join(far, ["chat", "back"], "left").select(
            "chat", "call_id", F.col("further").alias("back"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "levels")
    return nodes.select("chat", "call_id", F.when(F.col("back").isNull(), F.col("level")).alias("level"))


def paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """(chat, call_id, nth, turn, call, result): every call with its result, and what has no partner.

    Calls and results that share an identifier are taken by turn, calls first. Results go to
    the calls made since the results before them: to the last ones, if there are fewer results
    than calls. Results from before the first call are used last. ``nth`` numbers the rows of
    an identifier in the order of their turns.
    """
    key, turn = ["chat", "call_id"], F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn")
    events = (calls.select(*key, turn, F.struct("name", "arguments", "uses").alias("call"))
              .unionByName(results.select(*key, turn, F.struct("content").alias("result")), allowMissingColumns=True)
              .where("chat is not null and call_id is not null").repartition(*key).distinct())
    order = ["turn", F.col("call").isNull(), "call", "result"]
    so_far = Window.partitionBy(*key).orderBy(*order)
    asked, told = F.col("call").isNotNull(), F.col("result").isNotNull()
    events = events.withColumns({
        "early": F.count("call").over(so_far) == 0,
        "again": asked & F.lag(told, 1, False).over(so_far) & (F.count("call").over(so_far) > 1)})
    events = events.withColumn("round", F.count_if("again").over(so_far))
    group = Window.partitionBy(*key, "round")
    spare = F.greatest(F.count("call").over(group) - F.count("result").over(group), F.lit(0))
    place = F.row_number().over(Window.partitionBy(*key, "round", asked).orderBy("early", *order))
    pairs = events.withColumn("place", place + F.when(told, spare).otherwise(0)).groupBy(*key, "round", "place").agg(
        F.coalesce(F.min(F.when(asked, F.col("turn"))), F.min("turn")).alias("turn"),
        F.max("call").alias("call"), F.max("result").alias("result"))
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("turn", "round", "place"))
    return pairs.select(*key, nth.alias("nth"), "turn", "call", "result")


def resolved(calls: DataFrame) -> DataFrame:
    """(chat, call_id, nth, turn, used): which call of the identifier in ``uses`` is meant.

    That is the last one of an earlier turn or, if there is none, the first.
    """
    made = calls.select("chat", F.col("call_id").alias("id"), "turn", F.col("nth").alias("made"))
    users = calls.where("uses is not null").select(
        "chat", F.col("uses").alias("id"), "turn", F.struct("call_id", "nth").alias("user"))
    same = Window.partitionBy("chat", "id")
    before = same.orderBy("turn", F.col("user").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    nth = F.coalesce(F.max("made").over(before), F.min("made").over(same))
    return (made.unionByName(users, allowMissingColumns=True).withColumn("nth", nth)
            .where("user is not null and nth is not null")
            .select("chat", F.col("user").alias("call_id"), F.struct(F.col("id").alias("call_id"), "nth").alias("uses")))


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link every call to its result and write both as one canonical JSON message.

    ``calls``: chat, turn (whole number), call_id, name, arguments (JSON text) and uses (the
    call_id whose result the call needs, or null). ``results``: chat, turn, call_id, content.
    ``tools``: name, parameter, type (a JSON Schema type), required; one row per parameter.

    Returns chat, call_id, position (calls in an order in which every call follows the ones
    it uses; calls of one turn that could run together share a position), problems (an
    array, empty if the call is valid) and message: JSON with sorted keys, no spaces and
    null members left out. Equal rows count once. A chat may use an identifier again: its
    calls and results are then paired by turn, and ``uses`` means the last such call of an
    earlier turn. A result without a call has a row of its own, placed like a call that uses
    nothing. Rows with a null chat or call_id belong to nothing and are left out. A null turn
    counts as 0. A missing call or result, an unknown tool, malformed JSON and arguments that
    break the tool's parameters are problems, not errors. Other columns are ignored.
    """
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    parameters = tools.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct(
        "parameter", F.struct(names[F.col("type")].alias("type"), "required")))).alias("parameters"))
    linked = (paired(calls, results)
              .select("chat", "call_id", "nth", "turn", "call.*", F.col("call").isNotNull().alias("called"),
                      "result.content", F.col("result").isNotNull().alias("answered"))
              .join(parameters, "name", "left")
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("given", F.expr("try_variant_get(parsed, '$', 'map<string,variant>')")))
    problems = F.expr("""
        if(not called, array('no call'), concat(
          if(answered, array(), array('no result')),
          if(parameters is null, array('unknown tool'), array()),
          if(given is null, array('arguments are not an object'), array()),
          coalesce(transform(filter(map_keys(parameters), p -> parameters[p].required
            and not map_contains_key(given, p)), p -> concat('missing ', p)), array()),
          coalesce(transform(filter(map_keys(given), p -> not map_contains_key(parameters, p)),
            p -> concat('unexpected ', p)), array()),
          coalesce(transform(filter(map_keys(given), p -> map_contains_key(parameters, p)
            and not schema_of_variant(given[p]) rlike concat('^(', parameters[p].type, ')')),
            p -> concat('wrong type of ', p)), array())))""")
    message = F.to_json(F.expr("named_struct('arguments', parsed, 'id', call_id, 'name', name, 'result', content)"))
    written = stored(linked.select("chat", "call_id", "nth", "turn", "uses", "called", problems.alias("problems"),
                                   message.alias("message")), "messages")

    node = F.struct("call_id", "nth").alias("call_id")
    each = written.select("chat", node, "turn", F.col("uses").isNotNull().alias("needs")).join(
        resolved(written.where("called")), ["chat", "call_id"], "left")
    each = stored(each, "calls")
    level = F.coalesce("level", F.lit(1 << 62)).alias("level")
    placed = blocked_dense_rank(each.join(levels(each), ["chat", "call_id"]).withColumn("cyclic", F.col("level").isNull())
                                .withColumn("level", level), ["chat"], ["level"], "turn", "position")
    order = placed.select("chat", "call_id.*", "position", F.expr("""concat(
        if(cyclic, array('cyclic use'), array()),
        if(needs and uses is null, array('uses unknown call'), array()))""").alias("misuse"))
    return written.join(order, ["chat", "call_id", "nth"]).select(
        "chat", "call_id", "position", F.concat("misuse", "problems").alias("problems"), "message")
