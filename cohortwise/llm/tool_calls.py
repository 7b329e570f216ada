"""Format chats with tool calls as canonical JSON, using only DataFrame operations.

A message has ``conv_id``, ``turn`` (zero-based), ``role`` and ``text``. It may contain
``tool_calls``, each with an id, a tool name, JSON arguments and the ids of the calls it depends
on. A message with a ``tool_call_id`` is that call's result.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.frames import let, running_total, salted_join, stored
from cohortwise.llm.json_schema import parse_strict_json, find_violations
from cohortwise.runtime import materialise

CALLS_SCHEMA = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)
CALL_JOIN_KEYS = ["chat", "call_id"]
SECTION_KEYS = ["chat", "section"]

# Left-joins rows to a lookup table keyed by call id. The third argument names the salt column,
# which distinguishes rows that share an id.
JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls by dependency with Kahn's algorithm, one level at a time.

    Each element holds the ``call`` and its ``unmet`` dependencies within the message. Calls in or
    downstream of a cycle come last, and are the only ones left with unmet dependencies.
    """

    def emit_ready(state: Column, ready: Column) -> Column:
        blocked = F.filter(state.waiting, lambda node: F.size(node.unmet) > 0)
        waiting = F.transform(
            blocked,
            lambda node: node.withField(
                "unmet", F.array_except(node.unmet, ready.call.id)
            ),
        )
        return F.struct(
            F.concat(state.done, ready).alias("done"), waiting.alias("waiting")
        )

    def process_level(state: Column, _: Column) -> Column:
        ready = F.filter(state.waiting, lambda node: F.size(node.unmet) == 0)
        return let(
            ready,
            lambda nodes: F.when(F.size(nodes) > 0, emit_ready(state, nodes)).otherwise(
                state
            ),
        )

    def sort_calls(waiting: Column) -> Column:
        initial = F.struct(
            F.slice(waiting, 1, 0).alias("done"), waiting.alias("waiting")
        )
        return F.aggregate(
            waiting,
            initial,
            process_level,
            lambda state: F.concat(state.done, state.waiting),
        )

    def with_unmet_dependencies(call: Column) -> Column:
        unmet = F.array_intersect(F.array_compact(call.depends_on), calls.id)
        return F.struct(call.alias("call"), F.coalesce(unmet, F.array()).alias("unmet"))

    return let(F.transform(calls, with_unmet_dependencies), sort_calls)


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Add the non-null ``chat`` key and ``place`` sort key, and sort each message's calls."""
    optional = {"tool_calls": CALLS_SCHEMA, "tool_call_id": "string"}
    missing = {
        name: dtype for name, dtype in optional.items() if name not in messages.columns
    }
    messages = messages.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )
    content = F.to_json(F.struct("role", "tool_calls", "tool_call_id"))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.xxhash64(content, "text").alias("digest"),
    )
    return messages.select(
        F.struct("conv_id").alias("chat"),
        sort_key.alias("place"),
        "role",
        "text",
        F.col("tool_call_id").cast("string").alias("call_id"),
        _topological_sort(F.col("tool_calls")).alias("calls"),
    )


def _message_json() -> Column:
    def canonicalise_call(node: Column) -> Column:
        call = node.call
        arguments = F.coalesce(
            parse_strict_json(call.arguments), call.arguments.cast("variant")
        )
        dependencies = F.sort_array(F.array_distinct(F.array_compact(call.depends_on)))
        return F.struct(
            arguments.alias("arguments"),
            F.when(F.size(dependencies) > 0, dependencies).alias("depends_on"),
            call.id.alias("id"),
            call["name"].alias("name"),
        )

    calls = F.when(F.size("calls") > 0, F.transform("calls", canonicalise_call))
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.col("call_id").alias("tool_call_id"),
        calls.alias("tool_calls"),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})


def _explode_calls(prepared: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one narrow row per call, with its ``position`` and ``faults`` found without a join."""
    calls = prepared.select(
        "chat", "place", F.posexplode("calls").alias("step", "each")
    )
    calls = calls.withColumn(
        "arguments", parse_strict_json(F.col("each.call.arguments"))
    )
    errors = F.when(F.isnull("arguments"), F.array(F.lit("malformed arguments")))
    for name, schema in tools.items():
        violations = find_violations(F.col("arguments"), schema)
        errors = errors.when(F.col("each.call.name") == name, violations)
    cycle_error = F.array(F.when(F.size("each.unmet") > 0, "dependency cycle"))
    return calls.select(
        "chat",
        F.col("each.call.id").alias("call_id"),
        F.struct("place", "step").alias("position"),
        F.array_compact("each.call.depends_on").alias("needs"),
        F.concat(errors.otherwise(F.array(F.lit("unknown tool"))), cycle_error).alias(
            "faults"
        ),
    ).distinct()


def _format_problems(errors: Column) -> Column:
    non_null = F.array_compact(errors)
    return F.transform(
        non_null, lambda error: F.concat_ws(": ", "call_id", error)
    ).alias("problems")


def _join_calls(rows: DataFrame, known: DataFrame, _: str) -> DataFrame:
    return rows.join(known, CALL_JOIN_KEYS, "left")


def _join_calls_salted(rows: DataFrame, known: DataFrame, spread_by: str) -> DataFrame:
    return salted_join(rows, known, CALL_JOIN_KEYS, F.col(spread_by), "left")


def _validate_calls(
    calls: DataFrame,
    first_calls: DataFrame,
    result_bounds: DataFrame,
    join_fn: JoinFunction,
) -> DataFrame:
    """Return each call's validation ``problems``, anchored to the message that made the call."""
    link_errors = F.array(
        F.when(F.col("position") != F.col("first_call"), "repeated call id"),
        F.when(F.isnull("first_result"), "no result"),
        F.when(F.col("first_result") != F.col("last_result"), "several results"),
    )
    joined = join_fn(
        calls,
        first_calls.join(result_bounds, CALL_JOIN_KEYS, "left").hint("shuffle_hash"),
        "position",
    )
    call_problems = joined.select(
        "chat", "position", _format_problems(F.concat("faults", link_errors))
    )
    dependencies = calls.select(
        "chat",
        "position",
        F.col("call_id").alias("caller"),
        F.explode("needs").alias("call_id"),
    )
    dependency_problems = (
        join_fn(dependencies, first_calls.hint("shuffle_hash"), "position")
        .where("first_call is null or first_call.place > position.place")
        .select("chat", "position", F.col("caller").alias("call_id"))
        .select(
            "chat", "position", _format_problems(F.array(F.lit("unmet dependency")))
        )
    )
    problems = call_problems.where("size(problems) > 0").unionByName(
        dependency_problems
    )
    return problems.select("chat", F.col("position.place").alias("anchor"), "problems")


def _build_entries(
    prepared: DataFrame,
    tools: Mapping[str, Mapping],
    part_turns: int,
    join_fn: JoinFunction,
) -> DataFrame:
    """Union messages and problems, with ``section``, ``anchor`` and ``step`` as sort keys."""
    calls = materialise(_explode_calls(prepared, tools))
    results = prepared.where("call_id is not null")
    first_calls = calls.groupBy(*CALL_JOIN_KEYS).agg(
        F.min("position").alias("first_call")
    )
    result_bounds = (
        results.groupBy(*CALL_JOIN_KEYS)
        .agg(F.min("place").alias("first_result"), F.max("place").alias("last_result"))
        .hint("shuffle_hash")
    )
    result_messages = join_fn(
        results, first_calls.hint("shuffle_hash"), "place"
    ).select(
        "chat",
        F.coalesce("first_call.place", "place").alias("anchor"),
        F.col("first_call.step").alias("step"),
        "place",
        _message_json().alias("json"),
        _format_problems(
            F.array(F.when(F.isnull("first_call"), "result without call"))
        ),
    )
    other_messages = prepared.where("call_id is null").select(
        "chat", F.col("place").alias("anchor"), "place", _message_json().alias("json")
    )
    messages = result_messages.unionByName(other_messages, allowMissingColumns=True)
    problems = _validate_calls(calls, first_calls, result_bounds, join_fn)
    entries = messages.unionByName(problems, allowMissingColumns=True)
    return entries.withColumn("section", F.expr(f"anchor.turn div {part_turns}"))


def _entry_order() -> list[Column]:
    """Return the sort order for entries: each message, then its problems, then its results."""
    return [F.asc("anchor"), F.asc_nulls_first("step"), F.asc_nulls_last("place")]


def _number_by_section(entries: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each a sequence ``number``, each section in a single task."""
    window = Window.partitionBy(*SECTION_KEYS).orderBy(*_entry_order())
    is_duplicate = F.coalesce(
        F.lag("place").over(window) == F.col("place"), F.lit(False)
    )
    number = F.count("json").over(window.rowsBetween(Window.unboundedPreceding, 0)) - 1
    deduplicated = entries.withColumn("repeated", is_duplicate).where("not repeated")
    return deduplicated.withColumn("number", number)


def _number_by_range(entries: DataFrame) -> DataFrame:
    """Assign the same numbers as `_number_by_section` to already deduplicated messages.

    Range partitioning lets a section span any number of tasks.
    """
    partitioned = entries.repartitionByRange(*SECTION_KEYS, *_entry_order())
    # Range boundaries are sampled, so materialise before anything relies on the partition ids.
    partitioned = materialise(partitioned.withColumn("stretch", F.spark_partition_id()))
    is_message = F.isnotnull("json").cast("long")
    with_totals = running_total(
        partitioned,
        SECTION_KEYS,
        _entry_order(),
        F.col("stretch"),
        is_message,
        "earlier",
    )
    return with_totals.withColumn("number", F.col("earlier") + is_message - 1)


def _aggregate_parts(numbered: DataFrame, part_turns: int) -> DataFrame:
    sorted_json = F.sort_array(F.collect_list(F.struct("number", "json")))["json"]
    return (
        numbered.withColumn("part", F.expr(f"number div {part_turns}"))
        .groupBy(*SECTION_KEYS, "part")
        .agg(
            F.count("json").alias("n_messages"),
            F.concat(
                F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
            ).alias("json"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
                "problems"
            ),
        )
        .select("chat.conv_id", "section", "part", "n_messages", "json", "problems")
    )


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    part_turns: int = 2048,
    task_messages: int = 100_000,
) -> DataFrame:
    """Join calls to their results, sort and validate them, and serialise each conversation to JSON.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Within a message, calls
    come after their dependencies and otherwise keep their order. Results follow that message in
    call order, regardless of where they were logged. Keys are sorted at every level and nulls are
    omitted, so equal conversations produce byte-identical output.

    Returns ``conv_id``, ``section``, ``part``, ``n_messages``, ``json`` and sorted ``problems``.
    Validation errors are reported in ``problems`` and never drop data: malformed arguments are kept
    as a string, an orphaned result stays at its turn, and the results of a duplicate call id are
    attached to its first occurrence.

    Each conversation produces one row unless it is very long: each ``section`` spans ``part_turns``
    turns and is split into parts of at most ``part_turns`` messages. A conversation with more than
    ``task_messages`` rows is treated as skewed and distributed across tasks, even if all its rows
    share one turn or call id. This costs extra shuffles but never changes the result.

    Duplicate rows count once. Messages with the same turn are ordered by a hash of their content,
    and those with a null turn sort last in section 0. Null ids form one conversation. Empty and
    long texts are kept unchanged. The two tool columns are optional, and extra columns are ignored.
    Empty input produces empty output.
    """
    prepared = _prepare_messages(messages)
    chat_sizes = prepared.groupBy("chat").count()
    skewed_chats = stored(
        chat_sizes.where(F.col("count") > task_messages).select("chat"), "crowded-chats"
    )
    entries = _build_entries(
        prepared.join(skewed_chats, "chat", "left_anti"), tools, part_turns, _join_calls
    )
    non_skewed_parts = _aggregate_parts(_number_by_section(entries), part_turns)
    if skewed_chats.isEmpty():
        return non_skewed_parts
    skewed_messages = prepared.join(skewed_chats, "chat", "left_semi").dropDuplicates(
        ["chat", "place"]
    )
    entries = _build_entries(
        stored(skewed_messages, "crowded-messages"),
        tools,
        part_turns,
        _join_calls_salted,
    )
    return non_skewed_parts.unionByName(
        _aggregate_parts(_number_by_range(entries), part_turns)
    )
