"""Convert tool-calling conversation logs into ordered, validated transcripts in canonical JSON.

Everything here is Spark SQL; no Python runs on the executors. Calls are linked and ordered using only their metadata,
so the message text is shuffled only once and a conversation never has to fit in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.llm.frames import store, materialize_with_cleanup
from axlewise.llm.json_schema import parse_strictly, schema_violations
from axlewise.operators.keyed import lookup_join
from axlewise.operators.sequences import Sequences, running_sum

CALL, RESULT = "tool_call", "tool_result"
_OPTIONAL_COLUMNS = {
    "call_id": "string",
    "tool": "string",
    "depends_on": "array<string>",
}
_MESSAGE_KEY = ["conversation", "logged", "fingerprint"]
_CALL_KEY = ["conversation", "call_id"]
_LAST_TURN = 2**63 - 1


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link tool calls to their results, then order and validate the messages of each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A `CALL` row also has a ``call_id``, a ``tool``, the
    ids of its dependencies in ``depends_on``, and its JSON arguments in ``text``. A `RESULT` row has the id of its
    call. ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.

    Returns one row per distinct message: ``conv_id``, ``position``, ``turn``, ``role``, ``problems`` and ``message``.
    ``position`` is zero-based within each conversation. It follows turn order, except that a call comes after the
    results of its dependencies and a result comes directly after its call. ``message`` is compact JSON with recursively
    sorted keys and no top-level null fields. Invalid messages are kept and flagged in ``problems``:

    - ``missing_id``, ``unanswered``, ``orphan_result``, and ``duplicate_id`` for all but an id's first call or result
    - ``unknown_dependency``, in which case that dependency is ignored for ordering
    - ``dependency_cycle`` for calls in or downstream of a cycle, which are not reordered
    - ``unknown_tool``, ``malformed_arguments``, and each schema violation

    Null turns sort last, and ties are broken by a hash. Null conversation ids form one conversation. Duplicate rows are
    removed. Missing tool columns default to null, and extra columns are ignored. Empty input gives empty output.
    """
    normalised = _normalise_messages(messages)
    positions = materialize_with_cleanup(_place, normalised)
    deduplicated = normalised.dropDuplicates(_MESSAGE_KEY).join(positions, _MESSAGE_KEY)
    is_call = F.col("role") == CALL
    parsed = deduplicated.withColumn(
        "arguments", F.when(is_call, parse_strictly(F.col("text")))
    )
    message = F.struct(
        "arguments",
        "call_id",
        F.when(F.col("arguments").isNull(), F.col("text")).alias("content"),
        "depends_on",
        "role",
        F.coalesce("tool", "called_tool").alias("tool"),
    )
    argument_problems = F.when(is_call, _validate_arguments(tool_schemas)).otherwise(
        F.array()
    )
    return parsed.select(
        "conv_id",
        "position",
        "turn",
        "role",
        F.concat("problems", argument_problems).alias("problems"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("message"),
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into a JSON ``transcript`` and an ``is_clean`` flag per conversation.

    Conversations longer than ``messages_per_part`` are split across multiple rows, numbered by ``part``.
    """
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "message")))[
        "message"
    ]
    return linked.groupBy(
        "conv_id", F.expr(f"position div {messages_per_part}").alias("part")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
        ).alias("transcript"),
        F.bool_and(F.size("problems") == 0).alias("is_clean"),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    optional_columns = [
        (F.col(name) if name in messages.columns else F.lit(None))
        .try_cast("variant")
        .try_cast(dtype)
        .alias(name)
        for name, dtype in _OPTIONAL_COLUMNS.items()
    ]
    df = messages.select("conv_id", "turn", "role", "text", *optional_columns)
    dependencies = F.sort_array(F.array_distinct(F.array_compact("depends_on")))
    row_json = F.to_json(F.struct("turn", "role", "text", *_OPTIONAL_COLUMNS))
    return df.withColumn(
        "depends_on", F.when(F.size(dependencies) > 0, dependencies)
    ).withColumns(
        {
            "conversation": F.to_json(F.array("conv_id")),
            "logged": F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)),
            "fingerprint": F.xxhash64(row_json),
        }
    )


def _join_calls_and_results(metadata: DataFrame) -> DataFrame:
    """Left-join the first ``call`` for each call id to its first ``result``."""

    def get_first_message(role: str, alias: str) -> DataFrame:
        df = metadata.where((F.col("role") == role) & F.col("call_id").isNotNull())
        return df.groupBy(*_CALL_KEY).agg(
            F.min(F.struct("logged", "fingerprint", "tool", "depends_on")).alias(alias)
        )

    return store(
        get_first_message(CALL, "call").join(
            get_first_message(RESULT, "result").hint("shuffle_hash"), _CALL_KEY, "left"
        )
    )


def _topological_sort_calls(links: DataFrame) -> DataFrame:
    """Add each call's earliest possible turn (``ready``) and the length of its longest dependency chain (``level``).

    Uses Kahn's algorithm with pointer jumping, so a chain resolves in a logarithmic number of iterations. An edge means
    that a call is at least ``steps`` levels above its ``awaited`` dependency, and is resolved once ``awaited`` is null.
    """
    known_calls = links.select(
        "conversation",
        F.col("call_id").alias("awaited"),
        F.col("call.logged").alias("awaited_turn"),
    )
    dependencies = links.select(
        *_CALL_KEY, "call.logged", F.explode_outer("call.depends_on").alias("awaited")
    )
    is_unknown = F.col("awaited").isNotNull() & F.col("awaited_turn").isNull()
    edges = store(
        lookup_join(
            dependencies, known_calls, ["conversation", "awaited"], "left"
        ).select(
            *_CALL_KEY,
            F.when(~is_unknown, F.col("awaited")).alias("awaited"),
            F.lit(1).cast("long").alias("steps"),
            F.lit(0).cast("long").alias("level"),
            F.col("logged").alias("ready"),
            is_unknown.alias("has_unknown"),
        )
    )
    max_aggs = [F.max(name).alias(name) for name in ("level", "ready", "has_unknown")]
    prev_pending_count = None
    while True:
        calls = store(
            edges.groupBy(*_CALL_KEY).agg(
                *max_aggs,
                F.count("awaited").alias("pending"),
                F.max(F.struct("awaited", "steps")).alias("only"),
            )
        )
        pending_count = calls.where(F.col("pending") > 0).count()
        if pending_count in (0, prev_pending_count):
            return links.join(calls.drop("only"), _CALL_KEY)
        merged = (
            _jump(edges, calls)
            .groupBy(*_CALL_KEY, "awaited")
            .agg(F.max("steps").alias("steps"), *max_aggs)
        )
        edges = store(merged)
        prev_pending_count = pending_count


def _jump(edges: DataFrame, calls: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each edge past a target that has at most one pending dependency."""
    skippable = calls.where(F.col("pending") <= 1).select(
        "conversation",
        F.col("call_id").alias("awaited"),
        F.struct("level", "ready", "only.*").alias("via"),
    )
    is_pending = F.col("awaited").isNotNull()
    pending_edges = edges.where(is_pending).join(
        skippable, ["conversation", "awaited"], "left"
    )
    updates = {
        "awaited": F.when(F.col("via").isNull(), F.col("awaited")).otherwise(
            F.col("via.awaited")
        ),
        # In a cycle the step count doubles every iteration and may overflow, which is harmless there.
        "steps": F.coalesce(F.try_add("steps", "via.steps"), "steps"),
        "level": F.greatest("level", F.try_add("steps", "via.level")),
        "ready": F.greatest("ready", "via.ready"),
    }
    return (
        pending_edges.withColumns(updates)
        .drop("via")
        .unionByName(edges.where(~is_pending))
    )


def _place(messages: DataFrame) -> DataFrame:
    """Compute each message's ``position``, its linking ``problems`` and, for results, the ``called_tool``."""
    metadata = store(
        messages.select(*_MESSAGE_KEY, "role", *_OPTIONAL_COLUMNS).distinct()
    )
    calls = _topological_sort_calls(_join_calls_and_results(metadata))
    is_tool_use = F.coalesce(F.col("role").isin(CALL, RESULT), F.lit(False))
    has_id = is_tool_use & F.col("call_id").isNotNull()
    joined = lookup_join(metadata.where(has_id), calls, _CALL_KEY, "left").unionByName(
        metadata.where(~has_id), True
    )

    is_first_call, is_first_result = (
        F.col(f"{name}.fingerprint").eqNullSafe(F.col("fingerprint"))
        for name in ("call", "result")
    )
    is_linked = is_first_call | is_first_result
    is_resolved = F.col("pending") == 0
    checks = {
        "missing_id": is_tool_use & ~has_id,
        "unanswered": is_first_call & F.col("result").isNull(),
        "orphan_result": has_id & F.col("call").isNull(),
        "duplicate_id": F.col("call").isNotNull() & ~is_linked,
        "unknown_dependency": is_first_call & F.col("has_unknown"),
        "dependency_cycle": is_first_call & ~is_resolved,
    }
    called_at = F.when(is_linked, F.col("call.logged")).otherwise(F.col("logged"))
    sort_keys = {
        "due": F.when(is_linked & is_resolved, F.col("ready")).otherwise(called_at),
        "depth": F.when(is_linked & is_resolved, F.col("level")).otherwise(0),
        "called_at": called_at,
        "exchange": F.when(is_linked, F.col("call.fingerprint")).otherwise(
            F.col("fingerprint")
        ),
        "is_answer": is_first_result,
    }
    keyed = store(
        joined.select(
            *_MESSAGE_KEY,
            *[column.alias(name) for name, column in sort_keys.items()],
            F.array_compact(
                F.array(*[F.when(failed, name) for name, failed in checks.items()])
            ).alias("problems"),
            F.when(is_first_result, F.col("call.tool")).alias("called_tool"),
        )
    )
    numbered = (
        Sequences.of(keyed, ["conversation"], list(sort_keys))
        .scan(count=running_sum(F.lit(1)))
        .rows
    )
    return numbered.select(
        *_MESSAGE_KEY, (F.col("count") - 1).alias("position"), "problems", "called_tool"
    )


def _validate_arguments(tool_schemas: Mapping[str, Mapping]) -> Column:
    problems = F.when(F.col("arguments").isNull(), F.lit(["malformed_arguments"]))
    for name, schema in tool_schemas.items():
        problems = problems.when(
            F.col("tool") == name, schema_violations(F.col("arguments"), schema)
        )
    return problems.otherwise(F.lit(["unknown_tool"]))
