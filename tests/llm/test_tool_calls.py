"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from axlewise.llm import tool_calls
from axlewise.llm.json_schema import parse_strictly, schema_violations
from axlewise.llm.tool_calls import CALL, RESULT, link_tool_calls, build_transcripts
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import read_sample_table

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"
TOOLS = {"look": {"type": "object", "properties": {"n": {"type": "integer"}}}}
ORDER_JSON_SCHEMA = {
    "type": "object",
    "description": "A made-up order.",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {
            "type": ["string", "null"],
            "minLength": 2,
            "maxLength": 3,
            "pattern": "^[a-zé]",
        },
        "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
        "size": {"enum": ["s", 1, None]},
        'odd."name': {"type": "boolean"},
        "parts": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["id"], "additionalProperties": {"type": "number"}},
        },
    },
}
EXPECTED_VIOLATIONS = {
    '{"name": "éé", "count": 9.0, "size": null, "parts": [{"id": 1.5}]}': [],
    '{"name": null, "size": 1}': [],
    "{}": ["$.name: required"],
    "[]": ["$: type"],
    "null": ["$: type"],
    '{"name": "ab", "extra": 1}': ["$: additionalProperties"],
    '{"name": "A"}': ["$.name: minLength", "$.name: pattern"],
    '{"name": 1234}': ["$.name: type"],
    '{"name": "ab", "count": "3", "size": "1"}': ["$.count: type", "$.size: enum"],
    '{"name": "ab", "count": 0.5}': ["$.count: minimum", "$.count: type"],
    '{"name": "abcd", "count": 10}': ["$.name: maxLength", "$.count: exclusiveMaximum"],
    '{"name": "ab", "odd.\\"name": 0}': ['$.odd."name: type'],
    '{"name": "ab", "parts": [{}, {}, {"id": "x"}]}': [
        "$.parts: maxItems",
        "$.parts[*].id: required",
        "$.parts[*].*: type",
    ],
}
MALFORMED_JSON = [
    None,
    "",
    "{",
    "{} junk",
    "1, 2",
    '1,"x"]',
    '{"a": 1, "a": 2}',
    "{'a': 1}",
    "NaN",
]


def user_message(turn, text="hello", conv=1):
    return conv, turn, "user", text, None, None, None


def tool_call_message(turn, call_id, *depends_on, arguments="{}", tool="look", conv=1):
    return conv, turn, CALL, arguments, call_id, tool, list(depends_on)


def result(turn, call_id, text="done", conv=1):
    return conv, turn, RESULT, text, call_id, None, None


def link_messages(spark, messages):
    colliding_columns = dict.fromkeys(
        ("position", "call", "level", "conversation", "fingerprint", "_key"),
        F.lit("extra"),
    )
    return link_tool_calls(
        spark.createDataFrame(messages, MESSAGE_SCHEMA).withColumns(colliding_columns),
        TOOLS,
    )


def test_validates_arguments_against_json_schema_keywords(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [*EXPECTED_VIOLATIONS, *MALFORMED_JSON]], "text string"
    )
    parsed_df = texts_df.withColumn("value", parse_strictly(F.col("text")))
    violations_df = parsed_df.select(
        "text",
        F.when(
            F.col("value").isNotNull(),
            schema_violations(F.col("value"), ORDER_JSON_SCHEMA),
        ).alias("rules"),
    )
    assert dict(
        collect_sorted_tuples(violations_df)
    ) == EXPECTED_VIOLATIONS | dict.fromkeys(MALFORMED_JSON)
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.col("value"), {"items": {"oneOf": []}})


def test_transcript_is_ordered_and_canonical(spark):
    messages = [
        user_message(0, 'Grüße "du"\n'),
        tool_call_message(
            1, "b", "a", "a", arguments=' { "z": [ {"y": 1.50, "x": null} ], "n": 2 }'
        ),
        result(2, "a", "first"),
        tool_call_message(3, "a"),
        user_message(4, None),
        result(5, "b", "second"),
    ]
    expected = [
        {"role": "user", "content": 'Grüße "du"\n'},
        {"role": CALL, "tool": "look", "call_id": "a", "arguments": {}},
        {"role": RESULT, "tool": "look", "call_id": "a", "content": "first"},
        {
            "role": CALL,
            "tool": "look",
            "call_id": "b",
            "depends_on": ["a"],
            "arguments": {"z": [{"y": 1.5, "x": None}], "n": 2},
        },
        {"role": RESULT, "tool": "look", "call_id": "b", "content": "second"},
        {"role": "user"},
    ]
    canonical = [
        json.dumps(
            {"messages": part},
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
        for part in (expected[:4], expected[4:])
    ]
    assert collect_sorted_tuples(
        build_transcripts(link_messages(spark, messages * 2), 4)
    ) == [
        (1, 0, canonical[0], True),
        (1, 1, canonical[1], True),
    ]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = {
        (): [
            user_message(None, "x" * 500_000),
            (None,) * 7,
            tool_call_message(0, "a"),
            result(1, "a"),
            tool_call_message(0, "a", conv=None),
        ],
        ("missing_id",): [tool_call_message(2, None), result(3, None)],
        ("duplicate_id",): [tool_call_message(4, "a"), result(5, "a")],
        ("orphan_result",): [result(6, "nobody"), result(0, "a", conv=2)],
        ("unanswered", "unknown_dependency"): [
            tool_call_message(7, "b", "nobody", None, "a")
        ],
        ("unanswered", "dependency_cycle"): [
            tool_call_message(8, "c", "d"),
            tool_call_message(9, "d", "c"),
            tool_call_message(10, "e", "a", "d"),
            tool_call_message(11, "f", "f"),
        ],
        ("unanswered", "unknown_tool"): [
            tool_call_message(12, "g", tool="other"),
            tool_call_message(13, "h", tool=None),
        ],
        ("unanswered", "malformed_arguments"): [
            tool_call_message(14, "i", arguments="{"),
            tool_call_message(15, "j", arguments=None),
        ],
        ("unanswered", "$.n: type"): [
            tool_call_message(16, "k", arguments='{"n": "1"}')
        ],
    }
    cases[()].append(result(1, "a", conv=None))
    rows = collect_dicts(
        link_messages(
            spark, [message for messages in cases.values() for message in messages]
        )
    )
    expected = {
        message[:2]: list(problems)
        for problems, messages in cases.items()
        for message in messages
    }
    assert {(row["conv_id"], row["turn"]): row["problems"] for row in rows} == expected
    positions = sorted(
        (row["position"], row["turn"]) for row in rows if row["conv_id"] == 1
    )
    assert positions == list(enumerate([*range(17), None]))


def test_sorts_calls_topologically_in_few_iterations(spark, tiny_slices, monkeypatch):
    rng = random.Random(3)
    iterations = []
    original_jump = tool_calls._jump
    monkeypatch.setattr(
        tool_calls, "_jump", lambda *dfs: iterations.append(1) or original_jump(*dfs)
    )
    graphs = {0: {step: [step - 1] if step else [] for step in range(100)}}
    graphs |= {
        conv: {n: rng.sample(range(n), min(n, rng.randint(0, 3))) for n in range(7)}
        for conv in range(1, 20)
    }
    messages = [
        message
        for conv, graph in graphs.items()
        for call_id, dependencies in graph.items()
        for message in (
            tool_call_message(
                rng.randint(0, 50), str(call_id), *map(str, dependencies), conv=conv
            ),
            result(rng.randint(0, 50), str(call_id), conv=conv),
        )
    ]
    rows = collect_dicts(link_messages(spark, messages))
    positions = {
        (row["conv_id"], int(json.loads(row["message"])["call_id"]), row["role"]): row[
            "position"
        ]
        for row in rows
    }
    assert not any(row["problems"] for row in rows) and len(iterations) <= 8
    for conv, graph in graphs.items():
        assert sorted(
            row["position"] for row in rows if row["conv_id"] == conv
        ) == list(range(2 * len(graph)))
        for call_id, dependencies in graph.items():
            assert (
                positions[conv, call_id, RESULT] == positions[conv, call_id, CALL] + 1
            )
            assert all(
                positions[conv, dependency, RESULT] < positions[conv, call_id, CALL]
                for dependency in dependencies
            )


def test_conversations_without_tools_preserve_turn_order(spark, data_dir):
    turns = read_sample_table(data_dir, "conversations")
    linked_df = link_tool_calls(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), {}
    )
    expected = {
        (row["conv_id"], row["turn"]): {"content": row["text"], "role": row["role"]}
        for row in turns
    }
    assert {
        (row["conv_id"], row["position"]): json.loads(row["message"])
        for row in collect_dicts(linked_df)
    } == expected
    assert not any(
        keyword in linked_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert link_messages(spark, []).count() == 0
