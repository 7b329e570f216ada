"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cohortwise.llm.json_schema import parse_strict_json, find_violations
from cohortwise.llm.tool_calls import CALLS_SCHEMA, format_chats
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, settings

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "pattern": "^[a-z]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "tags": {"type": "array", "maxItems": 2, "items": {"enum": ["a", 1]}},
    },
}
TOOLS = {"find": TOOL_SCHEMA, "any": {}}
LONG_TEXT = 'é\n"' * 100_000


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_message(conv_id, turn, text, *calls):
    return (
        conv_id,
        turn,
        "assistant" if calls else "user",
        text,
        list(calls) or None,
        None,
    )


def answers(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {call_id}", None, call_id


ROWS = [
    make_message(1, 0, "hi"),
    make_message(
        1,
        1,
        None,
        call("a", arguments=' {"z": [1.50, {"b": "\\u00e9", "a": null}], "k": true}'),
    ),
    answers(1, 2, "a"),
    make_message(
        2,
        1,
        "plan",
        call("d", "b", "c"),
        call("c", "a"),
        call("b", "a"),
        call("a"),
        call("e"),
    ),
    make_message(2, 2, "meanwhile"),
    *(answers(2, turn, call_id) for turn, call_id in zip([0, 3, 4, 5, 500], "dbeca")),
    make_message(2, 6, "next", call("f", "d")),
    answers(2, 7, "f"),
    make_message(3, 0, "", call("x", "y"), call("y", "x"), call("z", "later", "never")),
    make_message(
        3,
        1,
        "",
        call("later", name="find", arguments='{"q": 5}'),
        call("x", name="lost"),
    ),
    make_message(
        3,
        2,
        "",
        call("cut", arguments='{"q": '),
        call(None, None, arguments=None),
        None,
    ),
    *(
        answers(3, turn, call_id)
        for turn, call_id in enumerate(["x", "y", "z", "z", "later", "stray"], 3)
    ),
    *[make_message(4, 0, "twice", call("a")), answers(4, 1, "a")] * 2,
    make_message(4, None, "unnumbered"),
    make_message(4, 2, "tie"),
    make_message(4, 2, LONG_TEXT),
    (None, None, None, None, None, None),
    *(make_message(5, turn, str(turn)) for turn in range(50)),
    *(make_message(6, 0, str(i)) for i in range(50)),
]


@pytest.fixture(scope="module")
def chats(spark):
    messages_df = with_conflicting_columns(
        create_literal_df(spark, ROWS[::-1], MESSAGES_SCHEMA).coalesce(2)
    )
    formatted_df = format_chats(messages_df, TOOLS, part_turns=20)
    assert_native_plan(formatted_df)
    assert "ShuffledHashJoin" in get_physical_plan(formatted_df)
    parts_by_conv_id = {}
    for row in sorted(formatted_df.collect(), key=lambda row: (row.section, row.part)):
        parts_by_conv_id.setdefault(row.conv_id, []).append(row)
    return parts_by_conv_id


def get_message_contents(parts) -> list:
    return [
        message.get("content")
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]


def test_output_json_is_canonical(chats):
    assert chats[1][0].json == (
        '{"messages":[{"content":"hi","role":"user"},{"role":"assistant","tool_calls":'
        '[{"arguments":{"k":true,"z":[1.5,{"a":null,"b":"é"}]},"id":"a","name":"any"}]},'
        '{"content":"result a","role":"tool","tool_call_id":"a"}]}'
    )
    for part in (part for parts in chats.values() for part in parts):
        options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
        assert part.json == json.dumps(json.loads(part.json), **options)


def test_calls_and_results_are_in_dependency_order(chats):
    (chat,) = chats[2]
    assert [
        tool_call["id"]
        for tool_call in json.loads(chat.json)["messages"][0]["tool_calls"]
    ] == [*"aecbd"]
    results = [f"result {call_id}" for call_id in "aecbd"]
    assert get_message_contents([chat]) == [
        "plan",
        *results,
        "meanwhile",
        "next",
        "result f",
    ]
    assert chat.problems == []


def test_reports_validation_errors_without_dropping_messages(chats):
    (chat,) = chats[3]
    assert chat.n_messages == 9 and '"arguments":"{\\"q\\": "' in chat.json
    assert chat.problems == [
        "cut: malformed arguments",
        "cut: no result",
        "later: $.q: type",
        "malformed arguments",
        "no result",
        "stray: result without call",
        "x: dependency cycle",
        "x: repeated call id",
        "x: unknown tool",
        "y: dependency cycle",
        "z: several results",
        "z: unmet dependency",
    ]


def test_handles_duplicates_tied_turns_and_nulls(chats):
    first, second, *tied, last = get_message_contents(chats[4])
    assert (first, second, last) == ("twice", "result a", "unnumbered")
    assert sorted(tied) == ["tie", LONG_TEXT] and chats[4][0].problems == []
    assert chats[None][0].json == '{"messages":[{}]}'


def test_splits_long_conversations_into_bounded_parts(chats):
    assert get_message_contents(chats[5]) == [str(turn) for turn in range(50)]
    assert [part.n_messages for part in chats[5] + chats[6]] == [20, 20, 10] * 2


def test_splitting_skewed_conversations_across_tasks_preserves_output(spark, chats):
    skewed_rows = [
        make_message(7, 0, "go", call("a")),
        *(answers(7, turn, "a") for turn in range(1, 45)),
    ] * 2
    messages_df = create_literal_df(
        spark, ROWS + skewed_rows, MESSAGES_SCHEMA
    ).coalesce(2)
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        formatted_df = format_chats(messages_df, TOOLS, part_turns=20, task_messages=3)
        assert_native_plan(formatted_df)
        actual = sorted(formatted_df.collect(), key=lambda row: (row.section, row.part))
    expected = [part for parts in chats.values() for part in parts]
    assert_same_rows([row for row in actual if row.conv_id != 7], expected)
    skewed_parts = [
        (row.n_messages, row.problems) for row in actual if row.conv_id == 7
    ]
    assert skewed_parts == [(20, ["a: several results"]), (20, []), (5, [])]


@pytest.mark.parametrize("size", [0, 2])
def test_tool_columns_are_optional(spark, size):
    messages_df = create_literal_df(
        spark, [make_message(1, turn, "hi") for turn in range(size)], MESSAGES_SCHEMA
    )
    formatted_df = format_chats(messages_df.drop("tool_calls", "tool_call_id"), {})
    assert [row.n_messages for row in formatted_df.collect()] == [size] * bool(size)


def test_validates_json_schema_keywords(spark):
    cases = {
        '{"q": "a", "n": 9.0, "tags": ["a", 1]}': [],
        '{"q": "a", "n": null}': [],
        '{"q": "", "n": 0}': ["$.q: minLength", "$.n: minimum"],
        '{"q": "A", "n": 9.5}': ["$.q: pattern", "$.n: type", "$.n: maximum"],
        '{"q": null, "n": "5"}': ["$.q: type", "$.n: type"],
        '{"q": "a", "tags": ["b", "1", 1]}': ["$.tags: maxItems", "$.tags[]: enum"],
        '{"other": 1}': ["$: required q", "$: additionalProperties"],
        "[]": ["$: type"],
        "null": ["$: type"],
    }
    malformed = ["", "{} x", "{}] x", "{}} x", "1, 2", '{"q": 1, "q": 2}', "{'q': 1}"]
    df = create_literal_df(
        spark, [(text,) for text in [*cases, *malformed]], "text string"
    )
    parsed_df = df.withColumn("value", parse_strict_json(F.col("text")))
    violations = F.when(
        F.isnotnull("value"), find_violations(F.col("value"), TOOL_SCHEMA)
    )
    assert dict(
        parsed_df.select("text", violations).collect()
    ) == cases | dict.fromkeys(malformed)


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("value"), {"properties": {"a": {"oneOf": []}}})
