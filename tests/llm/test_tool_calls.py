"""Tool calls are ordered, validated and paired with their results. All chat turns are synthetic."""

import json
import random

import pytest

from tests.llm.helpers import frame, add_conflicting_columns
from tillmark.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse,
    find_violations,
)
from tillmark.llm.tool_calls import format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"terms": {"type": "array", "items": {"type": "integer"}}},
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def make_tool_call(call_id: str, *terms, name: str = "add") -> str:
    terms = [{"$ref": term} if isinstance(term, str) else term for term in terms]
    body = {"name": name, "id": call_id, "arguments": {"terms": terms}}
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id: str, content=0) -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def collect_formatted_conversations(spark, rows, **options) -> list:
    turns = add_conflicting_columns(
        frame(spark, rows, TURNS_SCHEMA), "json", "part", "digest"
    )
    return (
        format_conversations(turns, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_formats_conversation_as_expected_json(spark):
    string_args_call = (
        '<tool_call>{"id":"a","name":"add","arguments":"{\\"terms\\": [1.0, 2]}"}'
    )
    (record,) = collect_formatted_conversations(
        spark,
        [
            (7, 3, "assistant", "Six."),
            (7, 2, "tool", result("b", 6) + result("a", "3 </tool_result>")),
            (
                7,
                1,
                "assistant",
                f"Adding. {make_tool_call('b', 'a', 3)}\n{string_args_call}",
            ),
            (7, 0, "user", 'Ёж asks:\n"1 + 2 + 3"? <tool_call>'),
        ],
    )
    assert record.json == (
        '{"conv_id":7,"items":['
        '{"content":"Ёж asks:\\n\\"1 + 2 + 3\\"? <tool_call>","role":"user","type":"message"},'
        '{"content":"Adding.","role":"assistant","type":"message"},'
        '{"arguments":{"terms":[1,2]},"id":"a","name":"add","type":"tool_call"},'
        '{"content":"3 </tool_result>","id":"a","type":"tool_result"},'
        '{"arguments":{"terms":[{"$ref":"a"},3]},"id":"b","name":"add","type":"tool_call"},'
        '{"content":6,"id":"b","type":"tool_result"},'
        '{"content":"Six.","role":"assistant","type":"message"}]}'
    )
    assert (record.n_calls, record.n_results, record.valid) == (2, 2, True)


def test_reports_validation_errors_without_dropping_items(spark):
    cases = [
        ([make_tool_call("a", 1)], ["missing_result:a"]),
        (["", result("a")], ["orphan_result:a"]),
        (
            [make_tool_call("a", 1.5), result("a")],
            ["invalid_arguments:a:$.terms[0]:type"],
        ),
        ([make_tool_call("a", name="mul"), result("a")], ["unknown_tool:a"]),
        ([make_tool_call("a", "a"), result("a")], ["cyclic_reference:a"]),
        (
            [make_tool_call("a", "b"), result("a"), make_tool_call("b"), result("b")],
            ["unresolved_reference:b"],
        ),
        ([make_tool_call("a"), result("a"), make_tool_call("b", "a"), result("b")], []),
        (["", result("a"), make_tool_call("a")], ["early_result:a"]),
        ([make_tool_call("a"), result("a", 1) + result("a", 2)], ["repeated_id:a"] * 3),
        (['<tool_call>{"id": 1}</tool_call>'], ["malformed:tool_call"]),
    ]
    rows = [
        (conv_id, turn, "tool" if turn % 2 else "assistant", text)
        for conv_id, (texts, _) in enumerate(cases)
        for turn, text in enumerate(texts)
    ]
    for record, (texts, problems) in zip(
        collect_formatted_conversations(spark, rows), cases, strict=True
    ):
        assert (record.problems, record.valid) == (problems, not problems)
        assert len(json.loads(record.json)["items"]) == sum(
            t.count("<tool_") or 1 for t in texts
        )


def test_long_conversation_is_topologically_sorted_across_parts(spark):
    rng, rows, ids = random.Random(1), [], []
    for turn in range(0, 60, 2):
        calls = []
        for n in range(6):
            calls.append(
                make_tool_call(f"{turn}.{n}", *rng.sample(ids[-9:], min(len(ids), 2)))
            )
            ids.append(f"{turn}.{n}")
        rng.shuffle(calls)
        rows += [(1, turn, "assistant", "".join(calls))] * 2
        rows += [(1, turn + 21, "tool", "".join(map(result, ids[-6:])))]
    records = collect_formatted_conversations(spark, rows, turns_per_record=10)
    assert len(records) == 6 and all(
        r.valid and to_canonical_json(parse(r.json)) == r.json for r in records
    )
    items = [item for r in records for item in json.loads(r.json)["items"]]
    resolved_ids = []
    for tool_call, tool_result in zip(items[0::2], items[1::2], strict=True):
        assert (tool_result["type"], tool_result["id"]) == (
            "tool_result",
            tool_call["id"],
        )
        assert all(
            term["$ref"] in resolved_ids for term in tool_call["arguments"]["terms"]
        )
        resolved_ids.append(tool_call["id"])
    assert sorted(resolved_ids) == sorted(ids)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (1, None, "assistant", make_tool_call("a")),
    ]
    rows += [(2, 0, None, None), *[(2, 1, "user", "")] * 2, (2, 2, "user", "x" * 10**6)]
    rows += [(3, 0, "user", f"tie {n}") for n in range(40)]
    records = collect_formatted_conversations(spark, rows, turns_per_record=10)
    assert [record.problems for record in records[:3]] == [["unplaced_turn"]] * 3
    contents = [
        [item["content"] for item in json.loads(r.json)["items"]] for r in records
    ]
    assert contents[3] == [None, "", "x" * 10**6]
    assert len(records[4:]) == 4 and sum(map(len, contents[4:])) == 40
    assert collect_formatted_conversations(spark, []) == []


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": "integer"}, ["$:type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (1, {"enum": [True, "1"]}, ["$:enum"]),
        (5, {"exclusiveMaximum": 5, "maximum": 5}, ["$:exclusiveMaximum"]),
        ("ab", {"pattern": "^b", "maxLength": 1}, ["$:maxLength", "$:pattern"]),
        (0, {"anyOf": [{"type": "string"}, {"minimum": 1}]}, ["$:anyOf"]),
        ({"x": 1}, TOOLS["add"], ["$.terms:required", "$.x:unexpected"]),
    ],
)
def test_schema_keywords(value, schema, expected):
    assert list(find_violations(value, schema)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"x": {"items": {"oneOf": []}}}})


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '"\\ud800"', "[" * 100_000, ""], ids=range(5)
)
def test_parse_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)
