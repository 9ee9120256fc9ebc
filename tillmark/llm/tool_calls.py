"""Format tool-use conversations as canonical JSON, validating calls and linking their results.

Assistant turns contain tool calls, and turns with the role ``tool`` contain results::

    <tool_call>{"id": "b", "name": "translate", "arguments": {"text": {"$ref": "a"}}}</tool_call>
    <tool_result>{"id": "b", "content": "..."}</tool_result>

Arguments may also be a JSON-encoded string, and ``{"$ref": id}`` references another call's result.
A call can only reference calls in the same or an earlier turn. Sorting by turn, then by dependency
within each turn, therefore gives a topological order for the whole conversation. In the output,
each call is followed by its result.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.llm.json_values import (
    Schema,
    to_canonical_json,
    check_schema,
    parse,
    find_reference_ids,
    find_violations,
)
from tillmark.llm.runtime import materialize
from tillmark.plans.joins import skew_aware_join

TURNS_PER_RECORD = 1000

CALL, RESULT = "tool_call", "tool_result"
_TAG_BY_ROLE = {"assistant": CALL, "tool": RESULT}
# Closing tags inside JSON strings are ignored, and an unclosed block runs to the end of the turn.
_BLOCK_PATTERNS = {
    tag: re.compile(
        rf'<{tag}>((?:[^"<]++|"(?:[^"\\\n]|\\.)*+"?|<(?!/{tag}>))*+)(?:</{tag}>)?'
    )
    for tag in (CALL, RESULT)
}

_TURN_KEY = ["conv_id", "turn", "digest"]
_ITEM_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _TURN_KEY),
        ("rank", pa.int32()),
        ("type", pa.string()),
        ("call_id", pa.string()),
        ("uses", pa.list_(pa.string())),
        ("json", pa.string()),
        ("problems", pa.list_(pa.string())),
    ]
)
_ITEM_DDL = (
    "conv_id long, turn long, digest long, rank int, type string, call_id string, "
    "uses array<string>, json string, problems array<string>"
)


def format_conversations(
    turns: DataFrame,
    tool_schemas: Mapping[str, Schema],
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``{"conv_id": ..., "items": [...]}`` records.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. Returns ``conv_id``,
    ``part``, ``spill``, ``json``, ``n_calls``, ``n_results``, ``problems`` and ``valid``. Invalid
    calls, results and blocks are kept in their record and reported in ``problems``.

    - Each record covers ``turns_per_record`` turn numbers, so longer conversations span several
      ``part`` values. A result still follows its call, and long texts are never truncated.
    - Duplicate rows are removed. Distinct turns that share a turn number are ordered by hash. If
      they push a part over the limit, it is hash-partitioned into several ``spill`` buckets.
    - A row with a null ``conv_id`` or ``turn`` becomes a separate plain-text record and is
      reported as ``unplaced_turn``. Null roles and texts are preserved.
    - A call is linked to a result only if no other call or result in the conversation has that ID.
    - Only the four input columns are read, so extra columns cannot cause name collisions.
    """
    if turns_per_record < 1:
        raise ValueError("A record must hold at least one turn")
    for schema in tool_schemas.values():
        check_schema(schema)
    hashed_turns = project(
        turns,
        conv_id="bigint(conv_id)",
        turn="bigint(turn)",
        digest="xxhash64(role, isnull(role), text)",
        role="string(role)",
        text="string(text)",
    )
    has_blocks = "coalesce(contains(text, '<tool_'), false)"
    tool_items = materialize(
        _extract_items(hashed_turns.filter(has_blocks).distinct(), tool_schemas)
    )
    items = union_by_name(
        [
            _extract_items(hashed_turns.filter(f"NOT {has_blocks}"), tool_schemas),
            _link_results_to_calls(tool_items),
        ]
    )

    part_expr = f"floor(turn / {turns_per_record})"
    turns_with_part = with_columns(
        hashed_turns.dropna(subset=["conv_id", "turn"]), part=part_expr
    )
    bucket_count_expr = f"ceil(count(DISTINCT turn, digest) / {turns_per_record})"
    oversized_parts = materialize(
        aggregate_by(
            turns_with_part, ["conv_id", "part"], spills=bucket_count_expr
        ).filter("spills > 1")
    )
    bucketed_items = with_columns(
        skew_aware_join(
            with_columns(items, part=part_expr),
            oversized_parts,
            ["conv_id", "part"],
            "left",
        ),
        spill="""IF(conv_id IS NULL OR turn IS NULL, xxhash64(turn, digest),
            coalesce(pmod(xxhash64(turn, digest), spills), 0))""",
    )
    records = aggregate_by(
        bucketed_items,
        ["conv_id", "part", "spill"],
        items="sort_array(collect_set(struct(turn, digest, rank, type, json, problems)))",
    )
    return project(
        with_columns(records, problems="flatten(items.problems)"),
        "conv_id",
        "part",
        "spill",
        json="""concat('{"conv_id":', coalesce(string(conv_id), 'null'),
            ',"items":[', array_join(items.json, ','), ']}')""",
        n_calls=f"size(filter(items.type, type -> type = '{CALL}'))",
        n_results=f"size(filter(items.type, type -> type = '{RESULT}'))",
        problems="problems",
        valid="size(problems) = 0",
    )


def _link_results_to_calls(items: DataFrame) -> DataFrame:
    """Give each result its call's sort position, and flag mismatches and unresolved references.

    Both sides of the hash join have one row per join key, so a repeated ID cannot cause skew.
    """
    join_keys = ["conv_id", "call_id"]
    position_expr = "struct(turn, digest, rank)"
    call_counts = aggregate_by(
        items.filter(f"type = '{CALL}'"),
        join_keys,
        calls="count(*)",
        made=f"min({position_expr})",
    )
    result_counts = aggregate_by(
        items.filter(f"type = '{RESULT}'"), join_keys, results="count(*)"
    )
    call_stats = materialize(
        call_counts.join(result_counts.hint("shuffle_hash"), join_keys, "left")
    )

    references = items.selectExpr(*_TURN_KEY, "rank", "explode(uses) AS call_id")
    unresolved_references = aggregate_by(
        skew_aware_join(
            references, call_stats, join_keys, "left_anti", where="made.turn < turn"
        ),
        [*_TURN_KEY, "rank"],
        unresolved="sort_array(collect_list(concat('unresolved_reference:', call_id)))",
    )
    # Exclude items with a null call_id, which would all share one join key and skew the join.
    joined_items = skew_aware_join(
        items.filter("call_id IS NOT NULL"), call_stats, join_keys, "left"
    )
    validated_items = with_columns(
        joined_items.join(unresolved_references, [*_TURN_KEY, "rank"], "left"),
        fault=f"""CASE WHEN calls IS NULL THEN 'orphan_result'
            WHEN calls > 1 OR results > 1 THEN 'repeated_id'
            WHEN results IS NULL THEN 'missing_result'
            WHEN type = '{RESULT}' AND turn < made.turn THEN 'early_result' END""",
        place=f"IF(calls = 1 AND results = 1, made, {position_expr})",
    )
    linked_items = project(
        validated_items,
        "conv_id",
        "place.*",
        "type",
        "json",
        problems="""concat(problems, coalesce(unresolved, array()),
            array_compact(array(concat(fault, ':', call_id))))""",
    )
    return union_by_name([linked_items, items.filter("call_id IS NULL")])


def _extract_items(turns: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call or result, with its JSON and ``rank`` within the turn."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [
                row | item | {"rank": rank}
                for row in batch.to_pylist()
                for rank, item in enumerate(_parse_turn(row, tool_schemas))
            ]
            yield pa.RecordBatch.from_pylist(items, _ITEM_SCHEMA)

    return turns.mapInArrow(parse_batches, _ITEM_DDL)


def _build_item(value: dict[str, Any], *problems: str, **more: Any) -> dict[str, Any]:
    base_fields = {
        "type": value["type"],
        "call_id": value.get("id"),
        "json": to_canonical_json(value),
    }
    return base_fields | {"problems": problems} | more


def _parse_turn(
    row: dict[str, Any], tool_schemas: Mapping[str, Schema]
) -> Iterator[dict[str, Any]]:
    role, text = row["role"], row["text"]
    message = {"type": "message", "role": role, "content": text}
    tag = _TAG_BY_ROLE.get(role)
    if row["conv_id"] is None or row["turn"] is None:
        yield _build_item(message, "unplaced_turn")
        return
    if not (tag and text and f"<{tag}>" in text):
        yield _build_item(message)
        return

    segments = _BLOCK_PATTERNS[tag].split(text)
    if plain_text := "".join(segments[0::2]).strip():
        yield _build_item(message | {"content": plain_text})
    blocks = []
    for raw_block in segments[1::2]:
        try:
            blocks.append(_parse_block(tag, raw_block))
        except ValueError:
            yield _build_item(
                {"type": "malformed", "role": role, "content": raw_block},
                f"malformed:{tag}",
            )
    yield from (
        _validate_and_order_calls(blocks, tool_schemas)
        if tag == CALL
        else map(_build_item, blocks)
    )


def _parse_block(tag: str, raw_block: str) -> dict[str, Any]:
    match tag, parse(raw_block):
        case "tool_result", {"id": str()} as result:
            return {"content": None} | result | {"type": tag}
        case "tool_call", {"id": str(), "name": str()} as call:
            arguments = call.get("arguments", {})
            arguments = parse(arguments) if isinstance(arguments, str) else arguments
            return call | {"type": tag, "arguments": arguments}
    raise ValueError("The block lacks an id or a name")


def _validate_and_order_calls(
    calls: list[dict[str, Any]], tool_schemas: Mapping[str, Schema]
) -> Iterator[dict[str, Any]]:
    """Validate a turn's calls and yield them in dependency order, breaking ties by input order.

    Calls that are in a cycle or depend on one come last. ``uses`` lists references to other turns.
    """
    reference_ids = [find_reference_ids(call["arguments"]) for call in calls]
    index_by_id = {call["id"]: index for index, call in enumerate(calls)}
    order = _topological_order(
        [
            {index_by_id[ref_id] for ref_id in ids if ref_id in index_by_id}
            for ids in reference_ids
        ]
    )
    cyclic_indices = set(range(len(calls))).difference(order)
    for index in (*order, *sorted(cyclic_indices)):
        call, problems = calls[index], []
        if index in cyclic_indices:
            problems.append(f"cyclic_reference:{call['id']}")
        if call["name"] not in tool_schemas:
            problems.append(f"unknown_tool:{call['id']}")
        violations = find_violations(
            call["arguments"], tool_schemas.get(call["name"], True)
        )
        problems.extend(
            f"invalid_arguments:{call['id']}:{violation}" for violation in violations
        )
        yield _build_item(
            call,
            *problems,
            uses=[
                ref_id for ref_id in reference_ids[index] if ref_id not in index_by_id
            ],
        )


def _topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes topologically, level by level, omitting those blocked by a cycle."""
    sorter = TopologicalSorter(dict(enumerate(dependencies)))
    order = []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        order.extend(ready)
        sorter.done(*ready)
    return order
