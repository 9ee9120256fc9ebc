"""Test benchmark contamination detection against brute force on documents of varying length."""

import math
import random

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.helpers import (
    assert_equals_sql,
    frame,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tillmark.llm import definitions, queries
from tillmark.llm.contamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
    build_size_partitions,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


@pytest.mark.parametrize("threshold", [0.75, 0.3])
def test_full_and_partial_overlaps_match_brute_force_across_item_sizes(
    spark, threshold
):
    rng = random.Random(1)
    items = [
        random_words(rng, size) for size in (5, 6, 7, 9, 12, 13, 20, 37, 70, 300, 2000)
    ]
    docs = [random_text(rng, 200) for _ in range(20)]
    for item in items * 12:
        prefix = item[: round(len(item) * rng.uniform(0.3, 1.1))]
        docs.append(
            " ".join(
                [
                    *random_words(rng, rng.choice([0, 30, 5000])),
                    *prefix,
                    *random_words(rng, 10),
                ]
            )
        )
    item_shingle_sets = [shingles(" ".join(item)) for item in items]
    containment_scores = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(item_shingle_sets)
    ]
    input_dfs = frame(spark, enumerate(docs)), frame(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    result_df = find_benchmark_matches(*input_dfs, threshold).drop("digest")
    assert_rows_equal(
        result_df, [row for row in containment_scores if row[2] >= threshold]
    )


@pytest.mark.parametrize("threshold", [0.25, 0.75, 1.0])
def test_miss_rate_is_bounded_for_every_item_size(threshold):
    partitions = build_size_partitions(threshold, 1e-9)
    for size in range(1, 600):
        partition = next(p for p in partitions if size <= p.largest)
        overlap, sample_size = math.ceil(threshold * size), min(partition.length, size)
        insufficient_hits = range(partition.hits)
        miss_counts = (
            math.comb(overlap, n) * math.comb(size - overlap, sample_size - n)
            for n in insufficient_hits
        )
        assert sum(miss_counts) / math.comb(size, sample_size) <= 1e-9
    assert partitions[-1].length < 100


def test_handles_edge_case_rows(spark):
    # The benchmark items are synthetic.
    question = "Which élan vital moves the seven green rivers?"
    items = [
        (1, question),
        (1, question),
        (2, "yes"),
        (3, None),
        (4, "?!"),
        (5, "七条绿色的河流在哪里"),
    ]
    rows = [
        *[(1, None), (2, ""), (3, "?!"), (4, "yes or no"), (5, "Yes.")],
        *[(6, "Q:“WHICH ÉLAN-VITAL moves\nthe seven, green rivers”")] * 2,
        *[(None, question), (None, "clean"), (7, "请问七条绿色的河流在哪里呢")],
    ]
    docs = add_conflicting_columns(frame(spark, rows), "digest", "row", "item_id")
    items = add_conflicting_columns(
        frame(spark, items, ITEMS_SCHEMA), "doc_id", "shingles"
    )
    assert_rows_equal(
        build_contamination_report(docs, items).selectExpr(
            "doc_id", "string(item_ids)", "contaminated"
        ),
        [
            *((n, "[]", False) for n in (1, 2, 3, 4, None)),
            *((n, "[1]", True) for n in (6, 6, None)),
            *[(5, "[2]", True), (7, "[5]", True)],
        ],
    )
    clean_rows = [*rows[:4], (None, "clean")]
    assert_rows_equal(
        drop_contaminated(docs, items), [(*row, *["clash"] * 3) for row in clean_rows]
    )


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert_rows_equal(
        drop_contaminated(frame(spark, rows), frame(spark, [], ITEMS_SCHEMA)), rows
    )
    assert (
        build_contamination_report(
            frame(spark, []), frame(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_sample_matches_reference_sql(spark, sample):
    result_df = queries.benchmark_decontamination(spark, sample)
    assert_equals_sql(result_df, definitions.CONTAINED_ITEMS_SQL, sample)
