"""Test that the Jaccard similarity join matches brute force regardless of document grouping."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal, new_session_with_conf
from tests.llm.helpers import (
    assert_equals_sql,
    find_reference_components,
    frame,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tillmark.llm import definitions, jaccard, queries
from tillmark.llm.jaccard import drop_near_duplicates, find_jaccard_components


def brute_force_components(
    docs: dict[int, str], threshold_pct: int, ngram_size: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in docs.items():
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[n : n + ngram_size])
            for n in range(max(len(words) - ngram_size + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_reference_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n, degrees[n])
        for n in shingle_sets
    ]


def make_edge_case_corpus() -> dict[int, str]:
    """Generate a near-threshold cluster, a similarity chain, prefixes, boilerplate and duplicates."""
    rng = random.Random(1)

    def mutate_words(original: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), num_edits)
        return [
            rng.choice("xyz") if n in positions else word
            for n, word in enumerate(original)
        ]

    base_words = random_words(rng, 120)
    chain_words = random_words(rng, 400)
    boilerplate = random_words(rng, 60)
    texts = [mutate_words(base_words, rng.randint(1, 5)) for _ in range(150)]
    texts += [chain_words[start : start + 60] for start in range(0, 340, 7)]
    texts += [base_words[:length] for length in range(20, 120, 9)]
    texts += [boilerplate + random_words(rng, rng.randint(1, 40)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(80)]
    texts += [texts[0]] * 30 + rng.sample(texts, 20)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "percent, width, group_size, count_links",
    [(75, 5, 512, False), (75, 5, 7, False), (75, 5, 7, True), (55, 2, 20, True)],
)
def test_components_and_link_counts_match_brute_force(
    spark, percent, width, group_size, count_links
):
    docs = make_edge_case_corpus()
    session = new_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = frame(session, docs.items())
    result_df = find_jaccard_components(
        df, percent / 100, width, group_size, count_links
    )
    assert_rows_equal(
        result_df,
        [
            row[: 4 + count_links]
            for row in brute_force_components(docs, percent, width)
        ],
    )


def test_finds_all_links_with_hash_collisions_and_more_buckets_than_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BUCKET", 500)
    monkeypatch.setattr(
        jaccard, "_marks", lambda shingles: (shingles >> 58).astype("int32")
    )
    docs = make_edge_case_corpus()
    df = frame(spark, [*docs.items(), *list(docs.items())[::3]])
    assert_rows_equal(
        find_jaccard_components(df, count_links=True),
        brute_force_components(docs, 75, 5),
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 60_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "")],
        *[
            (5, "Two WORDS"),
            (6, "two\x0bwords "),
            (7, "two\xa0words"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, "a b c d e f g h"), (11, "a b c d e f g"), (11, "a b c d e f g")],
        *[(12, "k l m n o p q r"), (13, "k l m n o p")],
        *[
            (14, "two words"),
            (14, "one id with two different texts"),
            (None, "two words"),
        ],
        *[(15, long_text), (16, long_text + " more")],
    ]
    docs = add_conflicting_columns(
        frame(spark, rows), "size", "node", "component_id", "row", "place"
    )
    assert_rows_equal(
        find_jaccard_components(docs).drop("kept"),
        [
            *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4)],
            *[(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)],
            *[(10, 4, 10), (11, 3, 10), (12, 4, 12), (13, 2, 13), (14, 2, 14)],
            *[(15, 59_996, 15), (16, 59_997, 15)],
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 14, 15, None]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "place"), [(n, "clash") for n in expected_ids]
    )


def test_breaks_id_and_text_ties_using_other_columns(spark):
    rows = [(n, f"text {n}", source) for n in range(12) for source in "cab"]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    assert_rows_equal(
        drop_near_duplicates(docs), [row for row in rows if row[2] == "a"]
    )


def test_empty_input_has_no_components(spark):
    assert find_jaccard_components(frame(spark, [])).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    result_df = queries.ngram_jaccard_join(spark, sample)
    assert_equals_sql(result_df, definitions.JACCARD_COMPONENTS_SQL, sample)
