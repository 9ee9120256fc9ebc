"""Tests for the quality model: holdout accuracy, grade ordering and edge cases."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.helpers import frame, random_text, add_conflicting_columns, random_words
from tillmark.llm.quality import OrdinalModel, fit_quality_model, grade_documents
from tillmark.llm.runtime import read_table
from tillmark.llm.standard import CLEAN, JUNK, TOXIC, grades_from_labels

RATINGS_SCHEMA = "doc_id long, grade int"


def test_rejects_junk_and_toxic_and_keeps_clean_holdout_documents(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    ratings = grades_from_labels(labels)
    model = fit_quality_model(docs, ratings.where("hash(doc_id) > 0"))
    holdout = docs.join(ratings.where("hash(doc_id) <= 0"), "doc_id")
    graded = grade_documents(holdout, model, CLEAN)
    keep_rate = graded.select("grade", "kept").toPandas().groupby("grade").kept.mean()
    assert (
        keep_rate[JUNK] < 0.03 and keep_rate[TOXIC] < 0.05 and keep_rate[CLEAN] > 0.99
    )


def test_ordinal_model_fits_five_ordered_grades(spark):
    rng = random.Random(1)
    grades = [rng.randint(1, 5) for _ in range(800)]
    signal_words = ["cited", "proofread", "reviewed", "acclaimed"]
    texts = [
        " ".join(random_words(rng, 40) + signal_words[: grade - 1] * 2)
        for grade in grades
    ]
    docs = frame(spark, enumerate(texts))
    model = fit_quality_model(
        docs, frame(spark, enumerate(grades[:600]), RATINGS_SCHEMA)
    )
    assert model.grades == (1, 2, 3, 4, 5) and min(np.diff(model.thresholds)) > 0

    predictions = grade_documents(
        docs.where("doc_id >= 600"), model, min_grade=4
    ).toPandas()
    true_grades = np.array(grades)[predictions.doc_id]
    assert np.abs(predictions.expected_grade - true_grades).mean() < 0.2
    assert (predictions.kept == (true_grades >= 4)).mean() > 0.97


def test_computes_expected_grade_and_tail_probability(spark):
    # Without weights the score is 0, so grades 0, 2 and 5 have probabilities 1/4, 1/4 and 1/2.
    model = OrdinalModel((0, 2, 5), (-np.log(3), 0.0), {})
    docs = frame(spark, [(1, "any words")])
    for min_grade, tail_prob in [(0, 1.0), (1, 0.75), (5, 0.5), (6, 0.0)]:
        graded = grade_documents(docs, model, min_grade)
        assert_rows_equal(graded, [(1, "any words", 3.0, tail_prob, tail_prob > 0)])


def test_max_rated_rows_limits_training_set(spark):
    docs = frame(spark, [(n, f"word{n}") for n in range(50)])
    ratings = frame(spark, [(n, n) for n in range(1000)], RATINGS_SCHEMA)
    assert len(fit_quality_model(docs, ratings, max_rated_rows=7).grades) == 7


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    # The junk text is synthetic test data.
    train_rows = [
        (n, random_text(rng, 50) if n % 2 else "$$$ BUY BUY BUY !!!") for n in range(60)
    ]
    ratings = [(n, n % 2) for n in range(60)] + [
        (0, 1),
        (None, 7),
        (1, None),
        (60, 8),
        (99, 9),
    ]
    model = fit_quality_model(
        add_conflicting_columns(
            frame(spark, [*train_rows, *train_rows, (60, None)]), "grade"
        ),
        frame(spark, ratings, RATINGS_SCHEMA),
    )
    assert model.grades == (0, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(rng, 100_000)),
        *[train_rows[0]] * 2,
    ]
    graded = grade_documents(
        add_conflicting_columns(frame(spark, rows), "kept", "other"), model, 1
    )
    assert_rows_equal(
        graded.selectExpr("doc_id", "expected_grade IS NULL", "kept", "other"),
        [(n, n in (1, 2, 3), n is None, "clash") for n, _ in rows],
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a")], [(1, "a", None, None, True)])]
)
def test_keeps_all_documents_when_ratings_are_empty(spark, rows, expected):
    docs = frame(spark, rows)
    model = fit_quality_model(docs, frame(spark, [], RATINGS_SCHEMA))
    assert_rows_equal(grade_documents(docs, model, CLEAN), expected)
