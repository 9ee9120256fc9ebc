"""Document quality scoring by ordinal regression (McCullagh's cumulative-link model, 1980).

All grades share one weight vector. A document's score is the weighted sum of its hashed features,
and P(grade >= g) is the sigmoid of the score minus the threshold for g. The thresholds are ordered,
so these tail probabilities decrease as the grade increases; together they determine the expected
grade.

The features are term frequencies of words and word stems, plus binned low-quality signals: the
ratios of symbols, uppercase letters, digits and repetition. L1 regularisation keeps the weights
sparse, so a few informative words can drive the prediction even with little labelled data.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillmark.functions.columns import aggregate_by
from tillmark.llm.runtime import (
    flatten_lists,
    to_list_array,
    materialize,
    to_utf8_bytes,
)
from tillmark.llm.shingles import (
    ODD_MULTIPLIER,
    distinct,
    split_words,
    run_start_mask,
    hash_words,
)

MAX_RATED_ROWS = 10_000
TERM_BITS = 22

# Prefix lengths, in bytes, used as stems of longer words.
_STEM_BYTES = (4, 6)
# Term frequency at which a feature equals 0.5. Values saturate so common words do not dominate.
_HALF_RATE = 0.02

# Each text statistic is a ratio in [0, 1], with one binary feature per bin edge that it exceeds.
_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7])
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            set(string.punctuation) - set(".,"),
            string.ascii_uppercase,
            string.digits,
        )
    ],
    float,
)
_NUM_FEATURES = (1 << TERM_BITS) + (len(_BYTE_CLASSES) + 2) * len(_BIN_EDGES)

# L1 regularisation strength: the log-likelihood gain required per unit of weight.
_L1_PENALTY = 0.1
_ITERATIONS = 100
_LEARNING_RATE = 1.0
_MOMENTUM = 0.8
# Training processes this many rows at a time to keep temporary arrays small.
_BLOCK_ROWS = 1000


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending grades, thresholds for all but the lowest, and non-zero weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[int, float]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each score and each grade g."""
        return _sigmoid(scores[:, None] - np.array([-np.inf, *self.thresholds]))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rated_rows: int = MAX_RATED_ROWS
) -> OrdinalModel:
    """Fit a model on ``(doc_id, grade)`` ratings, where grades are integers and higher is better.

    At most ``max_rated_rows`` rated documents are sampled by a hash of their id. Features are
    extracted on the executors and the model is fitted on the driver.

    Ratings with a null id or grade, or without a text, are ignored. A document with multiple
    ratings takes its lowest grade, and documents are deduplicated by id.
    """
    texts = docs.filter("text IS NOT NULL").select("doc_id", col("text").cast("string"))
    grades = aggregate_by(
        ratings.filter("grade IS NOT NULL"), ["doc_id"], grade="int(min(grade))"
    )
    matched_grades = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(
        matched_grades.orderBy(xxhash64("doc_id")).limit(max_rated_rows)
    )
    features_udf = arrow_udf(
        _sparse_vectors, "features array<int>, values array<float>"
    )
    examples = texts.join(broadcast(sample), "doc_id").withColumn(
        "vector", features_udf("text")
    )
    deduplicated = aggregate_by(examples, ["doc_id", "grade"], vector="min(vector)")
    table = (
        deduplicated.select("doc_id", "grade", "vector.*").toArrow().sort_by("doc_id")
    )
    return _fit_ordinal_model(table)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``kept``.

    ``kept`` is true when the tail probability is greater than or equal to ``min_probability``.

    - Null, empty and blank texts get a null grade and are not kept. Long texts are not truncated.
    - A model fitted on no ratings returns null grades and keeps every non-blank text.
    - Rows are scored independently, including duplicates and null ids, with no shuffle.
    - Other columns pass through; existing columns with the three output names are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = OrdinalModel(**model_broadcast.value)
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[list(local_model.weights)] = list(local_model.weights.values())
        for texts in batches:
            vectors = list(_extract_features(texts))
            tail_probs = local_model.tails(
                np.array([weights[indices] @ values for indices, values in vectors])
            )
            grade_increments = np.diff(local_model.grades or (0,), prepend=0)
            min_grade_prob = np.pad(tail_probs, ((0, 0), (0, 1)))[
                :, np.searchsorted(local_model.grades, min_grade)
            ]
            is_blank = np.array([not len(indices) for indices, _ in vectors], bool)
            null_mask = is_blank | (not local_model.grades)
            columns = {
                "expected_grade": pa.array(
                    tail_probs @ grade_increments, mask=null_mask
                ),
                "tail_probability": pa.array(min_grade_prob, mask=null_mask),
                "kept": pa.array((min_grade_prob >= min_probability) & ~is_blank),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    prediction = predict(col("text").cast("string"))
    return docs.withColumns(
        {
            name: prediction[name]
            for name in ("expected_grade", "tail_probability", "kept")
        }
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse ``(indices, values)`` feature vector for each text."""
    for text, lowercased in zip(
        to_utf8_bytes(texts), to_utf8_bytes(pc.utf8_lower(texts))
    ):
        words = split_words(lowercased)
        hashes, prefixes = hash_words(words), np.array(words, "S8").view("<u8")
        stems = (
            prefixes[prefixes >> 8 * size > 0] & (1 << 8 * size) - 1
            for size in _STEM_BYTES
        )
        terms = np.concatenate([hashes, *stems]) * ODD_MULTIPLIER >> 64 - TERM_BITS
        terms = np.sort(terms.astype(np.int32))
        run_starts = np.flatnonzero(run_start_mask(terms))
        counts = np.append(run_starts[1:], len(terms))[: len(run_starts)] - run_starts
        bin_features = np.flatnonzero(
            _text_statistics(text, hashes)[:, None] > _BIN_EDGES
        ) + (1 << TERM_BITS)
        yield (
            np.concatenate([terms[run_starts], bin_features], dtype=np.int32),
            np.concatenate(
                [
                    counts / (counts + _HALF_RATE * len(words)),
                    np.ones(len(bin_features)),
                ]
            ),
        )


def _text_statistics(text: bytes, word_hashes: np.ndarray) -> np.ndarray:
    """Return the ratios of each byte class, consecutive duplicate words and duplicate trigrams."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    trigrams = word_hashes[:-2] * 9 + word_hashes[1:-1] * 3 + word_hashes[2:]
    dup_word_ratio = np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / max(
        len(word_hashes), 1
    )
    dup_trigram_ratio = (len(trigrams) - len(distinct(trigrams))) / max(
        len(trigrams), 1
    )
    return np.append(
        _BYTE_CLASSES @ byte_counts / max(len(text), 1),
        (dup_word_ratio, dup_trigram_ratio),
    )


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    indices, values = zip(*_extract_features(texts))
    arrays = to_list_array(indices, np.int32), to_list_array(values, float).cast(
        pa.list_(pa.float32())
    )
    return pa.StructArray.from_arrays(arrays, ["features", "values"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class _Block:
    """A batch of training examples as a sparse COO matrix, with each row's grade index."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, feature_to_column: np.ndarray, grades: np.ndarray
    ) -> "_Block":
        (features, rows), (values, _) = flatten_lists(batch["features"]), flatten_lists(
            batch["values"]
        )
        columns = feature_to_column[features]
        levels = np.searchsorted(grades, batch["grade"].to_numpy())
        is_active = columns >= 0
        return cls(
            rows[is_active].astype(np.int16),
            columns[is_active],
            values[is_active],
            levels,
        )

    def gradient(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient with respect to weights, then thresholds."""
        bounds = np.array([-np.inf, *thresholds, np.inf])
        levels = self.levels
        scores = np.bincount(
            self.rows, weights.take(self.columns) * self.values, len(levels)
        )
        p_at_least = _sigmoid(scores - bounds[levels])
        p_above = _sigmoid(scores - bounds[levels + 1])
        score_grad = (p_at_least + p_above - 1).take(self.rows)
        weight_grad = np.bincount(self.columns, score_grad * self.values, len(weights))
        # This term diverges as adjacent thresholds approach each other, which keeps them ordered.
        barrier = 1 / np.expm1(np.maximum(np.diff(bounds), 1e-3))[levels]
        bound_grad = np.bincount(levels, 1 - p_at_least + barrier, len(bounds))
        bound_grad -= np.bincount(levels + 1, p_above + barrier, len(bounds))
        return np.concatenate([weight_grad, bound_grad[1:-1]])


def _fit_ordinal_model(examples: pa.Table) -> OrdinalModel:
    """Maximise the likelihood of the grades under an L1 penalty on the weights."""
    grades, counts = np.unique(examples["grade"].to_numpy(), return_counts=True)
    if len(grades) < 2:
        return OrdinalModel(tuple(grades.tolist()), (), {})
    batches = examples.to_batches(_BLOCK_ROWS)
    feature_sums = np.zeros(_NUM_FEATURES, np.float32)
    for batch in batches:
        np.add.at(
            feature_sums,
            flatten_lists(batch["features"])[0],
            flatten_lists(batch["values"])[0],
        )
    # Drop features whose values sum to at most the L1 penalty, as their weights would stay zero.
    active_features = np.flatnonzero(feature_sums > _L1_PENALTY)
    feature_to_column = np.full(_NUM_FEATURES, -1, np.int32)
    feature_to_column[active_features] = np.arange(len(active_features))
    blocks = [_Block.of(batch, feature_to_column, grades) for batch in batches]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        return sum(
            block.gradient(*np.split(params, [len(active_features)]))
            for block in blocks
        )

    grade_cdf = np.cumsum(counts)[:-1] / len(examples)
    initial_params = np.concatenate(
        [np.zeros(len(active_features)), np.log(grade_cdf / (1 - grade_cdf))]
    )
    penalty = np.where(
        np.arange(len(initial_params)) < len(active_features), _L1_PENALTY, 0
    )
    weights, thresholds = np.split(
        _proximal_adam(compute_gradient, initial_params, penalty),
        [len(active_features)],
    )
    sparse_weights = dict(
        zip(active_features[weights != 0].tolist(), weights[weights != 0].tolist())
    )
    return OrdinalModel(
        tuple(grades.tolist()), tuple(sorted(thresholds.tolist())), sparse_weights
    )


def _proximal_adam(
    gradient_fn: Callable, params: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Run proximal Adam with a learning rate that decays linearly towards zero."""
    first_moment = second_moment = 0.0
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _ITERATIONS, endpoint=False):
        grad = gradient_fn(params)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
        second_moment = _MOMENTUM * second_moment + (1 - _MOMENTUM) * grad**2
        step_size = learning_rate / (np.sqrt(second_moment) + _L1_PENALTY)
        updated = params - step_size * first_moment
        params = np.sign(updated) * np.maximum(np.abs(updated) - step_size * penalty, 0)
    return params
