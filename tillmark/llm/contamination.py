"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document
contains the whole item, so only the items are sketched. Each of an item's lowest shingle hashes
appears in a document with a probability equal to the item's containment, regardless of document
length (Koslicki and Zabeti, "Improving MinHash via the Containment Index", 2019). Items are
partitioned by size, and each partition gets its own sketch length and number of required hits
(following Zhu et al., "LSH Ensemble", VLDB 2016). Every candidate pair is verified against its full
shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.llm.runtime import (
    to_list_array,
    stage_with_row_ids,
    materialize,
    to_utf8_bytes,
)
from tillmark.llm.shingles import SHINGLE_WIDTH, split_words, shingle_set
from tillmark.plans.joins import skew_aware_join

THRESHOLD = 0.75
MISS_RATE = 1e-9

# The Bloom filter of sketch hashes is capped at 32 MB. Beyond four million hashes, more false
# positives reach the join, but there are still no false negatives.
_FILTER_BITS_PER_HASH = 64
_MOST_FILTER_BITS = 1 << 28
_FILTER_PROBES = 4

_DOCUMENT_KEY = ["doc_id", "digest"]


@dataclass(frozen=True)
class SizePartition:
    """Sketch parameters for items with up to ``largest`` shingles.

    A candidate document must contain at least ``hits`` of the sketch's ``length`` hashes.
    """

    largest: int
    length: int
    hits: int


def build_size_partitions(threshold: float, miss_rate: float) -> list[SizePartition]:
    """Build power-of-two size partitions, each with the shortest sketch that meets the miss rate.

    The threshold limits how many of an item's shingles a matching document can lack. Small items
    get a sketch longer than that limit and are never missed; for large items, the binomial tail
    bounds the false negative probability.
    """
    min_containment = _to_fraction(threshold)

    def miss_probability(length: int, min_hits: int) -> float:
        return sum(
            comb(length, n) * min_containment**n * (1 - min_containment) ** (length - n)
            for n in range(min_hits)
        )

    partitions = []
    for max_size in (1 << power for power in range(32)):
        length = min_hits = min(2, ceil(min_containment * (max_size // 2 + 1)))
        full_recall_length = min(
            max_size - ceil(min_containment * max_size) + min_hits, max_size
        )
        while (
            length < full_recall_length
            and miss_probability(length, min_hits) > miss_rate
        ):
            length += 1
        partitions.append(SizePartition(max_size, length, min_hits))
    return partitions


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find documents that contain at least ``threshold`` of a benchmark item's word shingles.

    Case and punctuation are ignored, and each Chinese or Japanese character is a word. Returns
    ``(doc_id, digest, item_id, containment)``, where ``digest`` is ``xxhash64(text)``. There are no
    false positives, and the false negative probability is below ``miss_rate``.

    - Null, empty and wordless texts match nothing. An item shorter than ``width`` words matches
      only a document consisting of exactly those words. Long texts are not truncated.
    - The threshold is inclusive.
    - Null ids are treated like any other id. Duplicate rows produce one match, and items that
      share an id report their highest containment.
    - Only the id and ``text`` of each table are read, so other column names cannot conflict.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width > 0):
        raise ValueError(
            "Threshold and miss rate must lie in (0, 1], and the width be positive"
        )
    min_containment = _to_fraction(threshold)
    sketches = stage_with_row_ids(
        _build_sketches(items, width, build_size_partitions(threshold, miss_rate))
    )
    sketches = sketches.withColumnsRenamed({"row": "item", "shingles": "wanted"})
    index = sketches.selectExpr("item", "hits", "explode(sketch) AS shingle")
    candidate_docs = stage_with_row_ids(
        _find_candidate_docs(docs, _build_bloom_filter(index), width)
    )

    probes = candidate_docs.selectExpr("row", "explode(probes) AS shingle")
    hit_counts = aggregate_by(
        skew_aware_join(probes, index, ["shingle"]),
        ["row", "item", "hits"],
        found="count(*)",
    )
    candidate_pairs = skew_aware_join(
        hit_counts.filter("found >= hits"), sketches.drop("hits"), ["item"]
    )
    verified_pairs = project(
        candidate_pairs.join(candidate_docs.hint("merge"), "row"),
        *_DOCUMENT_KEY,
        "item_id",
        size="bigint(size(wanted))",
        held="bigint(size(array_intersect(shingles, wanted)))",
    ).filter(
        f"held * {min_containment.denominator} >= size * {min_containment.numerator}"
    )
    return materialize(
        aggregate_by(
            verified_pairs, [*_DOCUMENT_KEY, "item_id"], containment="max(held / size)"
        )
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **match_options
) -> DataFrame:
    """Return the contamination flag, matched item ids and max containment per row of ``docs``."""
    matches_per_doc = aggregate_by(
        find_benchmark_matches(docs, items, **match_options),
        _DOCUMENT_KEY,
        item_ids="sort_array(collect_list(item_id))",
        containment="max(containment)",
    )
    doc_keys = _select_with_digest(docs).drop("text")
    return project(
        skew_aware_join(
            doc_keys, matches_per_doc, _DOCUMENT_KEY, "left", match_nulls=True
        ),
        "doc_id",
        contaminated="containment IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        containment="coalesce(containment, 0)",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **match_options) -> DataFrame:
    """Drop rows whose text matches a benchmark item, preserving all columns."""
    matches = find_benchmark_matches(docs, items, **match_options).select(
        *_DOCUMENT_KEY
    )
    keyed_docs = _select_with_digest(docs, row="struct(*)").drop("text")
    return skew_aware_join(
        keyed_docs, matches, _DOCUMENT_KEY, "left_anti", match_nulls=True
    ).select("row.*")


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _select_with_digest(docs: DataFrame, **extra_columns: str) -> DataFrame:
    return project(
        docs,
        doc_id="bigint(doc_id)",
        digest="xxhash64(text)",
        text="string(text)",
        **extra_columns,
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    return [shingle_set(split_words(text), width) for text in to_utf8_bytes(texts)]


def _build_sketches(
    items: DataFrame, width: int, partitions: list[SizePartition]
) -> DataFrame:
    """Build each item's shingle set and bottom-k sketch, with k set by its size partition."""
    shingles_udf = arrow_udf(
        lambda texts: to_list_array(_build_shingle_sets(texts, width)), "array<long>"
    )
    shingle_sets = items.select(
        "item_id", shingles_udf(col("text").cast("string")).alias("shingles")
    )
    when_clauses = " ".join(
        f"WHEN size(shingles) <= {p.largest} THEN struct({p.length} AS length, {p.hits} AS hits)"
        for p in partitions
    )
    return project(
        with_columns(shingle_sets, terms=f"CASE {when_clauses} END"),
        "item_id",
        "shingles",
        sketch="slice(shingles, 1, terms.length)",
        hits="terms.hits",
    )


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the sketch hashes, aggregated in Spark as 64-bit words."""
    target_bits = max(index.count(), 1) * _FILTER_BITS_PER_HASH
    num_bits = min(1 << (target_bits - 1).bit_length(), _MOST_FILTER_BITS)
    start = f"(shingle & {num_bits - 1})"
    step = f"(shiftright(shingle, 28) & {num_bits - 1})"
    positions = ", ".join(
        f"({start} + {n} * {step}) & {num_bits - 1}" for n in range(_FILTER_PROBES)
    )
    set_bits = project(
        index.selectExpr(f"explode(array({positions})) AS place"),
        word="place div 64",
        bit="shiftleft(1L, int(place % 64))",
    )
    nonzero_words = aggregate_by(set_bits, ["word"], bits="bit_or(bit)").toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _apply_bloom_filter(shingles: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    mask = len(bloom_filter) * 64 - 1
    for n in range(_FILTER_PROBES):
        positions = (shingles + n * (shingles >> 28)) & mask
        shingles = shingles[(bloom_filter[positions >> 6] >> (positions & 63)) & 1 == 1]
        if not len(shingles):
            break
    return shingles


def _find_candidate_docs(
    docs: DataFrame, bloom_filter: np.ndarray, width: int
) -> DataFrame:
    """Return documents that pass the Bloom filter, with the passing hashes and all shingles."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _build_shingle_sets(batch["text"], width)
            probes = [
                _apply_bloom_filter(shingles, broadcast_filter.value)
                for shingles in shingle_sets
            ]
            candidate_indices = np.flatnonzero([len(hashes) for hashes in probes])
            yield (
                batch.select(_DOCUMENT_KEY)
                .take(candidate_indices)
                .append_column(
                    "probes", to_list_array([probes[i] for i in candidate_indices])
                )
                .append_column(
                    "shingles",
                    to_list_array([shingle_sets[i] for i in candidate_indices]),
                )
            )

    return _select_with_digest(docs).mapInArrow(
        filter_batches,
        "doc_id long, digest long, probes array<long>, shingles array<long>",
    )
