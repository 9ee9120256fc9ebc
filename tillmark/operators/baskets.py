"""Market basket analysis: association rules for SKU pairs and frequent itemsets of groups."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import Number
from tillmark.operators.merges import assign_sequential_ids
from tillmark.operators.purchases import with_groups
from tillmark.plans.joins import skew_aware_join
from tillmark.session import shuffle_width, stage
from tillmark.sources.tables import Tables

# Number of co-occurrence matrix cells that one task holds in memory at a time (32 MB of counts).
MATRIX_CELLS = 2**22


def sku_pair_rules(
    lines: DataFrame,
    min_baskets: int,
    min_support: Number,
    matrix_cells: int = MATRIX_CELLS,
) -> DataFrame:
    """Compute confidence and lift, in both directions, for every frequent SKU pair.

    Counts are exact for baskets of any size, without exploding baskets into one row per pair. SKUs
    below the minimum support are pruned first. Tasks then accumulate baskets into a row band of the
    remaining SKUs' co-occurrence matrix, and only the non-zero cells of the bands are shuffled.
    """
    items = lines.filter("transaction_id IS NOT NULL AND sku_id IS NOT NULL")
    items = stage(items.select("transaction_id", "sku_id").distinct())
    num_baskets = items.select("transaction_id").distinct().count()
    min_count = _min_support_count(num_baskets, min_baskets, min_support)
    frequent = aggregate_by(items, ["sku_id"], holding="count(*)").filter(
        f"holding >= {min_count}"
    )
    frequent = stage(assign_sequential_ids(frequent, ["sku_id"], item=-1))
    baskets = aggregate_by(
        items.join(frequent, "sku_id"),
        ["transaction_id"],
        items="sort_array(collect_list(item))",
    )
    partial_counts = _count_co_occurrences(
        baskets.filter("size(items) > 1"), frequent.count(), matrix_cells
    )
    pairs = aggregate_by(
        partial_counts, ["low", "high"], baskets="sum(baskets)"
    ).filter(f"baskets >= {min_count}")
    rules = project(
        pairs, "baskets", "stack(2, low, high, high, low) AS (item, with_item)"
    )
    consequents = project(
        frequent, with_item="item", with_sku_id="sku_id", with_holding="holding"
    )
    return project(
        rules.join(frequent, "item").join(consequents, "with_item"),
        *("sku_id", "with_sku_id", "baskets"),
        confidence="baskets / holding",
        lift=f"{num_baskets}D * baskets / (double(holding) * with_holding)",
    )


def frequent_group_sets(
    tables: Tables, min_baskets: int, min_support: Number
) -> DataFrame:
    """Mine all frequent itemsets of product groups with a level-wise search.

    Identical baskets are deduplicated into one weighted row. At each level, a row holds a frequent
    itemset and a basket suffix (``rest``): the groups with higher IDs that can still extend it.
    Identical rows are merged again, and every count is a regular aggregation, which runs across
    all tasks and can spill to disk.
    """
    lines = with_groups(tables.receipt_lines, tables.product_grid)
    lines = lines.filter("transaction_id IS NOT NULL AND group_id IS NOT NULL")
    baskets = aggregate_by(
        lines, ["transaction_id"], rest="sort_array(collect_set(group_id))"
    )
    weighted = aggregate_by(baskets, ["rest"], weight="count(*)")
    frontier = stage(with_columns(weighted, chosen="CAST(array() AS array<bigint>)"))
    num_baskets = frontier.selectExpr("coalesce(sum(weight), 0)").first()[0]
    min_count = _min_support_count(num_baskets, min_baskets, min_support)
    levels = []
    while not levels or not frontier.isEmpty():
        candidates = project(frontier, "chosen", "weight", item="explode(rest)")
        support_counts = aggregate_by(
            candidates, ["chosen", "item"], baskets="sum(weight)"
        )
        levels.append(stage(support_counts.filter(f"baskets >= {min_count}")))
        frontier = stage(_extend_itemsets(frontier, levels[-1]))
    return project(
        union_by_name(levels),
        group_ids="array_join(array_append(chosen, item), ',')",
        set_size="size(chosen) + 1",
        baskets="baskets",
        support=f"baskets / {max(num_baskets, 1)}",
    )


def _extend_itemsets(frontier: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend each itemset by each group in ``rest`` that keeps it frequent, one row per group."""
    extensions = aggregate_by(frequent, ["chosen"], useful="collect_list(item)")
    pruned = with_columns(
        skew_aware_join(frontier, extensions, ["chosen"]),
        rest="array_intersect(rest, useful)",
    )
    extended = project(
        pruned.selectExpr(
            "chosen", "rest", "weight", "posexplode(rest) AS (place, item)"
        ),
        "weight",
        chosen="array_append(chosen, item)",
        rest="slice(rest, place + 2, size(rest))",
    )
    return aggregate_by(
        extended.filter("size(rest) > 0"), ["chosen", "rest"], weight="sum(weight)"
    )


def _min_support_count(num_baskets: int, min_baskets: int, min_support: Number) -> int:
    return max(1, min_baskets, math.ceil(num_baskets * Fraction(str(min_support))))


def _count_co_occurrences(
    baskets: DataFrame, item_count: int, matrix_cells: int
) -> DataFrame:
    """Return partial counts ``(low, high, baskets)`` for baskets of sorted, 0-based item IDs."""
    band_rows = max(1, min(item_count, matrix_cells // max(item_count, 1)))
    bands = f"array_distinct(transform(items, item -> item DIV {band_rows}))"
    banded = project(baskets, "transaction_id", "items", band=f"explode({bands})")
    if item_count > band_rows:
        num_partitions = shuffle_width(baskets.sparkSession)
        salted = with_columns(
            banded, salt=f"pmod(xxhash64(transaction_id), {num_partitions})"
        )
        banded = salted.repartition(
            num_partitions, "band", "salt"
        ).sortWithinPartitions("band")
    return banded.select("band", "items").mapInArrow(
        _make_band_counter(item_count, band_rows, matrix_cells),
        "low long, high long, baskets long",
    )


def _make_band_counter(item_count: int, band_rows: int, chunk_size: int) -> Callable:
    """Build a ``mapInArrow`` function that counts pairs per band. Input must be sorted by band."""

    def accumulate(counts: np.ndarray, band: int, baskets: pa.ListArray) -> None:
        items = baskets.flatten().to_numpy()
        sizes = baskets.value_lengths().to_numpy()
        suffix_lengths = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1
        low_indices = np.flatnonzero(
            (items // band_rows == band) & (suffix_lengths > 0)
        )
        # Generate pairs in chunks to bound memory use regardless of basket size.
        chunk_ids = np.cumsum(suffix_lengths[low_indices]) // chunk_size
        for chunk in np.split(low_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
            repeats = suffix_lengths[chunk]
            high_indices = np.repeat(
                chunk + 1 - np.cumsum(repeats) + repeats, repeats
            ) + np.arange(repeats.sum())
            row_indices = np.repeat(items[chunk] % band_rows, repeats)
            np.add.at(counts, row_indices * item_count + items[high_indices], 1)

    def flush(counts: np.ndarray, band: int) -> pa.RecordBatch:
        nonzero_cells = np.flatnonzero(counts)
        low, high = np.divmod(nonzero_cells, max(item_count, 1))
        columns = {
            "low": low + band * band_rows,
            "high": high,
            "baskets": counts[nonzero_cells],
        }
        counts[nonzero_cells] = 0
        return pa.record_batch(columns)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(band_rows * item_count, np.int64)
        current_band = 0
        for batch in batches:
            runs = np.unique(
                batch["band"].to_numpy(), return_index=True, return_counts=True
            )
            for band, start, length in zip(*runs):
                if band != current_band:
                    yield flush(counts, current_band)
                    current_band = band
                accumulate(counts, band, batch["items"].slice(start, length))
        yield flush(counts, current_band)

    return count_pairs
