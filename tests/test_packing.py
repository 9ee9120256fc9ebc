"""Tests that packing and unpacking rows is lossless for any value."""

from decimal import Decimal
from itertools import product

import pytest

from tests.helpers import assert_rows_equal, new_session_with_conf, write_tables
from tillmark.functions.packing import Word, pack_columns, unpack_columns
from tillmark.operators import purchases
from tillmark.schemas import COST_TOTAL
from tillmark.sources.tables import Tables


def test_packing_round_trips_with_and_without_overflow(spark):
    words = Word("ab", {"a": 4, "b": 60}, units={"a": 10}), Word("just_c", {"c": 1})
    values = [None, -(2**63), -11, -1, 0, 1, 159, 160, 2**60 - 1, 2**60, 2**63 - 1]
    rows = list(product(values, values, values, ["kept"]))
    packed_df = pack_columns(
        spark.createDataFrame(rows, "a long, b long, c long, other string"), *words
    )
    assert_rows_equal(
        unpack_columns(packed_df, *words).select("a", "b", "c", "other"), rows
    )
    in_range_df = (
        unpack_columns(packed_df.filter("ab_overflow IS NULL"), *words)
        .select("a", "b")
        .distinct()
    )
    assert_rows_equal(
        in_range_df, list(product([-1, 0, 1, 159], [0, 1, 159, 160, 2**60 - 1]))
    )


def test_word_rejects_more_than_64_bits():
    with pytest.raises(ValueError, match="64 bits"):
        Word("ab", {"a": 5, "b": 60})


def test_discounts_are_stored_only_when_not_derivable_from_amounts(spark):
    derivable = [
        (1000, 1000, None, None),
        (300, 200, 1 / 3, 666),
        (300, 400, -1 / 3, -667),
    ]
    derivable += [(None, 5, None, None), (0, 5, None, None), (5, None, None, None)]
    explicit = [(300, 200, None, None), (300, 200, 1 / 3, 667), (None, None, 0.1, 200)]
    explicit += [(1000, 1000, -0.5, -1000), (10**17, -(10**17), 0.25, 500)]
    rows = [(*row, Decimal("1.234")) for row in derivable + explicit]
    columns = (
        "list_cents long, paid_cents long, min_discount double, discount_steps long"
    )
    totals_df = spark.createDataFrame(rows, f"{columns}, group_cost {COST_TOTAL}")
    packed_df = purchases.pack_totals(totals_df)
    assert (
        packed_df.filter(
            "min_discount IS NOT NULL OR discount_steps IS NOT NULL"
        ).count()
        == 4
    )
    unpacked_df = purchases.unpack_totals(packed_df).select(*totals_df.columns)
    assert unpacked_df.dtypes == totals_df.dtypes
    assert_rows_equal(unpacked_df, rows, tolerance=0)


def test_pricing_by_store_matches_join_for_extreme_values(spark, tmp_path):
    quantities = [
        None,
        0,
        1,
        "0.654",
        "15.999",
        16,
        "-2.5",
        "1e-9",
        "-999999999.999999999",
    ]
    money_values = [None, 0, "-3.5", "10485.75", "10485.76", "9999999999.99"]
    lines = [
        (n, 1, *line)
        for n, line in enumerate(
            product(quantities, money_values, [None, 7], money_values)
        )
    ]
    data_dir = write_tables(
        tmp_path,
        cards=[(1, 1)],
        product_grid=[(1, None, 1)],
        store_prices=[(1, 1, "2.37", 5)],
        receipts=[(n, 1, 5, None, 1) for n in range(len(lines))],
        receipt_lines=lines,
    )
    by_store_df, by_join_df = (
        purchases.purchase_totals(
            Tables.from_folder(new_session_with_conf(spark, conf), data_dir)
        )
        for conf in ({purchases.BROADCAST_PRICES: "0"}, {})
    )
    assert by_store_df.dtypes == by_join_df.dtypes and by_store_df.count() == len(lines)
    assert_rows_equal(by_store_df, by_join_df, tolerance=0)
