"""Tests that compare sketch-based estimates with exact results."""

import pytest

from tests.helpers import assert_rows_equal, get_reference_rows, get_reference_tuples
from tillmark.operators import sketches
from tillmark.operators.segments import SEGMENT_DIMENSIONS
from tillmark.queries import customers, reports
from tillmark.sources.tables import Tables


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def test_approx_segments_differ_from_exact_only_near_boundaries(spark, data_dir):
    estimates = customers.approx_customer_segments(spark, data_dir).collect()
    estimates_by_customer = {row.customer_id: row for row in estimates}
    for dimension, name in zip(
        SEGMENT_DIMENSIONS, ("customer_check_segment", "customer_frequency_segment")
    ):
        exact = get_reference_rows(name, data_dir)
        assert set(estimates_by_customer) == {row["customer_id"] for row in exact} - {
            None
        }
        shares = [0, *(row["cumulative_share"] for row in exact)]
        boundaries = [0, dimension.bottom_up_to / 100, dimension.top_from / 100, 1]
        for row in exact:
            if estimate := estimates_by_customer.get(row["customer_id"]):
                high = row["cumulative_share"]
                low = max(share for share in shares if share < high)
                level = dimension.labels.index(estimate[dimension.label_column])
                assert (
                    boundaries[level] <= high + 0.005
                    and low - 0.005 <= boundaries[level + 1]
                )
                assert estimate[dimension.column] == pytest.approx(
                    row[dimension.column]
                )


def test_store_reach_is_accurate_at_every_aggregation_level(spark, data_dir):
    exact = get_reference_tuples("exact_store_reach", data_dir)
    estimates = {
        tuple(row[1:3]): row
        for row in reports.approx_store_reach(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for store, month, receipt_count, customer_count in exact:
        row = estimates[store, month]
        level = ["store"] * (store is not None) + ["month"] * (month is not None)
        assert (row.report_level, row.receipt_count) == (
            "_".join(level) or "chain",
            receipt_count,
        )
        assert row.customers == pytest.approx(customer_count, rel=0.03)


def test_group_overlap_matches_exact_counts_for_every_pair(spark, data_dir):
    audiences = {}
    for row in get_reference_rows("periods", data_dir):
        audiences.setdefault(row["group_id"], set()).add(row["customer_id"])
    # These audiences fit within the sketch capacity, so the estimates are exact.
    assert_rows_equal(
        reports.approx_group_overlap(spark, data_dir),
        [
            (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
            for a in audiences
            for b in audiences
            if a < b
        ],
    )


def test_group_overlap_when_audiences_exceed_sketch_capacity(spark):
    ids_df = spark.range(90_000)
    table_dfs = {
        "cards": ids_df.selectExpr("id AS customer_card_id", "id AS customer_id"),
        "receipts": ids_df.selectExpr("id AS transaction_id", "id AS customer_card_id"),
        "receipt_lines": ids_df.selectExpr(
            "id AS transaction_id", "explode(array(sign(id % 3), 2 + id % 2)) AS sku_id"
        ).selectExpr("transaction_id", "bigint(sku_id)"),
        "product_grid": spark.range(1, 3).selectExpr("id AS sku_id", "id AS group_id"),
    }
    (row,) = sketches.group_overlap(Tables(table_dfs.get)).collect()
    assert row.customers_either == pytest.approx(75_000, abs=2_500)
    assert row.customers_both == pytest.approx(30_000, abs=2_500)


def test_best_sellers_have_no_false_negatives(spark, data_dir):
    exact = get_reference_tuples("exact_store_sku_lines", data_dir)
    estimates = {
        tuple(row[:2]): row
        for row in reports.approx_best_sellers(spark, data_dir).collect()
    }
    for store, sku, line_count, store_lines in exact:
        if row := estimates.pop((store, sku), None):
            assert row.store_lines == store_lines and line_count >= 0.008 * store_lines
            assert abs(row.line_count - line_count) <= 0.002 * store_lines
        else:
            assert 100 * line_count < store_lines
    assert not estimates


def test_best_sellers_when_sku_count_exceeds_sketch_capacity(spark):
    table_dfs = {
        "receipts": spark.sql(
            "SELECT 1L AS transaction_id, 7L AS transaction_store_id"
        ),
        "receipt_lines": spark.range(400_000).selectExpr(
            "1L AS transaction_id",
            "IF(id % 100 = 0, -1, IF(id % 140 = 1, -2, id)) AS sku_id",
        ),
    }
    (row,) = sketches.best_sellers(Tables(table_dfs.get)).collect()
    assert row.sku_id == -1 and 4_000 <= row.line_count <= 4_800
