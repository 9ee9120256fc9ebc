"""Model tests: holdout accuracy, absence of data leakage, and recovery of simulated effects."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    new_session_with_conf,
    get_reference_rows,
    get_reference_tuples,
    make_tables,
    collect_tuples,
    write_tables,
)
from tillmark.models import catalogue, discounts, recommendations, tastes, uplift
from tillmark.queries import predictions
from tillmark.session import run_concurrently
from tillmark.sources.tables import Tables, read_parquet


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def get_line_count_matrix(data_dir) -> pd.DataFrame:
    periods = pd.DataFrame(get_reference_rows("periods", data_dir))
    return periods.pivot(
        index="customer_id", columns="group_id", values="group_purchase"
    ).fillna(0)


def make_tables_from_group_mixes(spark, data_dir, mixes) -> Tables:
    """Build tables with one customer per mix, where a mix lists each receipt line's group ID."""
    return make_tables(
        spark,
        data_dir,
        cards=[(n, n) for n in range(len(mixes))],
        product_grid=[(group, None, group) for group in set(range(12)).union(*mixes)],
        receipts=[(n, n, 1, None, 1) for n in range(len(mixes))],
        receipt_lines=[
            (n, group, 1, 1, 1, 0) for n, mix in enumerate(mixes) for group in mix
        ],
    )


def test_churn_prediction_has_high_auc_and_is_calibrated(spark, sample):
    result = predictions.churn_prediction(spark, sample).toPandas()
    assert compute_roc_auc(result.churned, result.churn_probability) > 0.85
    assert abs(result.churn_probability.mean() - result.churned.mean()) < 0.06


def test_spend_prediction_is_accurate_per_customer_and_in_total(spark, sample):
    result = predictions.spend_prediction(spark, sample).toPandas()
    actual = result.actual_summ.astype(float)
    assert (result.predicted_summ >= 0).all()
    assert (result.predicted_summ - actual).abs().sum() < 0.65 * actual.abs().sum()
    assert result.predicted_summ.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_repurchase_prediction_has_high_auc_and_is_calibrated(spark, sample):
    result = predictions.group_repurchase_prediction(spark, sample).toPandas()
    assert compute_roc_auc(result.bought_again, result.probability) > 0.8
    assert abs(result.probability.mean() - result.bought_again.mean()) < 0.05


def test_demand_forecast_beats_recent_mean_baseline(spark, sample):
    result = predictions.group_demand_forecast(spark, sample).toPandas()
    recent_means = get_reference_tuples("recent_daily_means", sample)
    baseline = result.group_id.map(dict(recent_means)).fillna(0)
    squared_error = ((result.predicted_lines - result.actual_lines) ** 2).sum()
    assert squared_error < 0.9 * ((baseline - result.actual_lines) ** 2).sum()


OUTCOMES = {
    "churn_prediction": "churn_outcomes",
    "spend_prediction": "spend_outcomes",
    "group_repurchase_prediction": "repurchase_outcomes",
    "group_demand_forecast": "demand_outcomes",
}


@pytest.mark.parametrize("name", [*OUTCOMES, "sku_recommendations"])
def test_labels_match_reference_and_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name
):
    cutoff = datetime(2024, 12 if name == "group_demand_forecast" else 10, 1)
    table_rows = generate_edge_case_tables(seed=1)
    table_rows["receipts"] = [
        row for row in table_rows["receipts"] if row[3] and row[3] < cutoff
    ]
    predict = getattr(predictions, name)
    full, truncated = run_concurrently(
        spark,
        lambda: collect_tuples(predict(spark, awkward_dir)),
        lambda: collect_tuples(predict(spark, write_tables(tmp_path, **table_rows))),
    )
    assert full and all(np.isfinite(row[-1]) and row[-1] >= 0 for row in full)
    if name in OUTCOMES:
        assert_rows_equal(
            [row[:-1] for row in full],
            get_reference_tuples(OUTCOMES[name], awkward_dir),
        )
        full, truncated = (
            [(*row[:-2], row[-1]) for row in result] for result in (full, truncated)
        )
    assert_rows_equal(full, truncated, tolerance=1e-6)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample
):
    result = predictions.sku_recommendations(spark, sample).toPandas()
    purchases = get_reference_rows("quarter_purchases", sample)
    train_pairs, holdout_pairs = (
        {
            (row["customer_id"], row["sku_id"])
            for row in purchases
            if row["is_before"] is is_before
        }
        for is_before in (True, False)
    )
    customers = {customer for customer, _ in train_pairs}
    recommended = set(zip(result.customer_id, result.sku_id))
    assert (
        len(result) == len(recommended) == 10 * len(customers)
        and not recommended & train_pairs
    )
    for _, customer_rows in result.sort_values("suggestion_rank").groupby(
        "customer_id"
    ):
        assert list(customer_rows.suggestion_rank) == list(range(1, 11))
        assert customer_rows.score.is_monotonic_decreasing
    buyer_counts = pd.Series([sku for _, sku in train_pairs]).value_counts().to_dict()
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (customer, sku)
        for customer in customers
        for sku in [sku for sku in popular_skus if (customer, sku) not in train_pairs][
            :10
        ]
    }
    assert len(recommended & holdout_pairs) > 1.1 * len(baseline & holdout_pairs)


def test_recommendations_are_complete_with_null_store_or_group(
    spark, warehouse, tmp_path
):
    tables = make_tables(
        spark,
        tmp_path,
        cards=[(1, 1), (2, 2), (3, 3)],
        product_grid=[(1, None, 1), (2, None, None), (3, None, 2), (4, None, 2)],
        receipts=[
            (n, n, 1, "2024-01-01", store) for n, store in [(1, None), (2, 7), (3, 8)]
        ],
        receipt_lines=[
            (r, sku, 1, 1, 1, 0) for r, sku in [(1, 1), (2, 2), (3, 1), (3, 2), (3, 3)]
        ],
    )
    recommendations.train_recommender(warehouse, tables, datetime(2024, 2, 1))
    result = recommendations.recommend(warehouse.snapshot(), 10)
    assert_rows_equal(
        result.select("customer_id", "sku_id"), [(1, 2), (1, 3), (2, 1), (2, 3)]
    )


def test_groups_are_predicted_from_sku_names(spark, sample):
    result = predictions.sku_group_prediction(spark, sample).toPandas()
    labelled = result[result.group_id.notna()]
    assert result.predicted_group_id.isin(labelled.group_id).all()
    assert (labelled.predicted_group_id == labelled.group_id).mean() > 0.8


def test_suggested_group_is_independent_of_current_group(spark, tmp_path):
    other_skus = [
        (1, "Fresh milk", 1),
        (2, "Молоко milk", 1),
        (3, "Rye bread", 2),
        (4, "bread", 2),
    ]
    for i, current_group in enumerate([1, 2, 3, None]):
        for name in ("  МОЛОКО ", None):
            products = [*other_skus, (5, name, current_group)]
            tables = make_tables(
                spark, tmp_path / f"{i}-{bool(name)}", product_grid=products
            )
            suggestion = catalogue.suggest_groups(tables).where("sku_id = 5")
            assert collect_tuples(suggestion) == [(5, current_group, 0, 1)]


def test_taste_clusters_are_compact_and_centroids_are_persisted(
    spark, warehouse, sample
):
    result = tastes.cluster_customers(warehouse, Tables.from_folder(spark, sample), k=8)
    result = result.toPandas().set_index("customer_id").sort_index()
    counts = get_line_count_matrix(sample)
    points = counts.div(counts.sum(axis=1), axis=0)
    centroids = points.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(8))
    assert result.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no]
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() > 0.97
    assert (result.distance**2).sum() < 0.7 * (
        (points - points.mean()) ** 2
    ).values.sum()
    stored = warehouse.read(tastes.CENTROIDS_TABLE).toPandas()
    stored = stored.pivot(index="cluster_no", columns="group_id", values="share")
    assert np.allclose(stored[centroids.columns], centroids)


@pytest.mark.parametrize("distinct, clusters", [(3, 3), (9, 8)])
def test_cluster_count_is_min_of_k_and_distinct_mixes(
    spark, warehouse, tmp_path, distinct, clusters
):
    mixes = (
        [[0]] * 200 + [[0, 0]] + [[0] * 40 + [group] for group in range(1, distinct)]
    )
    result = tastes.cluster_customers(
        warehouse, make_tables_from_group_mixes(spark, tmp_path, mixes), k=8
    ).toPandas()
    assert set(result.cluster_no) == set(range(clusters))
    assert result[result.customer_id <= 200].cluster_no.nunique() == 1


def test_clustering_handles_fewer_dense_vectors_than_clusters(
    spark, warehouse, tmp_path
):
    mixes = [[*range(12), top_group] for top_group in range(4)]
    result = tastes.cluster_customers(
        warehouse, make_tables_from_group_mixes(spark, tmp_path, mixes), k=8
    )
    assert_rows_equal(
        result.select("cluster_no", "distance"), [(n, 0.0) for n in range(4)]
    )


def test_clustering_handles_over_ten_thousand_groups(spark, warehouse, tmp_path):
    mixes = [
        [n % 2] * 100 + list(range(2 + 100 * n, 102 + 100 * n)) for n in range(120)
    ]
    result = tastes.cluster_customers(
        warehouse, make_tables_from_group_mixes(spark, tmp_path, mixes), k=2
    ).toPandas()
    assert result.groupby(
        result.customer_id % 2
    ).cluster_no.mean().sort_values().tolist() == [0, 1]
    assert warehouse.read(tastes.CENTROIDS_TABLE).count() == 2 * 12_002


def test_lookalikes_approximate_exact_nearest_neighbours(spark, sample):
    result = tastes.find_lookalikes(
        Tables.from_folder(spark, sample), n=5, block_size=96
    ).toPandas()
    counts = get_line_count_matrix(sample)
    unit_vectors = counts.values / np.linalg.norm(counts.values, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    indices = [
        counts.index.get_indexer(result[column])
        for column in ("customer_id", "neighbour_id")
    ]
    assert np.allclose(result.similarity, similarities[indices[0], indices[1]])
    assert len(result.drop_duplicates(["customer_id", "neighbour_id"])) == 5 * len(
        counts
    )
    exact_scores = np.sort(similarities)[:, -5:].sum(axis=1)
    scores = result.groupby("customer_id").similarity.sum().values
    assert (
        scores.sum() > 0.98 * exact_scores.sum()
        and (scores > 0.9 * exact_scores).mean() > 0.95
    )


@pytest.mark.parametrize("customers", [1, 3, 50])
def test_lookalikes_handle_few_or_identical_customers(spark, tmp_path, customers):
    tables = make_tables_from_group_mixes(spark, tmp_path, [[1, 2]] * customers)
    result = tastes.find_lookalikes(tables, n=5, block_size=8).drop("neighbour_id")
    ranks = range(1, min(5, customers - 1) + 1)
    assert_rows_equal(
        result,
        [(customer, rank, 1.0) for customer in range(customers) for rank in ranks],
    )


def test_best_discount_depth_maximizes_margin_on_synthetic_demand_curve(
    spark, tmp_path
):
    # Group 1 sells 1 + 10 * rate units with a 50% base margin; group 2 demand is price-inelastic.
    sales = [(1, 1 + n, Decimal(n) / 10) for n in range(5)] + [
        (2, 1, 0),
        (2, 1, Decimal("0.3")),
    ]
    tables = make_tables(
        spark,
        tmp_path,
        cards=[(1, 1)],
        product_grid=[(1, None, 1), (2, None, 2)],
        store_prices=[(1, 1, 50, 100), (1, 2, 50, 100), (1, 2, None, None)],
        receipts=[(1, 1, None, None, 1)],
        receipt_lines=[
            (1, sku, n, 100 * n, None, 100 * n * rate) for sku, n, rate in sales
        ],
    )
    assert_rows_equal(
        discounts.optimize_discount_depths(tables),
        [(1, 1, 20, 90.0, 50.0, 10, 80.0), (1, 2, 0, 50.0, 50.0, 30, 20.0)],
    )


@pytest.mark.parametrize("planted", [0, 20])
def test_uplift_recovers_only_true_effect_despite_confounding(spark, tmp_path, planted):
    """Frequent shoppers are treated more often, but only past discount buyers respond to offers."""
    rng = random.Random(3)
    start = datetime(2024, 7, 1)
    end = datetime(2024, 7, 29)
    receipts, lines, offers = [], [], []
    for customer in range(1600):
        is_frequent = customer % 4 < 2
        is_discount_buyer = customer % 2 == 1
        treated = rng.random() < (0.7 if is_frequent else 0.3)
        for day in range(rng.randrange(7) - 280, 28, 7 if is_frequent else 14):
            paid = rng.randint(15, 25)
            if day >= 0 and treated and is_discount_buyer:
                paid += planted // (4 if is_frequent else 2)
            lines.append(
                (
                    len(receipts),
                    1,
                    1,
                    paid + is_discount_buyer,
                    paid,
                    int(is_discount_buyer),
                )
            )
            receipts.append(
                (len(receipts), customer, None, start + timedelta(days=day), 1)
            )
        terms = (
            "offer" if treated else "control",
            "cross_sell",
            1,
            1,
            None,
            5,
            start,
            end,
        )
        offers.append((customer, 1, customer, *terms))
    data_dir = write_tables(
        tmp_path,
        cards=[(customer, customer) for customer in range(1600)],
        product_grid=[(1, None, 1)],
        store_prices=[(1, 1, 15, 20)],
        receipts=receipts,
        receipt_lines=lines,
        analysis_dates=[(end,)],
        campaign_offers=offers + offers[:50],
    )
    result = predictions.offer_uplift(spark, data_dir).toPandas()
    non_responders, responders = (
        result[result.customer_id % 2 == parity] for parity in (0, 1)
    )
    assert len(result) == 1600 and abs(non_responders.uplift_summ.mean()) < 4
    assert responders.uplift_summ.mean() == pytest.approx(planted, abs=3)
    assert responders.uplift_margin.mean() == pytest.approx(planted / 4, abs=1.5)
    assert (responders.response == ("persuadable" if planted else "sure_thing")).all()
    assert planted or (non_responders.response == "sure_thing").all()


def test_uplift_has_few_false_positives_with_placebo_treatment(
    spark, warehouse, sample
):
    daily_totals = uplift.daily_customer_totals(Tables.from_folder(spark, sample))
    now = datetime(2025, 1, 1)
    arms = uplift.campaign_arms(
        read_parquet(spark, sample, "campaign_offers"), now
    ).drop("treated")
    arms = arms.selectExpr("*", "hash(customer_id, start_date) > 0 AS treated")
    uplift.train_uplift(warehouse, daily_totals, arms)
    result = uplift.predict_uplift(
        warehouse, daily_totals, now, timedelta(28)
    ).toPandas()
    assert result.response.isin(["persuadable", "put_off"]).mean() < 0.05


def test_lookalikes_match_exact_nearest_neighbours_on_edge_case_data(
    spark, awkward_dir
):
    result = predictions.lookalike_customers(
        new_session_with_conf(spark, LARGE_SCALE_CONF), awkward_dir
    ).toPandas()
    counts = get_line_count_matrix(awkward_dir)
    unit_vectors = counts.values / np.linalg.norm(counts.values, axis=1, keepdims=True)
    expected = -np.sort(2 * np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T)[
        :, :5
    ]
    ranked = result.pivot(
        index="customer_id", columns="neighbour_rank", values="similarity"
    )
    assert list(ranked.index) == list(counts.index) and np.allclose(ranked, expected)


def test_centroid_distances_are_correct_on_edge_case_data(spark, awkward_dir):
    result = predictions.customer_taste_clusters(
        new_session_with_conf(spark, LARGE_SCALE_CONF), awkward_dir
    )
    result = result.toPandas().set_index("customer_id").sort_index()
    counts = get_line_count_matrix(awkward_dir)
    points = counts.div(counts.sum(axis=1), axis=0)
    offsets = points - points.groupby(result.cluster_no).transform("mean")
    assert set(result.cluster_no) == set(range(8))
    assert np.allclose(result.distance, np.linalg.norm(offsets, axis=1))


def test_best_discount_depth_is_no_worse_than_baselines_on_edge_case_data(
    spark, awkward_dir
):
    result = predictions.offer_depth_optimization(spark, awkward_dir).toPandas()
    baseline_margin = result[["margin_without_discount", "margin_at_past_depth"]].max(
        axis=1
    )
    assert len(result) > 100 and result.best_depth.between(0, 100).all()
    assert (result.margin_at_best_depth >= baseline_margin - 1e-3).all()


def test_uplift_scores_every_customer_on_edge_case_data(spark, awkward_dir):
    result = predictions.offer_uplift(spark, awkward_dir).toPandas()
    now = get_reference_rows("analysis_time", awkward_dir)[0]["analysis_formation"]
    visits = get_reference_rows("quarter_visits", awkward_dir)
    customers = {
        row["customer_id"] for row in visits if row["transaction_datetime"] < now
    }
    assert sorted(result.customer_id) == sorted(customers)
    assert np.isfinite(result[["expected_summ", "uplift_summ", "standard_error"]]).all(
        axis=None
    )
    assert (result.expected_summ + result.uplift_summ >= -0.01).all()
