"""Check coupon allocation against a sequential reference, and verify control group balance."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest

from tests.helpers import (
    assert_rows_equal,
    get_reference_rows,
    make_tables,
    collect_tuples,
)
from tillmark.operators import experiments, group_offers, groups
from tillmark.operators.allocation import allocate_coupons
from tillmark.operators.sweep import parameter_sweep
from tillmark.queries import campaigns as runs
from tillmark.session import stage
from tillmark.sources.tables import Tables
from tillmark.terms import GroupLimits


def allocate_sequentially(candidates: list[tuple], percent: int) -> list[tuple]:
    group_cap = math.ceil(Fraction(percent, 100) * len({row[0] for row in candidates}))
    issued = Counter()
    attempts = Counter()
    allocations = {}
    ranked = sorted(
        candidates, key=lambda row: (-Fraction(row[2], row[3]), row[0], row[1])
    )
    for customer, group, _, _, depth in ranked:
        attempts[customer] += 1
        if customer not in allocations and issued[group] < group_cap:
            issued[group] += 1
            allocations[customer] = (customer, group, depth, attempts[customer])
    return list(allocations.values())


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_capped_allocation_matches_sequential_reference(
    spark, data_root, awkward_dir, dataset
):
    data_dir = str(data_root / "sf0.01") if dataset == "sample" else awkward_dir
    columns = "customer_id", "group_id", "n", "around", "offer_discount_depth"
    evaluated = get_reference_rows("tested_groups", data_dir)
    candidates = [
        tuple(row[column] for column in columns)
        for row in evaluated
        if row["qualifies"]
    ]
    assert_rows_equal(
        runs.capped_offer_allocation(spark, data_dir),
        allocate_sequentially(candidates, 3),
    )


@pytest.mark.parametrize("percent", [9, 100])
def test_allocation_with_cascading_rejections_and_tied_affinities(spark, percent):
    rng = random.Random(percent)
    candidates = [
        (customer, group, rng.randrange(1, 4), group + rng.randrange(1, 3), 5)
        for customer in range(300)
        for group in rng.sample(range(10), rng.randrange(1, 8))
    ]
    schema = (
        "customer_id long, group_id long, purchases long, span_purchases long,"
        " offer_discount_depth int"
    )
    allocations = allocate_coupons(spark.createDataFrame(candidates, schema), percent)
    assert_rows_equal(allocations, allocate_sequentially(candidates, percent))


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_assigns_ten_percent_of_each_segment_to_control(
    spark, data_root, awkward_dir, dataset
):
    data_dir = str(data_root / "sf0.01") if dataset == "sample" else awkward_dir
    arms = collect_tuples(runs.campaign_control_group(spark, data_dir))
    segments = get_reference_rows("customer_segment", data_dir)
    segment_by_customer = {
        row["customer_id"]: row["customer_segment"] for row in segments
    }
    offers = [
        (row["customer_id"], row["group_id"])
        for row in get_reference_rows("offer_group", data_dir)
    ]
    assert_rows_equal(
        [row[:3] for row in arms],
        [(*offer, segment_by_customer[offer[0]]) for offer in offers],
    )
    control_counts = Counter(row[2] for row in arms if row[3] == "control")
    assert all(
        control_counts[stratum] == (n + 5) // 10
        for stratum, n in Counter(r[2] for r in arms).items()
    )


def test_control_assignment_is_balanced_and_deterministic_per_seed(spark):
    offers = spark.range(6000).selectExpr("id AS customer_id", "1L AS group_id")
    profile = offers.selectExpr(
        "customer_id", "nullif(customer_id % 3, 0) AS customer_segment"
    )

    def get_control_ids(df, seed):
        arms = experiments.assign_control_group(df, profile, percent=10, seed=seed)
        return {row.customer_id for row in arms.filter("arm = 'control'").collect()}

    control_ids = get_control_ids(offers, seed=1)
    assert (
        len(control_ids) == 600
        and 260 < sum(customer < 3000 for customer in control_ids) < 340
    )
    assert (
        control_ids
        == get_control_ids(offers.repartition(5), seed=1)
        != get_control_ids(offers, seed=2)
    )


def test_difference_in_differences_recovers_injected_effect(spark, tmp_path):
    rng, arms, receipts, deltas = random.Random(5), [], [], {}
    for customer in range(600):
        segment, arm = [1, None][customer % 2], (
            "control" if customer % 5 == 0 else "offer"
        )
        baseline = rng.randrange(1000)
        delta = rng.randrange(-5, 6) + 20 * (segment == 1 and arm == "offer")
        if customer % 50 == 7:
            delta = 0
        else:
            spend_by_date = {
                "2023-12-21": 999,
                "2023-12-22": baseline,
                "2024-01-01": baseline + delta,
            }
            spend_by_date |= {"2024-01-02": None, "2024-01-11": 999, None: 999}
            receipts += [
                (customer, total, time, 1) for time, total in spend_by_date.items()
            ]
        arms.append((customer, segment, arm))
        for level in ((segment, "segment"), (None, "campaign")):
            deltas.setdefault(level, {"offer": [], "control": []})[arm].append(delta)
    tables = make_tables(
        spark,
        tmp_path,
        cards=[(customer, customer) for customer, _, _ in arms],
        receipts=[
            (receipt_id, *receipt) for receipt_id, receipt in enumerate(receipts)
        ],
    )
    arms = spark.createDataFrame(
        [*arms, (600, 2, "offer")], "customer_id long, customer_segment int, arm string"
    )
    deltas[None, "campaign"]["offer"].append(0)
    expected = [(2, "segment", 1, 0, 0.0, None, None, None)]
    for level, by_arm in deltas.items():
        offer_mean, control_mean = map(statistics.fmean, by_arm.values())
        std_error = math.sqrt(
            sum(statistics.variance(arm) / len(arm) for arm in by_arm.values())
        )
        sizes = map(len, by_arm.values())
        expected.append(
            (
                *level,
                *sizes,
                offer_mean,
                control_mean,
                offer_mean - control_mean,
                std_error,
            )
        )
    effects = experiments.estimate_campaign_effect(
        arms, tables, datetime(2024, 1, 1), datetime(2024, 1, 11)
    )
    assert_rows_equal(effects, expected)
    assert effects.filter("customer_segment = 1").first().effect == pytest.approx(
        20, abs=1
    )


def test_unsent_campaign_has_no_significant_effect(spark, data_root):
    effects = runs.campaign_effect(spark, str(data_root / "sf0.01"))
    overall = effects.filter("report_level = 'campaign'").first()
    assert (
        overall.control_customers > 20
        and abs(overall.effect) < 3 * overall.standard_error
    )


def test_parameter_sweep_spans_multiple_bitmasks(spark, awkward_dir):
    mart = stage(groups.groups(Tables.from_folder(spark, awkward_dir)))
    combinations = product([1, 2, 3, 5, 9], [20, 40, 60, 100], [5, 10, 30, 50.5])
    results = parameter_sweep(
        mart, [GroupLimits(*thresholds) for thresholds in combinations]
    )
    reach = {tuple(row[:3]): row.customers for row in results.collect()}
    assert len(reach) == 80
    for thresholds in [(1, 20, 5), (5, 100, 10), (5, 100, 30), (9, 60, 50.5)]:
        assert (
            reach[thresholds]
            == group_offers.select_offer_groups(mart, GroupLimits(*thresholds)).count()
        )
