"""Tests that skew-aware plans match their plain equivalents and spread hot keys across tasks."""

import random
from functools import partial

import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    assert_scalable,
    new_session_with_conf,
    get_physical_plan,
    collect_tuples,
)
from tillmark.functions.columns import with_columns, aggregate_by
from tillmark.jobs.parts import read_by_keys, upsert
from tillmark.plans.components import component_roots
from tillmark.plans.joins import filter_by_lower_bound, skew_aware_join, replicate_rows
from tillmark.plans.ordered import (
    SLICE_COLUMN,
    WindowFrame,
    RunningAggregate,
    find_hot_keys,
    in_order,
    in_order_per_key,
)
from tillmark.plans.top import top_n


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0, tied positions and some nulls."""
    return (
        new_session_with_conf(spark, LARGE_SCALE_CONF)
        .range(3000)
        .selectExpr(
            "id",
            "IF(id % 3 = 0, 0, 1 + id % 200) AS key",
            "IF(id % 50 = 0, NULL, pmod(hash(id), 400)) AS position",
            "IF(id % 7 = 0, NULL, pmod(hash(-id), 19) - 9) AS value",
        )
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("frame", WindowFrame)
def test_running_aggregates_match_plain_window(skewed, keys, frame):
    order_by = ["position", "id"] if frame is WindowFrame.PRECEDING else ["position"]
    partition_by = f"PARTITION BY {keys[0]}" if keys else ""
    over = f"(value) OVER ({partition_by} ORDER BY {', '.join(order_by)} {frame.value})"
    expected = with_columns(
        skewed, sum=f"coalesce(sum{over}, 0)", min=f"min{over}", max=f"max{over}"
    )
    order_rows = partial(in_order_per_key, hot=[0, 1, 2, 51]) if keys else in_order
    ordered = order_rows(skewed, keys, order_by)
    aggregates = {
        func: RunningAggregate(func, "value", keys, frame)
        for func in ("sum", "min", "max")
    }
    assert_rows_equal(ordered.running(**aggregates).rows(), expected)


def test_only_hot_keys_are_split_into_balanced_slices(skewed):
    ordered = in_order_per_key(skewed, ["key"], ["position", "id"])
    slice_sizes = collect_tuples(ordered.sliced.groupBy("key", SLICE_COLUMN).count())
    assert {key for key, _, _ in slice_sizes} == {0} and ordered.whole.count() == 2000
    assert max(size for _, _, size in slice_sizes) < 150


@pytest.mark.parametrize("tasks, expected", [(2, [0]), (1000, [0, 1])])
def test_more_shuffle_partitions_lower_hot_key_threshold(
    spark, monkeypatch, tasks, expected
):
    monkeypatch.setattr("tillmark.plans.ordered.shuffle_width", lambda _: tasks)
    key_counts = [
        (0, 3000),
        (1, 1000),
        (None, 9000),
        *((key, 10) for key in range(2, 500)),
    ]
    df = new_session_with_conf(spark, LARGE_SCALE_CONF).createDataFrame(
        key_counts, "key long, copies long"
    )
    assert find_hot_keys(df, "key", weight="copies") == expected


@pytest.mark.parametrize("n", [0, 2, 30])
def test_top_n_matches_plain_window(skewed, n):
    order_by = "position DESC NULLS FIRST, id"
    ranked_df = with_columns(
        skewed, place=f"row_number() OVER (PARTITION BY key ORDER BY {order_by})"
    )
    assert_rows_equal(
        top_n(skewed, ["key"], order_by, n, "place"), ranked_df.filter(f"place <= {n}")
    )


def test_join_with_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    ids_df = new_session_with_conf(spark, LARGE_SCALE_CONF | skew_conf).range(60_000)
    df = ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload")
    joined_df = skew_aware_join(
        df, aggregate_by(df, ["key"], copies="count(*)"), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = list(range(-5, 500))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:480]
    cycle = nodes[480:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += 2 * list(zip(cycle, cycle[1:] + cycle[:1]))
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, parent long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_rows_equal(component_roots(edges_df), expected)


def test_replicated_rows_are_not_broadcast(spark):
    replicated_df = replicate_rows(spark.range(10), "place", "1000000")
    large_df = spark.range(10**9).selectExpr("int(id) AS place")
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(replicated_df, large_df, ["place"])
    )


def test_batch_min_key_is_pushed_down_to_upserted_table_scan(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("receipts", spark.range(100))
        batch_df = upsert(txn, "receipts", spark.range(90, 110), ["id"])
        recent_df = filter_by_lower_bound(
            read_by_keys(txn, "receipts", batch_df, ["id"]), "id", batch_df
        )
    assert (
        "GreaterThanOrEqual(id,90)" in get_physical_plan(recent_df)
        and recent_df.count() == 20
    )


def test_assert_scalable_rejects_unpartitioned_windows_and_cross_joins(skewed):
    unpartitioned = [
        skewed.selectExpr(f"sum(value) OVER ({spec})") for spec in ("", "ORDER BY id")
    ]
    for df in (*unpartitioned, skewed.crossJoin(skewed)):
        with pytest.raises(AssertionError):
            assert_scalable(get_physical_plan(df))
