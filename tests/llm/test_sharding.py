"""Shards are balanced by size, clustered by metadata and numbered contiguously."""

import random
import zlib

import pytest

from tests.helpers import assert_rows_equal, new_session_with_conf
from tests.llm.helpers import frame, add_conflicting_columns
from tillmark.llm import queries
from tillmark.llm.runtime import read_table
from tillmark.llm.sharding import assign_shards, shard_manifest, write_shards

POINTS_SCHEMA = "doc_id long, text string, x int, y string"


def assert_contiguous_slots(sharded) -> None:
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_partitions_grid_into_quadrants_and_writes_shards(spark, tmp_path):
    rows = [(4 * x + y, f"{x}{y}", x, "abcd"[y]) for x in range(4) for y in range(4)]
    sharded = assign_shards(
        frame(spark, rows, POINTS_SCHEMA), ["x", "y"], target_bytes=40
    )
    assert_rows_equal(
        shard_manifest(sharded, ["x", "y"]).selectExpr(
            "shard", "n_bytes", "x.*", "y.*"
        ),
        [
            (0, 40, 0, 1, "a", "b"),
            (1, 40, 0, 1, "c", "d"),
            (2, 40, 2, 3, "a", "b"),
            (3, 40, 2, 3, "c", "d"),
        ],
    )
    write_shards(sharded, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "shard=1")).collect()
    assert [(row.slot, row.text) for row in written] == list(
        enumerate(["02", "03", "12", "13"])
    )


def test_splits_widest_dimension_at_byte_weighted_median(spark):
    rows = [(n, "." * size, 0, "abcd"[n]) for n, size in enumerate([52, 11, 12, 13])]
    sharded = assign_shards(
        frame(spark, rows, POINTS_SCHEMA), ["x", "y"], shards=2, columns=["y"]
    )
    assert_rows_equal(
        sharded, [("a", 60, 0, 0), ("b", 19, 1, 0), ("c", 20, 1, 1), ("d", 21, 1, 2)]
    )


def test_balances_shards_with_skew_and_duplicates(spark):
    rng = random.Random(1)
    texts = [f"{n % 700} " * (n % 700 % 30 + 1) for n in range(2000)] + [
        "copy " * 20
    ] * 1000
    rows = [
        (n, text, rng.randrange(9), rng.choice("aaab")) for n, text in enumerate(texts)
    ]
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sharded = assign_shards(
        frame(session, rows, POINTS_SCHEMA), ["x", "y"], shards=7
    ).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(7))
        and (abs(sizes / sizes.mean() - 1) <= 0.02).all()
    )
    shards_per_text = sharded.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["copy " * 20]
    assert_contiguous_slots(sharded)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [(None, None, None, None), (1, "", 1, None), *[(2, "ёж", None, "a")] * 2]
    rows += [(3, "x" * 10**6, 2, "b")]
    docs = add_conflicting_columns(
        frame(spark, rows, POINTS_SCHEMA), "shard", "row", "digest"
    )
    sharded = assign_shards(docs, ["x", "y"], shards=3).toPandas()
    assert sorted(sharded["size"]) == [8, 8, 12, 12, 10**6 + 8]
    assert sharded.shard.between(0, 2).all() and (sharded.row == "clash").all()
    assert_contiguous_slots(sharded)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(frame(spark, [], POINTS_SCHEMA), ["x"], shards=2).count() == 0


@pytest.mark.parametrize("terms", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_positive_sizing_option(spark, terms):
    with pytest.raises(ValueError):
        assign_shards(frame(spark, [], POINTS_SCHEMA), ["x"], **terms)


def test_sample_data_yields_24_shards_balanced_within_one_document(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    sharded = queries.kd_tree_shards(spark, sample).toPandas()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert sorted(zip(sharded.doc_id, sharded["size"], sharded.text_crc32)) == sorted(
        expected
    )
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24 and (abs(sizes - sizes.mean()) <= sharded["size"].max()).all()
    )
    assert_contiguous_slots(sharded)
