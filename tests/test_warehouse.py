"""Tests for atomic commits, snapshot isolation, and upserts that rewrite only affected partitions."""

import random
from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, new_session_with_conf, rows_opened
from tillmark import session
from tillmark.jobs.parts import RangePartitioning, read_by_keys, upsert
from tillmark.sources.warehouse import PartitionLayout


@pytest.fixture
def frame(spark):
    def make_df(rows):
        values = ", ".join(
            f"({'NULL' if key is None else key}, {value})" for key, value in rows
        )
        table = f"VALUES {values or '(0, 0)'} AS t(key, value)"
        return spark.sql(f"SELECT int(key), value FROM {table} LIMIT {len(rows)}")

    return make_df


def test_failed_transaction_is_rolled_back(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace("prices", frame([(1, 1)]))
    with pytest.raises(RuntimeError), warehouse.transaction() as txn:
        txn.append("prices", frame([(2, 2)]))
        txn.replace("other", frame([(3, 3)]))
        assert txn.read("prices").count() == 2
        raise RuntimeError("stopped")
    assert list(warehouse.snapshot()) == ["prices"]
    assert_rows_equal(warehouse.read("prices"), [(1, 1)])
    assert len(warehouse.unused_paths()) == 2


def test_snapshot_remains_readable_after_table_is_replaced(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace("prices", frame([(1, 1)]))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(
            "prices", txn.read("prices").selectExpr("key", "value + 1 AS value")
        )
    assert_rows_equal(old_snapshot.read("prices"), [(1, 1)])
    assert_rows_equal(warehouse.read("prices"), [(1, 2)])


def test_second_concurrent_commit_to_same_table_fails(warehouse, frame):
    with pytest.raises(FileExistsError), warehouse.transaction() as outer_txn:
        outer_txn.replace("prices", frame([(1, 1)]))
        with warehouse.transaction() as inner_txn:
            inner_txn.replace("prices", frame([(2, 2)]))
    assert_rows_equal(warehouse.read("prices"), [(2, 2)])


def test_concurrent_commits_to_different_tables_succeed(warehouse, frame):
    with warehouse.transaction() as outer_txn:
        outer_txn.replace("prices", frame([(1, 1)]))
        with warehouse.transaction() as inner_txn:
            inner_txn.replace("other", frame([(2, 2)]))
    assert set(warehouse.snapshot()) == {"prices", "other"}
    assert_rows_equal(warehouse.read("prices"), [(1, 1)])


def test_upsert_into_linked_table_leaves_external_files_unchanged(
    warehouse, frame, tmp_path
):
    external_dir = tmp_path / "outside"
    frame([(1, 1), (2, 2)]).write.parquet(str(external_dir))
    original_files = {path: path.read_bytes() for path in external_dir.iterdir()}
    with warehouse.transaction() as txn:
        txn.link("prices", str(external_dir), {"key": "int", "value": "int"})
        fingerprint = txn.stamp(["prices"])
        upsert(txn, "prices", frame([]), ["key"])
        assert txn.stamp(["prices"]) == fingerprint
        upsert(txn, "prices", frame([(2, 5)]), ["key"])
        assert_rows_equal(txn.read("prices"), [(1, 1), (2, 5)])
    assert warehouse.snapshot().stamp(["prices"]) != fingerprint
    assert_rows_equal(warehouse.read("prices"), [(1, 1), (2, 5)])
    assert original_files == {
        path: path.read_bytes() for path in external_dir.iterdir()
    }
    assert not any("outside" in path for path in warehouse.unused_paths())


def test_append_rejects_schema_mismatch(warehouse, frame):
    with pytest.raises(TypeError), warehouse.transaction() as txn:
        txn.replace("prices", frame([(1, 1)]))
        txn.append("prices", frame([(2, 2)]).selectExpr("key", "string(value)"))


@pytest.mark.parametrize(
    "layout",
    [
        PartitionLayout(),
        PartitionLayout(["key"]),
        PartitionLayout(part="nvl(key, 0) DIV 2"),
    ],
)
def test_random_appends_upserts_and_deletes_produce_expected_rows(
    warehouse, frame, layout
):
    with warehouse.transaction() as txn:
        txn.replace("prices", frame([]), layout)
    rng, keys, expected = random.Random(1), [None, 1, 2, 3, 4, 5], []
    for step in range(10):
        rows = [(key, step) for key in rng.choices(keys, k=rng.randrange(4))]
        deleted_keys = rng.sample(keys, 1)
        with warehouse.transaction() as txn:
            if step % 4 == 3:
                written_df = txn.append("prices", frame(rows))
            else:
                deletes_df = frame([(key, 0) for key in deleted_keys])
                written_df = upsert(txn, "prices", frame(rows), ["key"], deletes_df)
                affected_keys = {*deleted_keys, *(key for key, _ in rows)}
                expected = [row for row in expected if row[0] not in affected_keys]
        expected += rows
        assert_rows_equal(written_df, rows)
        assert_rows_equal(warehouse.read("prices"), expected)
    matched_df = read_by_keys(
        warehouse.snapshot(), "prices", frame([(None, 0), (2, 0), (3, 0)]), ["key"]
    )
    assert_rows_equal(matched_df, [row for row in expected if row[0] in (None, 2, 3)])


def test_repeated_upserts_have_constant_cost(spark, warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace(
            "prices",
            frame([(n, 0) for n in range(50)]),
            RangePartitioning("key", 10).layout(spark),
        )
    untouched_dirs = warehouse.snapshot().folders(["prices"])[1:]
    for step in range(40):
        with rows_opened() as rows_read, warehouse.transaction() as txn:
            upsert(txn, "prices", frame([(3, step)]), ["key"])
        assert rows_read == {"prices": 10}
    assert warehouse.snapshot().folders(["prices"])[:-1] == untouched_dirs
    unused = [path for path in warehouse.unused_paths() if "/prices/" in path]
    assert len(unused) == 40 and not any(
        partition in path for partition in untouched_dirs for path in unused
    )


@pytest.fixture
def with_checkpoint_folder(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        session.CHECKPOINT_DIR_CONF: str(tmp_path),
    }
    return new_session_with_conf(spark, conf)


def test_stage_writes_to_session_checkpoint_dir(with_checkpoint_folder, tmp_path):
    staged_df = session.stage(with_checkpoint_folder.range(5))
    assert staged_df.count() == 5
    for file in staged_df.inputFiles():
        assert Path(file.removeprefix("file://")).is_relative_to(tmp_path)


def test_scratch_context_cleans_up_only_its_own_staged_files(
    with_checkpoint_folder, tmp_path
):
    spark = with_checkpoint_folder
    (tmp_path / "other_job").write_text("kept")
    staged_df = session.stage(spark.range(5))
    paths_before = set(tmp_path.rglob("*"))
    with session.own_scratch(spark):
        session.run_concurrently(spark, lambda: session.stage(staged_df))
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before
