"""Jobs are resumable and idempotent, and incremental mart refreshes match full rebuilds."""

import csv
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import assert_rows_equal, make_tables, collect_tuples, stop_at_write
from tests.small_shop import SMALL_SHOP
from tillmark.jobs import erasure, loading, maintenance, marts, offers, refresh
from tillmark.schemas import BASE_TABLES, RAW_INPUTS
from tillmark.sources.tables import Tables, read_parquet
from tillmark.sources.warehouse import Warehouse
from tillmark.terms import MarginWindow


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables.from_folder(spark, awkward_dir)


@pytest.fixture
def records(spark, awkward_dir):
    return read_parquet(spark, awkward_dir, "import_records")


@pytest.fixture
def filled(warehouse, tables):
    loading.create_tables(warehouse, tables)
    return warehouse


@pytest.mark.parametrize("margin", [MarginWindow(), MarginWindow("last_days", 90)])
def test_incremental_refresh_matches_full_rebuild(
    spark, filled, records, tmp_path, margin
):
    marts.rebuild_marts(filled, marts.GROUP_MARTS, margin)
    initial_analysis_time = filled.snapshot().base_tables().analysis_time
    with stop_at_write(marts.GROUPS, after=1), pytest.raises(InterruptedError):
        refresh.refresh_marts(filled, records, ",", batches=3)
    refresh.refresh_marts(filled, records, ",")
    refreshed = filled.snapshot()
    assert refreshed.base_tables().analysis_time < initial_analysis_time
    rebuild_warehouse = Warehouse(spark, tmp_path / "rebuilt")
    rebuilt = marts.rebuild_marts(
        rebuild_warehouse, margin=margin, tables=refreshed.base_tables()
    )
    for mart in marts.MARTS:
        assert_rows_equal(refreshed.read(mart), rebuilt.read(mart))
    refresh.refresh_marts(filled, records, ",")
    unchanged_tables = [*BASE_TABLES, *marts.MARTS]
    assert filled.snapshot().stamp(unchanged_tables) == refreshed.stamp(
        unchanged_tables
    )


def test_rebuild_preserves_mart_partitioning(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    marts.rebuild_marts(
        warehouse, [marts.PERIODS], partition_by={marts.PERIODS: ["group_id"]}
    )
    maintenance.delete_rows(warehouse, "receipt_lines", "transaction_id = 1")
    with warehouse.transaction() as txn:
        marts.write_stale_marts(txn, [marts.PERIODS])
    periods_df = warehouse.read(marts.PERIODS)
    assert all("/group_id=" in file for file in periods_df.inputFiles())
    assert_rows_equal(
        periods_df.select("customer_id", "group_id", "group_purchase"),
        [(1, 1, 3), (1, 2, 1), (2, 1, 2)],
    )


def test_full_rebuild_and_refresh_preserve_groups_partitioning(filled, records):
    marts.rebuild_marts(filled, partition_by={marts.GROUPS: ["group_id"]})
    assert all("/group_id=" in file for file in filled.read(marts.GROUPS).inputFiles())
    refresh.refresh_marts(filled, records, ",", marts.GROUP_MARTS)
    refreshed_df = filled.read(marts.GROUPS)
    rebuilt_df = marts.rebuild_marts(filled).read(marts.GROUPS)
    assert all(
        "/group_id=" in file
        for file in refreshed_df.inputFiles() + rebuilt_df.inputFiles()
    )
    assert_rows_equal(refreshed_df, rebuilt_df)


def test_erasure_is_restartable_and_idempotent(spark, filled, tmp_path):
    before = marts.rebuild_marts(filled)
    affected_tables = [*erasure.PII_TABLE_KEYS, *marts.MARTS]
    with pytest.raises(InterruptedError), stop_at_write(marts.PROFILE):
        erasure.erase_lapsed(filled, days=30)
    assert filled.snapshot().stamp(affected_tables) == before.stamp(affected_tables)

    obsolete_paths = erasure.erase_lapsed(filled, days=30)
    after = filled.snapshot()
    assert all(
        any(path.endswith(old) for path in obsolete_paths)
        for old in before.folders(affected_tables)
    )
    rebuilt = marts.rebuild_marts(
        Warehouse(spark, tmp_path / "again"), tables=after.base_tables()
    )
    for mart in marts.MARTS:
        assert_rows_equal(after.read(mart), rebuilt.read(mart))
    erasure.erase_lapsed(filled, days=30)
    assert filled.snapshot().stamp(affected_tables) == after.stamp(affected_tables)


def test_settlement_rerun_overwrites_only_that_campaign(
    spark, warehouse, tables, awkward_dir
):
    issued_df = read_parquet(spark, awkward_dir, "campaign_offers")
    initial_df = offers.settle_campaigns(warehouse, issued_df, tables)
    corrected_df = issued_df.filter("campaign_id = 1 AND offer_id < 99")
    rerun_df = offers.settle_campaigns(warehouse, corrected_df, tables)
    assert_rows_equal(rerun_df, initial_df.filter("campaign_id != 1 OR offer_id < 99"))
    assert len(set(rerun_df.inputFiles()) - set(initial_df.inputFiles())) == 1


def test_new_analysis_time_makes_marts_stale(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    assert marts.is_current(
        marts.rebuild_marts(warehouse, [marts.PERIODS]), marts.PERIODS
    )
    maintenance.set_analysis_time(warehouse)
    snapshot = warehouse.snapshot()
    assert not marts.is_current(snapshot, marts.PERIODS)
    assert abs(snapshot.base_tables().analysis_time - datetime.now()) < timedelta(
        minutes=5
    )


def test_resumed_refresh_rejects_same_deliveries_as_uninterrupted_run(
    spark, warehouse, tmp_path
):
    # Delivery 3 references a card found only in delivery 1, and delivery 4 repeats a rejected key.
    deliveries = [
        (0, "sku_groups", "7,seven"),
        (0, "sku_groups", "x,broken"),
        (1, "cards", "41,1"),
        (2, "cards", "42,1"),
        (3, "receipts", "9,41,1,,1"),
        (4, "sku_groups", "7,again"),
    ]
    rows = [
        (n, delivery_id, table, "CSV", 2, text)
        for n, (delivery_id, table, text) in enumerate(deliveries)
    ]
    records_df = spark.createDataFrame(rows, RAW_INPUTS["import_records"].ddl)
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    with stop_at_write("cards", after=1), pytest.raises(InterruptedError):
        refresh.refresh_marts(warehouse, records_df, ",", marts=[], batches=2)
    assert warehouse.read("cards").count() == 5
    refresh.refresh_marts(warehouse, records_df, ",", marts=[], batches=2)
    status_df = warehouse.read(loading.DELIVERIES).select("delivery_id", "accepted")
    assert_rows_equal(
        status_df, [(0, False), (1, True), (2, True), (3, False), (4, False)]
    )


def test_corrections_are_idempotent(spark, filled, records, awkward_dir):
    def apply_corrections():
        maintenance.upsert_customers(filled, records, ",")
        maintenance.upsert_prices(filled, records, ",")
        maintenance.merge_card_edits(
            filled, read_parquet(spark, awkward_dir, "card_edits")
        )
        snapshot = filled.snapshot()
        return {
            name: collect_tuples(snapshot.read(name))
            for name in snapshot
            if "receipt" not in name
        }

    first_run = apply_corrections()
    second_run = apply_corrections()
    for name, rows in first_run.items():
        assert rows, name
        assert_rows_equal(second_run[name], rows)


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    for edits in (
        [
            (1, datetime(2024, 5, 1), "UPDATE", 11, 2),
            (2, datetime(2024, 5, 1), "DELETE", 31, None),
        ],
        [
            (3, datetime(2024, 4, 1), "UPDATE", 11, 3),
            (4, datetime(2024, 4, 1), "INSERT", 31, 1),
        ],
    ):
        edits_df = spark.createDataFrame(edits, RAW_INPUTS["card_edits"].ddl)
        maintenance.merge_card_edits(warehouse, edits_df)
    assert_rows_equal(warehouse.read("cards"), [(11, 2), (12, 1), (21, 2)])


def test_enrolment_stores_customers_and_cards_once(spark, filled, tables, awkward_dir):
    signups_df = read_parquet(spark, awkward_dir, "signups")
    enrolled_df = maintenance.enrol_customers(filled, signups_df)
    assert maintenance.enrol_customers(filled, signups_df).isEmpty()
    for name in ("personal_information", "cards"):
        assert_rows_equal(
            filled.read(name),
            tables[name].union(enrolled_df.select(tables[name].columns)),
        )
    assert_rows_equal(
        filled.read(maintenance.REJECTED_SIGNUPS),
        signups_df.filter("customer_name IS NULL"),
    )


def test_append_with_generated_keys_enforces_constraints(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    owners_df = spark.range(3, 0, -1).toDF("customer_id")
    with pytest.raises(ValueError, match="must be found in personal_information"):
        with_orphan_df = owners_df.union(spark.range(9, 10))
        maintenance.append_with_generated_keys(
            warehouse, "cards", with_orphan_df, ["customer_id"]
        )
    maintenance.append_with_generated_keys(
        warehouse, "cards", owners_df, ["customer_id"]
    )
    assert_rows_equal(
        warehouse.read("cards"), [*SMALL_SHOP["cards"], (32, 1), (33, 2), (34, 3)]
    )


def test_manual_updates_and_deletes_enforce_constraints(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    for assignment, message in [
        ({"customer_id": "9"}, "must be found in personal_information"),
        ({"customer_card_id": "9"}, "Cannot set customer_card_id"),
    ]:
        with pytest.raises(ValueError, match=message):
            maintenance.update_rows(warehouse, "cards", "true", **assignment)
    with pytest.raises(ValueError, match="cards still refers"):
        maintenance.delete_rows(warehouse, "personal_information", "customer_id = 3")
    assert (
        maintenance.update_rows(
            warehouse, "cards", "customer_id = 3", customer_id="NULL"
        )
        == 1
    )
    assert (
        maintenance.delete_rows(warehouse, "personal_information", "customer_id = 3")
        == 1
    )
    assert maintenance.delete_rows(warehouse, "cards", "customer_id > 2") == 0
    assert_rows_equal(warehouse.read("cards"), [(11, 1), (12, 1), (21, 2), (31, None)])
    assert warehouse.read("personal_information").count() == 2


def test_modifying_one_line_preserves_other_receipt_lines(spark, warehouse, tmp_path):
    loading.create_tables(warehouse, make_tables(spark, tmp_path, **SMALL_SHOP))
    assert maintenance.delete_rows(warehouse, "receipt_lines", "sku_id = 201") == 2
    maintenance.update_rows(
        warehouse, "receipt_lines", "sku_id = 102", sku_amount="sku_amount * 3"
    )
    assert_rows_equal(
        warehouse.read("receipt_lines").select(
            "transaction_id", "sku_id", "sku_amount"
        ),
        [(1, 101, 2), (2, 101, 1), (2, 102, 3), (3, 101, 1), (4, 101, 1), (5, 101, 1)],
    )


def test_backfill_overwrites_only_requested_dates(warehouse, tables):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    marts.backfill_segments(warehouse, [january, february], tables)
    before = collect_tuples(warehouse.read(marts.SEGMENT_HISTORY))
    single_card_tables = tables.replace(
        cards=tables.cards.filter("customer_card_id = 1")
    )
    marts.backfill_segments(warehouse, [february], single_card_tables)
    after = collect_tuples(warehouse.read(marts.SEGMENT_HISTORY))
    assert_rows_equal(
        *([row for row in rows if row[0] == january] for rows in (after, before))
    )
    assert [row[1] for row in after if row[0] == february] == [1]


def test_contact_list_is_partitioned_by_channel(tables, tmp_path):
    customers_df = tables.personal_information
    offers_df = customers_df.selectExpr(
        "customer_id", "'tea' AS sku_name", "5 AS offer_discount_depth"
    )
    contacts_df = offers.write_contact_list(
        {"cross_sell": offers_df}, customers_df, tmp_path
    )
    written_rows = []
    for path in tmp_path.glob("edition-000001/channel=*/part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            channel = path.parent.name.removeprefix("channel=")
            written_rows += [
                (int(row["customer_id"]), channel) for row in csv.DictReader(file)
            ]
    assert {channel for _, channel in written_rows} == {"email", "phone", "till"}
    assert_rows_equal(contacts_df.select("customer_id", "channel"), written_rows)
