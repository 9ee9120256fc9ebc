"""End-to-end CLI tests, from input files to generated offers."""

from dataclasses import asdict
from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, write_tables
from tests.small_shop import SMALL_SHOP
from tillmark.cli import main, read_campaign
from tillmark.queries.standard import CAMPAIGN
from tillmark.sources.warehouse import Warehouse

LENIENT_CAMPAIGN_CONFIG = """
[spend]
method = 2
n = 2
k = 1.2

[group]
max_churn = 20
max_discount_share = 100
margin_share = 100
"""


def run(*arguments) -> int:
    return main([str(argument) for argument in arguments])


def test_backup_restore_ingest_and_generate_offers(spark, tmp_path):
    source, restored, backup, inbox = (
        tmp_path / name for name in ("a", "b", "backup", "inbox")
    )
    assert (
        run("init", source, "--tables", write_tables(tmp_path / "tables", **SMALL_SHOP))
        == 0
    )
    assert run("export", source, backup, "--format", "CSV", "--separator", ";") == 0
    assert run("init", restored) == 0
    assert run("import", restored, backup, "--format", "CSV", "--separator", ";") == 0
    reimport_args = (
        backup / "cards.csv",
        "--table",
        "cards",
        "--format",
        "CSV",
        "--separator",
        ";",
    )
    assert run("import", restored, *reimport_args) == 1

    # The second delivery references a nonexistent card; both are synthetic test data.
    deliveries = {
        "1/receipts.tsv": "6\t21\t40\t7.1.2024 9:00\t2",
        "2/receipts.csv": "7,99,1,,1",
    }
    for name, record in deliveries.items():
        (inbox / name).parent.mkdir(parents=True)
        (inbox / name).write_text(f"header\n{record}\n")
    (tmp_path / "campaign.toml").write_text(LENIENT_CAMPAIGN_CONFIG)
    options = "--campaign", tmp_path / "campaign.toml", "--output", tmp_path / "offers"
    assert run("offers", restored, "--inbox", inbox, "--separator", ",", *options) == 0
    offers = spark.read.parquet(str(tmp_path / "offers")).filter(
        "offer_type = 'average_check'"
    )
    assert_rows_equal(
        offers.drop("offer_type"), [(1, "dairy", 27, 7), (2, "dairy", 30, 29)]
    )


def test_invalid_campaign_config_fails_fast(tmp_path, capsys):
    (tmp_path / "campaign.toml").write_text("[spend]\nmethod = 3\n")
    with pytest.raises(SystemExit):
        run("offers", tmp_path / "warehouse", "--campaign", tmp_path / "campaign.toml")
    assert "Incorrect method" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_admin_commands_on_linked_tables(spark, tmp_path, capsys):
    # The signup record is synthetic test data.
    inputs = {
        "signups": [(1, "D", None, None, None)],
        "card_edits": [(1, "2024-01-01", "DELETE", 31, None)],
    }
    tables = write_tables(tmp_path / "tables", **SMALL_SHOP, **inputs)
    warehouse = tmp_path / "w"
    run("init", warehouse, "--tables", tables, "--link")
    run("enrol", warehouse, f"{tables}/signups.parquet")
    run("edit-cards", warehouse, f"{tables}/card_edits.parquet")
    run("update", warehouse, "cards", "customer_card_id = 12", "customer_id=2")
    run("delete", warehouse, "personal_information", "customer_id = 3")
    run("stream", warehouse, "customer_activity", tables)
    run("erase", warehouse, "365")
    run("unused", warehouse)
    assert f"{warehouse}/cards/" in capsys.readouterr().out
    statement = """SELECT customer_id, receipt_count
        FROM personal_information LEFT JOIN customer_activity USING (customer_id)"""
    run("sql", warehouse, statement, "--output", tmp_path / "result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [(1, 2), (2, 3), (4, None)]
    )


def test_list_shows_description_for_every_query(capsys):
    run("list")
    assert all(len(line.split()) > 4 for line in capsys.readouterr().out.splitlines())


def test_rerun_with_keep_resumes_without_duplicate_loads(spark, awkward_dir, tmp_path):
    for output in ("first", "second"):
        options = "--keep", tmp_path / "kept", "--output", tmp_path / output
        assert run("run", "import_table", awkward_dir, *options) == 0
    warehouse = Warehouse(spark, tmp_path / "kept" / "warehouse")
    assert_rows_equal(
        *(spark.read.parquet(str(tmp_path / output)) for output in ("first", "second"))
    )
    assert (
        warehouse.read("deliveries")
        .groupBy("delivery_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_example_config_matches_standard_campaign():
    example = read_campaign(Path(__file__).parents[1] / "examples" / "campaign.toml")
    for section, expected in asdict(CAMPAIGN).items():
        actual = asdict(example)[section]
        assert {name: str(value) for name, value in expected.items()} == {
            name: str(value) for name, value in actual.items()
        }


def test_refresh_corrections_and_goals(spark, tmp_path):
    tables = write_tables(tmp_path / "tables", **SMALL_SHOP)
    warehouse_dir = tmp_path / "w"
    # The deliveries are synthetic test data.
    deliveries = {
        "new/1/receipts.tsv": "6\t31\t40\t7.1.2024 9:00\t2",
        "corrected/2/store_prices.tsv": "1\t101\t7\t11",
        "corrected/2/personal_information.tsv": "3\tCe\t\t\t",
    }
    for name, record in deliveries.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"header\n{record}\n")
    run("init", warehouse_dir, "--tables", tables, "--link")
    run("stamp", warehouse_dir, "--time", "2024-02-01")
    run("correct", warehouse_dir, tmp_path / "corrected")
    run("marts", warehouse_dir, "--margin", "last_n", "--margin-size", 1)
    run("refresh", warehouse_dir, tmp_path / "new")
    run("goals", warehouse_dir)
    run("stream", warehouse_dir, "visit_goal_progress", tables)
    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows_equal(
        warehouse.read("customer_profile").select("customer_id"), [(1,), (2,), (3,)]
    )
    margins = warehouse.read("groups").select("customer_id", "group_id", "group_margin")
    assert_rows_equal(margins, [(1, 1, 3), (1, 2, 0), (2, 1, 3)])
    assert (
        not warehouse.read("personal_information")
        .filter("customer_name = 'Ce'")
        .isEmpty()
    )
    assert_rows_equal(
        warehouse.read("visit_goal_progress"),
        [(1, 6, 0, None, None), (2, 16, 0, None, None)],
    )
