"""Delimited exports round-trip losslessly, and file imports behave like record deliveries."""

import csv
import itertools
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_rows_equal,
    new_session_with_conf,
    make_tables,
    collect_tuples,
)
from tillmark.jobs import backup, loading
from tillmark.schemas import BASE_TABLES
from tillmark.sources import delimited
from tillmark.sources.tables import Tables

TEXT_STRATEGY = st.none() | st.text(
    alphabet="ab\",\t;\\ \r\n#'Ж\U0001f600﻿\x85\x00", max_size=6
)


def read_data_lines(export_dir: str) -> list[str]:
    texts = [
        path.read_bytes().decode() for path in sorted(Path(export_dir).glob("part-*"))
    ]
    return [line for text in texts for line in text.split("\n")[1:-1]]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=150, max_size=300), st.sampled_from(",\t;"))
@example(
    [
        "",
        None,
        "NULL",
        " ",
        "\r",
        "a\r",
        "\r\n",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "\x00",
    ],
    ",",
)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts, separator):
    base_dir = tmp_path_factory.mktemp("texts")
    rows = [(n, "name", text, text, text) for n, text in enumerate(texts)]
    tables = make_tables(spark, base_dir, personal_information=rows)
    export_args = "personal_information", str(base_dir / "export"), "CSV", separator
    backup.export_table(tables, *export_args)
    assert_rows_equal(delimited.read_export(spark, *export_args), rows)


@pytest.mark.parametrize("separator", [",", "\\"])
def test_export_round_trips_short_special_character_sequences(
    spark, tmp_path, separator
):
    alphabet = 'a",\\ \r\n\x00'
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(n, text, 1) for n, text in enumerate(texts)]
    export_args = "product_grid", str(tmp_path / "export"), "CSV", separator
    backup.export_table(make_tables(spark, tmp_path, product_grid=rows), *export_args)
    assert_rows_equal(delimited.read_export(spark, *export_args), rows)


def test_backup_restores_all_tables_and_writes_header_per_file(
    spark, awkward_dir, tmp_path
):
    small_split_session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    )
    tables = Tables.from_folder(small_split_session, awkward_dir)
    backup.export_tables(tables, str(tmp_path), "TSV", ",")
    restored = backup.read_backup(small_split_session, str(tmp_path), "TSV")
    for name, schema in BASE_TABLES.items():
        assert_rows_equal(restored[name], tables[name])
        for path in (tmp_path / f"{name}.tsv").rglob("part-*"):
            with path.open(newline="", encoding="utf-8") as file:
                assert next(csv.reader(file, delimiter="\t")) == list(schema.columns)


def test_export_serializes_values_in_expected_format(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path,
        sku_groups=[(1, None), (2, ""), (3, 'a "b"'), (4, "a,b"), (5, " a\\ ")],
        receipt_lines=[(1, None, "0.000000001", -1, 0, None)],
        analysis_dates=[("2025-01-03 06:18:07.25",), (None,)],
    )
    expected = {
        "sku_groups": ["1,", '2,""', '3,"a ""b"""', '4,"a,b"', "5, a\\ "],
        "receipt_lines": ["1,,0.000000001,-1.00,0.00,"],
        "analysis_dates": ["03.01.2025 06:18:07.25", ""],
    }
    for table, lines in expected.items():
        export_dir = backup.export_table(tables, table, tmp_path / table, "CSV", ",")
        assert read_data_lines(export_dir) == lines


def test_only_completed_export_supersedes_previous_version(spark, tmp_path):
    export_dir = tmp_path / "cards.tsv"
    for card in (1, 2):
        tables = make_tables(spark, tmp_path / str(card), cards=[(card, None)])
        backup.export_table(tables, "cards", export_dir, "TSV")
    (export_dir / "edition-000003").mkdir()
    (export_dir / "edition-000003" / "part-0.csv").write_text(
        "customer_card_id\tcustomer_id\n3\t\n"
    )
    assert_rows_equal(
        delimited.read_export(spark, "cards", export_dir, "TSV"), [(2, None)]
    )
    assert [
        Path(path).name
        for path in delimited.list_superseded_versions(spark, export_dir)
    ] == ["edition-000001"]


def test_second_backup_returns_superseded_directories(spark, tmp_path):
    tables = make_tables(spark, tmp_path / "tables")
    backup_dir = str(tmp_path / "backup")
    assert backup.export_tables(tables, backup_dir, "TSV") == []
    superseded = [
        Path(path).parts[-2:]
        for path in backup.export_tables(tables, backup_dir, "TSV")
    ]
    assert superseded == [(f"{name}.tsv", "edition-000001") for name in BASE_TABLES]


def test_read_export_raises_on_malformed_record(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "cards.csv").write_text("customer_card_id,customer_id\n1,x\n")
    with pytest.raises(PySparkException, match="Malformed cards record: 1,x"):
        delimited.read_export(
            spark, "cards", tmp_path / "cards.csv", "CSV", ","
        ).collect()


def test_record_numbering_handles_splits_embedded_newlines_and_crlf(spark, tmp_path):
    multiline = [f'{n},"row\r\n""{n}""\n"' for n in range(60)]
    records = ["group_id,group_name", *multiline, "", "60,last"]
    (tmp_path / "groups.csv").write_bytes("\r\n".join(records).encode())
    small_split_session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "100"}
    )
    records_df = delimited.read_file(
        small_split_session, "sku_groups", tmp_path / "groups.csv", "CSV", ","
    )
    actual = collect_tuples(
        records_df.orderBy("record_id").select("line_no", "record_text")
    )
    assert actual == list(enumerate(records, start=1))


@pytest.mark.parametrize(
    "first, second",
    [
        ('2,5" pipe', "5,fine"),
        ('2,5" pipe', '5,pipe of 7"'),
        ('2,"unclosed', '5,"again'),
    ],
)
def test_unbalanced_quote_quarantines_only_affected_record(
    warehouse, tmp_path, first, second
):
    # The malformed records are synthetic test data.
    records = [
        "id,name",
        '1,"a\nb"',
        first,
        "3,plain",
        '4,"c\n""d""\ne"',
        second,
        '6,"f\n"',
    ]
    (tmp_path / "groups.csv").write_text("\n".join(records))
    loading.create_tables(warehouse, names=["sku_groups"])
    loading.import_file(warehouse, "sku_groups", tmp_path / "groups.csv", "CSV", ",")
    quarantined_df = warehouse.read(loading.QUARANTINE).select("line_no", "record_text")
    assert_rows_equal(
        quarantined_df,
        [(n, text) for n, text in [(3, first), (6, second)] if '"' in text],
    )


def test_quotes_beyond_max_record_lines_do_not_merge_lines(spark, tmp_path):
    lines = [
        "id,name",
        '1,"open',
        *["2,plain"] * delimited.MAX_RECORD_LINES,
        '3,closed"',
    ]
    (tmp_path / "groups.csv").write_text("\n".join(lines))
    records_df = delimited.read_file(
        spark, "sku_groups", tmp_path / "groups.csv", "CSV", ","
    )
    assert records_df.count() == len(lines)


def test_file_import_is_atomic(warehouse, tmp_path):
    # The invalid records are synthetic test data.
    cases = {
        'id;name\n1;"two\nlines"\n2;\n': True,
        "id;name\n3;new\n2;again\n": False,
        'id;name\n4;"unclosed\n5;fine\n': False,
    }
    loading.create_tables(warehouse, names=["sku_groups"])
    for index, (text, accepted) in enumerate(cases.items()):
        path = tmp_path / f"{index}.csv"
        path.write_text(text)
        assert (
            loading.import_file(warehouse, "sku_groups", path, "CSV", ";") is accepted
        )
    assert_rows_equal(warehouse.read("sku_groups"), [(1, "two\nlines"), (2, None)])
    quarantined_df = warehouse.read(loading.QUARANTINE).select(
        "line_no", "reason", "record_text"
    )
    assert_rows_equal(
        quarantined_df,
        [(3, "duplicate_key", "2;again"), (2, "bad_shape", '4;"unclosed')],
    )
