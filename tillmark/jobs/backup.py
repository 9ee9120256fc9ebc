"""Back up the base tables as delimited text. Marts are excluded because they can be rebuilt."""

from functools import partial

from pyspark.sql import SparkSession

from tillmark.functions.fields import TAB
from tillmark.schemas import BASE_TABLES
from tillmark.session import run_concurrently
from tillmark.sources.delimited import (
    read_export,
    list_superseded_versions,
    table_path,
    write_delimited,
)
from tillmark.sources.tables import Tables


def export_table(
    tables: Tables, table: str, table_dir: str, file_format: str, separator: str = TAB
) -> str:
    """Export one table for lossless re-import and return the directory containing its files."""
    df = tables[table].select(*BASE_TABLES[table].columns)
    return write_delimited(df, table_dir, file_format, separator)


def export_tables(
    tables: Tables, directory: str, file_format: str, separator: str = TAB
) -> list[str]:
    """Export every base table as ``<directory>/<table>.<format>``.

    Returns the directories of superseded exports, which a retention job can now delete.
    """
    spark = tables.receipts.sparkSession

    def back_up_table(table: str) -> list[str]:
        table_dir = table_path(directory, table, file_format)
        export_table(tables, table, table_dir, file_format, separator)
        return list_superseded_versions(spark, table_dir)

    superseded_paths = run_concurrently(
        spark, *(partial(back_up_table, name) for name in BASE_TABLES)
    )
    return [path for paths in superseded_paths for path in paths]


def read_backup(
    spark: SparkSession, directory: str, file_format: str, separator: str = TAB
) -> Tables:
    """Read the base tables from a backup directory written by ``export_tables``."""

    def read_table(table: str):
        table_dir = table_path(directory, table, file_format)
        return read_export(spark, table, table_dir, file_format, separator)

    return Tables(read_table)
