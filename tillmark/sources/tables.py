"""Access to the eight base tables by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.times import truncate_to_day, timestamp_literal
from tillmark.plans.joins import filter_by_lower_bound
from tillmark.schemas import ALL_TABLES, get_base_schema
from tillmark.session import scale_shuffle_partitions
from tillmark.sources import files


def parquet_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under ``folder``."""
    return files.join(folder, f"{table}.parquet")


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder`` with its declared schema."""
    path = parquet_path(folder, table)
    scale_shuffle_partitions(spark, path)
    return spark.read.schema(ALL_TABLES[table].ddl).parquet(path)


class _LazyTable:
    """Descriptor that lazily loads the base table matching its attribute name."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, tables: Tables, owner: type) -> DataFrame:
        return self if tables is None else tables[self._name]


class Tables:
    """The base tables, each loaded lazily on first access."""

    personal_information = _LazyTable()
    sku_groups = _LazyTable()
    cards = _LazyTable()
    product_grid = _LazyTable()
    store_prices = _LazyTable()
    receipts = _LazyTable()
    receipt_lines = _LazyTable()
    analysis_dates = _LazyTable()

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Load tables from a folder containing a ``<table>.parquet`` for each."""
        return cls(lambda name: read_parquet(spark, folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(get_base_schema(name).name)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def as_of(self, cutoff: datetime) -> Tables:
        """Return a copy for replay, with ``cutoff`` as the analysis time and only earlier receipts."""
        analysis_dates = self.receipts.sparkSession.sql(
            f"SELECT {timestamp_literal(cutoff)} AS analysis_formation"
        )
        earlier_receipts = self.receipts.filter(
            f"transaction_datetime < {timestamp_literal(cutoff)}"
        )
        return self.replace(receipts=earlier_receipts, analysis_dates=analysis_dates)

    def since(self, start: date | datetime | None) -> Tables:
        """Return a copy with only receipts at or after ``start``, or no receipts if it is ``None``.

        Receipt lines have no timestamp, but IDs follow arrival order, so an ID filter prunes most
        older lines.
        """
        recent_receipts = self.receipts.filter(
            f"transaction_datetime >= {timestamp_literal(start)}"
        )
        lines = filter_by_lower_bound(
            self.receipt_lines, "transaction_id", recent_receipts
        )
        return self.replace(receipts=recent_receipts, receipt_lines=lines)

    @cached_property
    def analysis_time(self) -> datetime | None:
        """The reference time of the analysis: the earliest ``analysis_formation``, if any."""
        return self.analysis_dates.selectExpr("min(analysis_formation)").first()[0]

    @cached_property
    def receipt_days(self) -> tuple[date | None, date | None]:
        """The earliest and latest receipt dates, both ``None`` if no receipt has a timestamp."""
        date_bounds = (
            truncate_to_day(f"{agg}(transaction_datetime)") for agg in ("min", "max")
        )
        return tuple(self.receipts.selectExpr(*date_bounds).first())
