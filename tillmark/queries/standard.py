"""Standard campaign parameters and setup helpers shared by the predefined queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs.loading import create_tables, create_external_tables
from tillmark.jobs.marts import rebuild_marts
from tillmark.operators.groups import groups_without_stability
from tillmark.session import scratch_folder, stage, apply_default_settings
from tillmark.sources import files
from tillmark.sources.tables import Tables, read_parquet
from tillmark.sources.warehouse import Snapshot, Warehouse
from tillmark.terms import (
    BY_LATEST_RECEIPTS,
    BY_PERIOD,
    Campaign,
    CrossSellLimits,
    GroupLimits,
    SpendTarget,
    VisitTarget,
)

PERIOD_TARGET = SpendTarget(
    BY_PERIOD, k=1.15, first=date(2024, 1, 1), last=date(2024, 12, 28)
)
LATEST_TARGET = SpendTarget(BY_LATEST_RECEIPTS, k=1.15, n=10)
VISIT_TARGET = VisitTarget(first=datetime(2025, 1, 6), last=datetime(2025, 2, 3), add=2)
GROUP_THRESHOLDS = GroupLimits(max_churn=3, max_discount_share=70, margin_share=30)
CROSS_SELL_THRESHOLDS = CrossSellLimits(
    n_groups=3, max_churn=3, max_stability=0.9, max_sku_share=5, margin_share=30
)
# Purchase shares tend to be higher than catalogue shares, so max_sku_share is higher here.
CORRECTED_CROSS_SELL_THRESHOLDS = CrossSellLimits(
    n_groups=3, max_churn=3, max_stability=0.9, max_sku_share=20, margin_share=30
)
CAMPAIGN = Campaign(
    PERIOD_TARGET, VISIT_TARGET, GROUP_THRESHOLDS, CROSS_SELL_THRESHOLDS
)

# The last full quarter, used to backtest offers and evaluate predictions.
QUARTER_START = datetime(2024, 10, 1)
QUARTER_END = datetime(2025, 1, 1)

# Field delimiter of the CSV files that stores deliver.
CSV_SEPARATOR = ","

# Session config key for the folder where a single run persists its output and resumes from.
RUN_FOLDER_CONF = "spark.tillmark.runFolder"


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the base tables in ``data_dir``."""
    return Tables.from_folder(apply_default_settings(spark), data_dir)


def read_raw_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table: import records, signups, card edits or issued offers."""
    return read_parquet(apply_default_settings(spark), data_dir, table)


def run_folder(spark: SparkSession, name: str) -> str:
    """Return an output path under the ``RUN_FOLDER_CONF`` folder, or in scratch space if unset."""
    return files.join(
        spark.conf.get(RUN_FOLDER_CONF, None) or scratch_folder(spark), name
    )


def run_warehouse(spark: SparkSession) -> Warehouse:
    """Return the warehouse that holds the current run's tables."""
    return Warehouse(apply_default_settings(spark), run_folder(spark, "warehouse"))


def prepare_warehouse(
    spark: SparkSession, data_dir: str, copied: Sequence[str] = ()
) -> Warehouse:
    """Load the ``copied`` base tables into the run's warehouse and register the rest as external."""
    warehouse = run_warehouse(spark)
    create_tables(warehouse, open_tables(spark, data_dir), copied)
    create_external_tables(warehouse, data_dir)
    return warehouse


def materialise_marts(
    spark: SparkSession, data_dir: str, *mart_names: str
) -> tuple[Tables, Snapshot]:
    """Rebuild and write the given marts, returning the base tables and the resulting snapshot."""
    tables = open_tables(spark, data_dir)
    return tables, rebuild_marts(run_warehouse(spark), mart_names, tables=tables)


def groups_for_offers(tables: Tables, corrected: bool = False) -> DataFrame:
    """Stage the groups mart metrics needed for group offers to avoid recomputing them."""
    return stage(groups_without_stability(tables, corrected))
