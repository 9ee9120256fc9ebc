"""Publish offers and campaign lists, and run the end-to-end pipeline from deliveries to offers."""

from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import project, quoted, union_by_name
from tillmark.functions.fields import TAB
from tillmark.jobs import loading, marts
from tillmark.jobs.parts import RangePartitioning, upsert
from tillmark.operators import campaigns
from tillmark.operators.cross_sell import cross_sell_offers
from tillmark.operators.experiments import assign_control_group
from tillmark.operators.group_offers import average_check_offers, visit_frequency_offers
from tillmark.operators.settlement import settle_offers
from tillmark.operators.targets import validate_period_overlap
from tillmark.session import own_scratch, run_concurrently, stage
from tillmark.sources.delimited import write_delimited
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot, Warehouse
from tillmark.terms import Campaign

CAMPAIGN_ARMS = "campaign_arms"
REWARD_LEDGER = "reward_ledger"

# Maps each offer type to its item name column and target column (NULL if it has no target).
OFFER_KINDS = {
    "average_check": ("group_name", "required_check_measure"),
    "visit_frequency": ("group_name", "required_transaction_count"),
    "cross_sell": ("sku_name", "NULL"),
}


def get_offer_table_name(offer_type: str) -> str:
    """Return the name of the warehouse table that holds published offers of the given type."""
    return f"{offer_type}_offers"


def run_offer_pipeline(
    warehouse: Warehouse,
    campaign: Campaign,
    records: DataFrame | None = None,
    separator: str = TAB,
    initial: Tables | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Load deliveries, rebuild the marts, then publish and return offers of all three types.

    ``initial`` seeds any missing base tables. Each step is a single commit, and a rerun skips
    the loads and the rebuild if they have already completed.
    """
    loading.create_tables(warehouse, initial)
    if records is not None:
        loading.import_deliveries(warehouse, records, separator)
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        # Validate the only data-dependent argument before the expensive mart rebuild.
        tables = change.base_tables()
        validate_period_overlap(tables, campaign.spend)
        required_marts = (
            [*marts.MARTS, marts.CORRECTED_GROUPS] if corrected else marts.MARTS
        )
        marts.write_stale_marts(change, required_marts)
    publish_offers(warehouse, campaign, corrected, tables)
    return read_published_offers(warehouse.snapshot())


def publish_offers(
    warehouse: Warehouse,
    campaign: Campaign,
    corrected: bool = False,
    tables: Tables | None = None,
) -> None:
    """Atomically rebuild the three offer tables from the stored marts and base tables."""
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        tables = tables or change.base_tables()
        profile_df = change.read(marts.PROFILE)
        groups_df = change.read(marts.CORRECTED_GROUPS if corrected else marts.GROUPS)
        builders = {
            "average_check": partial(
                average_check_offers, tables, groups_df, campaign.spend, campaign.group
            ),
            "visit_frequency": partial(
                visit_frequency_offers,
                tables,
                profile_df,
                groups_df,
                campaign.visits,
                campaign.group,
            ),
            "cross_sell": partial(
                cross_sell_offers, tables, profile_df, groups_df, campaign.cross_sell
            ),
        }

        def publish(offer_type: str) -> None:
            change.replace(
                get_offer_table_name(offer_type),
                builders[offer_type](corrected=corrected),
            )

        run_concurrently(
            warehouse.spark, *(partial(publish, offer_type) for offer_type in builders)
        )


def read_published_offers(snapshot: Snapshot) -> DataFrame:
    """Union the three offer tables under a common schema."""
    return union_by_name(
        project(
            snapshot.read(get_offer_table_name(offer_type)),
            offer_type=quoted(offer_type),
            customer_id="customer_id",
            item_name=item_column,
            target=f"CAST({target_expr} AS double)",
            offer_discount_depth="offer_discount_depth",
        )
        for offer_type, (item_column, target_expr) in OFFER_KINDS.items()
    )


def write_contact_list(
    offers: dict[str, DataFrame],
    customers_df: DataFrame,
    output_dir: str,
    file_format: str = "CSV",
    separator: str = ",",
) -> DataFrame:
    """Write the contact list partitioned by channel, and return it.

    ``offers`` maps offer types to their DataFrames, highest priority first.
    """
    normalized_offers = {
        offer_type: df.withColumnRenamed(OFFER_KINDS[offer_type][0], "item_name")
        for offer_type, df in offers.items()
    }
    contacts_df = stage(campaigns.build_contact_list(normalized_offers, customers_df))
    write_delimited(
        contacts_df, output_dir, file_format, separator, partition_by=["channel"]
    )
    return contacts_df


def assign_arms(
    warehouse: Warehouse,
    offers_df: DataFrame,
    profile_df: DataFrame,
    control_percent: int,
    seed: int,
) -> DataFrame:
    """Sample the control group for a group offer and store the assignments for later evaluation."""
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        return change.replace(
            CAMPAIGN_ARMS,
            assign_control_group(offers_df, profile_df, control_percent, seed),
        )


def settle_campaigns(
    warehouse: Warehouse, issued_offers_df: DataFrame, tables: Tables | None = None
) -> DataFrame:
    """Settle the campaigns in ``issued_offers_df`` and return the full reward ledger.

    Idempotent: a campaign's ledger rows are overwritten, so reruns never credit a reward twice.
    """
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        rewards_df = settle_offers(issued_offers_df, tables or change.base_tables())
        upsert(
            change,
            REWARD_LEDGER,
            rewards_df,
            ["campaign_id"],
            issued_offers_df,
            RangePartitioning("campaign_id"),
        )
    return warehouse.read(REWARD_LEDGER)
