"""Recommend products that a customer has not bought yet but is likely to buy.

A product's score is its buyer count at the customer's home store, multiplied by the customer's
affinity for its group relative to other customers. Within a store and group, the order is the same
for every customer, so the model stores precomputed rankings. If a customer has bought b products
from a ranking, their top n new products are among its first b + n. This avoids a cross join of
customers with the full catalogue.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.times import MICROS_PER_DAY, micros_between, timestamp_literal
from tillmark.operators.activity import (
    filter_located_receipts,
    filter_owned_cards,
    visits,
)
from tillmark.operators.purchases import PAIR_KEY, matched_lines
from tillmark.plans.joins import skew_aware_join, replicate_rows
from tillmark.plans.top import top_n
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot, Warehouse

PURCHASES_TABLE = "recommender_purchases"
RANKINGS_TABLE = "recommender_shelves"
PREFERENCES_TABLE = "recommender_tastes"

# Smoothing pseudo-counts: buyers added to every store in proportion to chain-wide popularity, and
# lines of an average customer added to every customer's history.
_CHAIN_BUYERS = 200
_AVERAGE_LINES = 60
# Days until a visit's weight decays to 1 / e when determining a customer's home store.
_HOME_STORE_DECAY_DAYS = 120

_STORE = "transaction_store_id"
# A ranking covers one group in a store, a whole store, or the whole chain. The chain-wide fallback
# guarantees a full list of recommendations.
_RANKING_KEY = ["scope", _STORE, "group_id"]
_SCORE_ORDER = "score DESC, sku_id"


def train_recommender(warehouse: Warehouse, tables: Tables, cut_off: datetime) -> None:
    """Build and store rankings and customer preferences from purchases before the cut-off."""
    history = tables.as_of(cut_off).replace(cards=filter_owned_cards(tables.cards))
    purchases = stage(
        aggregate_by(
            matched_lines(history), [*PAIR_KEY, "sku_id", _STORE], lines="count(*)"
        )
    )
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            partial(
                txn.replace, PURCHASES_TABLE, purchases.select("customer_id", "sku_id")
            ),
            lambda: txn.replace(RANKINGS_TABLE, _rank_products(purchases)),
            lambda: txn.replace(
                PREFERENCES_TABLE,
                _compute_preferences(purchases, _find_home_stores(history, cut_off)),
            ),
        )


def recommend(snapshot: Snapshot, n: int) -> DataFrame:
    """Return each customer's top ``n`` products among those only other customers have bought."""
    candidate_ranks = replicate_rows(
        snapshot.read(PREFERENCES_TABLE), "place", f"bought + {n:d}"
    )
    candidates = project(
        skew_aware_join(
            candidate_ranks,
            snapshot.read(RANKINGS_TABLE),
            [*_RANKING_KEY, "place"],
            match_nulls=True,
        ),
        *("customer_id", "sku_id"),
        score="round(liking * weight, 9)",
    )
    # A product can appear in three of a customer's rankings, so the top 3n rows contain the top n
    # distinct products.
    unpurchased = candidates.join(
        snapshot.read(PURCHASES_TABLE), ["customer_id", "sku_id"], "left_anti"
    )
    top_candidates = top_n(unpurchased, ["customer_id"], _SCORE_ORDER, 3 * n)
    deduplicated = aggregate_by(
        top_candidates, ["customer_id", "sku_id"], score="max(score)"
    )
    recommendations = top_n(
        deduplicated, ["customer_id"], _SCORE_ORDER, n, "suggestion_rank"
    )
    return recommendations.select("customer_id", "suggestion_rank", "sku_id", "score")


def _find_home_stores(history: Tables, cut_off: datetime) -> DataFrame:
    age_micros = micros_between("transaction_datetime", timestamp_literal(cut_off))
    store_weights = aggregate_by(
        visits(filter_located_receipts(history.receipts), history.cards),
        ["customer_id", _STORE],
        weight=f"round(sum(exp(-{age_micros} / {_HOME_STORE_DECAY_DAYS * MICROS_PER_DAY})), 9)",
    )
    return top_n(store_weights, ["customer_id"], f"weight DESC, {_STORE}", 1).drop(
        "weight"
    )


def _rank_products(purchases: DataFrame) -> DataFrame:
    purchase_count = max(purchases.count(), 1)
    chain_popularity = aggregate_by(
        purchases, ["sku_id"], weight=f"{_CHAIN_BUYERS} * count(*) / {purchase_count}"
    )
    store_popularity = aggregate_by(
        purchases.filter(f"{_STORE} IS NOT NULL"),
        [_STORE, "group_id", "sku_id"],
        buyers="count(*)",
    )
    store_popularity = project(
        skew_aware_join(store_popularity, chain_popularity, ["sku_id"]),
        *(
            _STORE,
            "sku_id",
            "stack(2, 'group', group_id, 'store', NULL) AS (scope, shelf_group)",
        ),
        weight="buyers + weight",
    ).withColumnRenamed("shelf_group", "group_id")
    return with_columns(
        union_by_name(
            [store_popularity, with_columns(chain_popularity, scope="'chain'")]
        ),
        place=f"row_number() OVER (PARTITION BY {', '.join(_RANKING_KEY)} ORDER BY weight DESC, sku_id)",
    )


def _compute_preferences(purchases: DataFrame, home_stores: DataFrame) -> DataFrame:
    """Compute the affinity score ``liking`` for each customer and ranking.

    ``bought`` is an upper bound on the number of products the customer has bought from the ranking.
    """
    pair_stats = aggregate_by(
        purchases, PAIR_KEY, lines="sum(lines)", bought="count(DISTINCT sku_id)"
    )
    pair_stats = with_columns(
        pair_stats, share="lines / sum(lines) OVER (PARTITION BY customer_id)"
    )
    pair_stats = stage(pair_stats.join(home_stores, "customer_id", "left"))
    customer_totals = aggregate_by(
        pair_stats, ["customer_id", _STORE], bought="sum(bought)", liking="1D"
    )
    mean_group_shares = aggregate_by(
        pair_stats,
        ["group_id"],
        usual_share=f"sum(share) / {max(customer_totals.count(), 1)}",
    )
    group_preferences = project(
        skew_aware_join(pair_stats, mean_group_shares, ["group_id"], match_nulls=True),
        *(*PAIR_KEY, _STORE, "bought"),
        scope="'group'",
        liking=f"round(1 + lines / ({_AVERAGE_LINES} * usual_share), 6)",
    )
    fallback_preferences = project(
        customer_totals,
        *("customer_id", "bought", "liking"),
        f"stack(2, 'store', {_STORE}, 'chain', NULL) AS (scope, shelf_store)",
    )
    return union_by_name(
        [
            group_preferences,
            fallback_preferences.withColumnRenamed("shelf_store", _STORE),
        ]
    )
