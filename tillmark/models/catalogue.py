"""Predict each product's group from the words in its name."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, quoted, aggregate_by
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.top import top_n
from tillmark.sources.tables import Tables

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def suggest_groups(tables: Tables) -> DataFrame:
    """Return each SKU with its receipt line count and the group predicted from its name.

    Each word votes for a group with the squared share of its products that belong to that group,
    so discriminative words outweigh common ones. Each SKU is subtracted from the counts before it
    is scored, which is equivalent to leave-one-out training and can expose misclassified products.
    A SKU with no informative words falls back to the largest group.
    """
    products = tables.product_grid
    words_expr = (
        f"regexp_extract_all(lower(upper(sku_name)), {quoted(_WORD_PATTERN)}, 0)"
    )
    sku_words = project(
        products, "sku_id", "group_id", word=f"explode(array_distinct({words_expr}))"
    )
    word_counts = aggregate_by(
        sku_words.filter("group_id IS NOT NULL"), ["word", "group_id"], skus="count(*)"
    )
    word_counts = project(
        word_counts,
        "word",
        "skus",
        candidate="group_id",
        all_skus="sum(skus) OVER (PARTITION BY word)",
    )
    votes = with_columns(
        skew_aware_join(sku_words, word_counts, ["word"]),
        share="(skus - int(group_id <=> candidate)) / (all_skus - int(group_id IS NOT NULL) + 1)",
    )
    scores = aggregate_by(
        votes.filter("share > 0"),
        ["sku_id", "candidate"],
        score="round(sum(share * share), 9)",
    )
    top_candidates = top_n(scores, ["sku_id"], "score DESC, candidate", 1)
    line_counts = aggregate_by(tables.receipt_lines, ["sku_id"], lines="count(*)")
    return project(
        products.join(top_candidates, "sku_id", "left").join(
            line_counts, "sku_id", "left"
        ),
        "sku_id",
        "group_id",
        line_count="coalesce(lines, 0)",
        predicted_group_id=f"coalesce(candidate, {_leave_one_out_top_group(products)})",
    )


def _leave_one_out_top_group(products: DataFrame) -> str:
    group_sizes = products.filter("group_id IS NOT NULL").groupBy("group_id").count()
    top_groups = group_sizes.orderBy(
        ["count", "group_id"], ascending=[False, True]
    ).take(2)
    if len(top_groups) < 2:
        return f"{top_groups[0].group_id}L" if top_groups else "NULL"
    (first_id, first_size), (second_id, second_size) = top_groups
    stays_largest = (first_size - 1, -first_id) > (second_size, -second_id)
    return f"IF(group_id <=> {first_id}, {first_id if stays_largest else second_id}L, {first_id}L)"
