"""Skew-resistant top-N per key that avoids shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns
from tillmark.session import shuffle_width

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    rows: DataFrame, keys: Sequence[str], order: str, n: int, place: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows per key, sorted by the SQL ``ORDER BY`` list in ``order``.

    Spark's window group limit keeps only ``n`` rows per key in each input partition before the
    shuffle. It does not apply to a large ``n``, so rows are then prefiltered per salted key instead.
    If given, ``place`` names an output column for the 1-based row number.
    """
    spark = rows.sparkSession
    if n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted = with_columns(rows, _salt=f"pmod(xxhash64(*), {shuffle_width(spark)})")
        rows = _top_n_per_key(salted, [*keys, "_salt"], order, n).drop(
            "_salt", "_place"
        )
    top_rows = _top_n_per_key(rows, keys, order, n)
    return (
        top_rows.withColumnRenamed("_place", place)
        if place
        else top_rows.drop("_place")
    )


def _top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return with_columns(rows, _place=row_number_expr).filter(f"_place <= {n:d}")
