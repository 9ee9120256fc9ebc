"""Bit-pack small integer columns into one bigint to reduce shuffle size.

Each shuffled column takes eight bytes, and still takes at least four after compression if its value
differs from the previous row's. Packed columns share that overhead. Packing is lossless: a row with
a null, negative or oversized value falls back to storing its values in an array.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project


@dataclass(frozen=True)
class Word:
    """Bit layout of the packed column ``name``.

    ``bits`` maps each bigint source column to its bit width, up to 64 bits in total. List columns
    that are mostly zero first for the best compression. A column in ``units`` is divided by its
    unit: the quotient is packed and the remainder stays in the original column.
    """

    name: str
    bits: Mapping[str, int]
    units: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if sum(self.bits.values()) > 64:
            raise ValueError(f"The columns of {self.name} take more than 64 bits")

    @property
    def overflow(self) -> str:
        """Name of the fallback array column for rows that cannot be packed."""
        return f"{self.name}_overflow"

    @property
    def shifts(self) -> dict[str, int]:
        """Bit offset of each column. The last column occupies the most significant bits."""
        widths = self.bits.values()
        return dict(zip(self.bits, accumulate(widths, initial=64 - sum(widths))))


def pack_columns(df: DataFrame, *words: Word) -> DataFrame:
    """Replace source columns with packed words, placed just before the passthrough columns."""
    residual_exprs, packed_exprs = {}, {}
    for word in words:
        value_exprs = {
            c: f"({c} DIV {word.units[c]})" if c in word.units else c for c in word.bits
        }
        in_range = " AND ".join(
            f"shiftright({value_exprs[c]}, {n}) = 0" for c, n in word.bits.items()
        )
        word_expr = " | ".join(
            f"shiftleft({value_exprs[c]}, {n})" for c, n in word.shifts.items()
        )
        residual_exprs |= {
            column: f"{column} % {unit}" for column, unit in word.units.items()
        }
        residual_exprs[word.overflow] = (
            f"IF({in_range}, NULL, array({', '.join(value_exprs.values())}))"
        )
        packed_exprs[word.name] = f"IF({in_range}, {word_expr}, 0)"
    passthrough_columns = [
        c for c in df.columns if not any(c in word.bits for word in words)
    ]
    return project(
        df,
        **residual_exprs,
        **packed_exprs,
        **{column: column for column in passthrough_columns},
    )


def unpack_columns(df: DataFrame, *words: Word) -> DataFrame:
    """Restore the columns packed by ``pack_columns``. Column order is not preserved."""
    value_exprs = {}
    for word in words:
        for index, (column, shift) in enumerate(word.shifts.items()):
            bit_field = (
                f"shiftright({word.name}, {shift}) & {2 ** word.bits[column] - 1}"
            )
            value_exprs[column] = (
                f"IF({word.overflow} IS NULL, {bit_field}, {word.overflow}[{index}])"
            )
        for column, unit in word.units.items():
            value_exprs[column] += f" * {unit} + {column}"
    return with_columns(df, **value_exprs).drop(
        *(c for word in words for c in (word.name, word.overflow))
    )
