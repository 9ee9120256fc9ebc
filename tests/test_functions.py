"""Test scalar functions against Python's exact arithmetic and hand-written cases."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.helpers import new_session_with_conf, collect_tuples
from tillmark.functions import exact, fields, times
from tillmark.functions.columns import project, quoted
from tillmark.functions.contacts import normalize_email, normalize_phone
from tillmark.schemas import ID, MONEY, QUANTITY, TIME


def evaluate_expression(spark, expression: str, inputs: list[str]) -> list:
    """Evaluate a SQL expression for each input string, bound to column ``x``."""
    input_df = spark.sql(
        f"SELECT explode(array({', '.join(map(quoted, inputs))})) AS x"
    )
    return [row[0] for row in input_df.selectExpr(expression).collect()]


def test_ratios_are_compared_ranked_and_rounded_exactly(spark):
    rng = random.Random(0)
    pairs = [(n, d) for n in range(-10, 11) for d in (-10, -4, 0, 1, 2, 4, 10)]
    pairs += [(9 * 10**17 + offset, 10**18) for offset in (-1, 0, 1)]
    pairs += [
        (rng.randrange(-(2**62), 2**62), rng.randrange(1, 10**9)) for _ in range(200)
    ]
    result_df = project(
        spark.createDataFrame(pairs, "n long, d long"),
        *("n", "d"),
        below=exact.compare_ratio("n", "d", "<", 0.9),
        at_most=exact.compare_ratio("n", "d", "<=", 0.9),
        rounded=exact.rounded_quotient("n", "d"),
        key=exact.ratio_sort_key("n", "d"),
    )
    sort_keys = {}
    for n, d, below, at_most, rounded, key in result_df.collect():
        if d == 0:
            assert below is at_most is rounded is key is None
            continue
        ratio = Fraction(n, d)
        assert (below, at_most) == (ratio < Fraction(9, 10), ratio <= Fraction(9, 10))
        if d > 0:
            assert rounded == (1 if n > 0 else -1) * math.floor(
                abs(ratio) + Fraction(1, 2)
            )
        assert sort_keys.setdefault(ratio, key) == key
    assert [sort_keys[ratio] for ratio in sorted(sort_keys)] == sorted(
        set(sort_keys.values())
    )


def test_rounded_quotient_returns_null_on_bigint_overflow(spark):
    quotient = exact.rounded_quotient(exact.exact_product(10**18, 100), "1")
    assert collect_tuples(spark.sql(f"SELECT {quotient}")) == [(None,)]


def test_timestamps_ignore_daylight_saving(spark):
    berlin_session = new_session_with_conf(
        spark, {"spark.sql.session.timeZone": "Europe/Berlin"}
    )
    before_gap, in_gap = (
        times.timestamp_literal(datetime(2024, 3, 31, hour, 30)) for hour in (1, 2)
    )
    result_df = berlin_session.sql(
        f"SELECT {times.micros_between(before_gap, in_gap)}, {fields.format_value(in_gap, TIME)}"
    )
    assert collect_tuples(result_df) == [(3_600_000_000, "31.03.2024 02:30:00")]


PARSE_CASES = {
    ID: {" +007 ": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    | dict.fromkeys([str(2**63), "1.0", "1e3", "", " ", "1\n", "\t1", "١"]),
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: 1,
        " 3": 3,
    }
    | dict.fromkeys(["9999999999.995", "1,5", "1.", ".5", "NaN", "1 000"]),
    QUANTITY: {"0.0000000005": Decimal("1e-9"), "1000000000": None},
    TIME: {
        "03.01.2025 6:18:07": datetime(2025, 1, 3, 6, 18, 7),
        " 3.1.2025 6:18 ": datetime(2025, 1, 3, 6, 18),
        "2024.02.29 06:18:07.25": datetime(2024, 2, 29, 6, 18, 7, 250_000),
    }
    | dict.fromkeys(
        ["29.02.2025 1:00", "1.1.2025 24:00", "1.1.2025 1:00:60", "1.1.25 1:00"]
    )
    | dict.fromkeys(
        ["1.1.2025", "2025-01-03 06:18", "1.1.2025 1:00:00.1234567", "1.1.0000 1:00"]
    ),
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_only_supported_formats_are_parsed(spark, kind):
    texts = list(PARSE_CASES[kind])
    values = evaluate_expression(spark, fields.parse_value("x", kind), texts)
    assert dict(zip(texts, values)) == PARSE_CASES[kind]


@pytest.mark.parametrize("separator", [",", "\t", "|", "\\", "'", "]"])
def test_records_are_split_strictly(spark, separator):
    cases = {
        "": [None],
        "a;; b ": ["a", None, " b "],
        '"";"x;""y""\n";': ["", 'x;"y"\n'.replace(";", separator), None],
        '"' + '""n' * 20_000 + '"': ['"n' * 20_000],
        **dict.fromkeys(['"open;b', 'a"b', '"a"b', ' "a"', '"a"\n']),
    }
    split_expr = f"transform({fields.split_record('x', separator)}, raw -> {fields.unquote_field('raw')})"
    records = [record.replace(";", separator) for record in cases]
    assert evaluate_expression(spark, split_expr, records) == list(cases.values())


def test_separator_is_tab_by_default_and_always_for_tsv():
    assert (
        fields.resolve_separator("CSV") == fields.resolve_separator("TSV", ",") == "\t"
    )
    assert fields.resolve_separator("CSV", ";") == ";"
    with pytest.raises(ValueError):
        fields.resolve_separator("CSV", '"')


def test_contact_normalization_is_ascii_only(spark):
    # The email address and phone number are synthetic test data.
    assert evaluate_expression(spark, normalize_email("x"), [" ÉVa@X.test\t "]) == [
        "Éva@x.test\t"
    ]
    assert evaluate_expression(spark, normalize_phone("x"), ["+9 (99) 12-٣"]) == [
        "99912"
    ]
