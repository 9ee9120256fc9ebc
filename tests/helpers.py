"""Helpers for building test inputs and comparing results with expected rows or reference SQL."""

import itertools
import math
import re
from collections import Counter
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillmark.jobs.parts import (
    CUSTOMERS_PER_PARTITION,
    DAYS_PER_PARTITION,
    RECEIPTS_PER_PARTITION,
)
from tillmark.operators.purchases import BROADCAST_PRICES, RECEIPTS_PER_LANE
from tillmark.plans.ordered import HOT_KEY_ROWS_CONF
from tillmark.queries.definitions import build_sql_definition
from tillmark.schemas import ALL_TABLES, ID, MONEY, QUANTITY, TEXT, TIME
from tillmark.session import apply_default_settings
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot, Transaction

ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    MONEY: pa.decimal128(12, 2),
    QUANTITY: pa.decimal128(18, 9),
    TIME: pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Forces small inputs through the large-scale code paths, in a time zone with DST.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "40",
    CUSTOMERS_PER_PARTITION: "16",
    RECEIPTS_PER_PARTITION: "400",
    DAYS_PER_PARTITION: "90",
    BROADCAST_PRICES: "0",
    RECEIPTS_PER_LANE: "100",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


def new_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create an isolated session so that ``conf`` does not leak into other tests."""
    session = apply_default_settings(spark.newSession())
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def stop_at_write(table: str, after: int = 0):
    """Interrupt a job right after a write to ``table``, ignoring the first ``after`` writes."""
    original_write = Transaction._write
    write_counter = itertools.count()

    def write_and_interrupt(transaction, name, *args, **kwargs):
        result = original_write(transaction, name, *args, **kwargs)
        if name == table and next(write_counter) >= after:
            raise InterruptedError(f"stopped after writing {table}")
        return result

    with patch.object(Transaction, "_write", write_and_interrupt):
        yield


@contextmanager
def written_plans(with_shuffles: bool = False):
    """Capture the physical plan of every Parquet write, including staging, within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df, with_shuffles))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def rows_opened():
    """Count, per table, the rows in the input files of every warehouse read within the context."""
    original_read = Snapshot.read
    row_counts = Counter()

    def read_and_count(snapshot, name, *args):
        df = original_read(snapshot, name, *args)
        paths = (file.removeprefix("file://") for file in df.inputFiles())
        row_counts[name] += sum(pq.read_metadata(path).num_rows for path in paths)
        return df

    with patch.object(Snapshot, "read", read_and_count):
        yield row_counts


def _cast_value(value, dtype):
    if value is None or dtype in (ID, TEXT):
        return value
    if dtype == TIME:
        return datetime.fromisoformat(str(value))
    return Decimal(str(value))


def write_table(path: Path, table: str, rows) -> None:
    """Write tuples to a Parquet file. Decimals may be plain numbers and timestamps ISO strings."""
    columns = {
        column: pa.array(
            [_cast_value(row[index], dtype) for row in rows], ARROW_TYPES[dtype]
        )
        for index, (column, dtype) in enumerate(ALL_TABLES[table].columns.items())
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **rows) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table in ALL_TABLES:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def make_tables(spark: SparkSession, data_dir: Path, **rows) -> Tables:
    return Tables.from_folder(spark, write_tables(data_dir, **rows))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def get_reference_rows(name: str, data_dir) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows as dicts."""
    connection = connect_duckdb(data_dir)
    result = connection.sql(build_sql_definition(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_reference_tuples(name: str, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in get_reference_rows(name, data_dir)]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual, expected = (
        collect_tuples(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    unexpected = list((Counter(actual) - Counter(expected)).elements())
    missing = list((Counter(expected) - Counter(actual)).elements())
    float_indices = {
        i
        for row in unexpected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        hashes = [hash(value) for i, value in enumerate(row) if i not in float_indices]
        return hashes, [
            math.inf if row[i] is None else float(row[i]) for i in sorted(float_indices)
        ]

    def is_close(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    unexpected.sort(key=sort_key)
    missing.sort(key=sort_key)
    assert len(actual) == len(
        expected
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference(
    name: str, data_dir, columns: list[tuple[str, str]], rows
) -> None:
    """Assert that column names, types and rows match the named reference SQL query."""
    connection = connect_duckdb(data_dir)
    result = connection.sql(build_sql_definition(name))
    dtypes = [str(dtype).lower() for dtype in result.types]
    assert columns == [
        (c, SPARK_TYPE_NAMES.get(dtype, dtype))
        for c, dtype in zip(result.columns, dtypes)
    ]
    assert_rows_equal(rows, result.fetchall())


def get_physical_plan(df: DataFrame, with_shuffles: bool = False) -> str:
    execution = df._jdf.queryExecution()
    return (
        execution.executedPlan() if with_shuffles else execution.sparkPlan()
    ).toString()


def assert_scalable(plan: str) -> None:
    """Reject Cartesian or nested loop joins, unpartitioned windows and row-wise Python UDFs."""
    unpartitioned_window = (
        r"windowspecdefinition\(([^,]+ (ASC|DESC) |specifiedwindowframe)"
    )
    match = re.search(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{unpartitioned_window}", plan
    )
    assert not match, plan[match.start() : match.end() + 300]
