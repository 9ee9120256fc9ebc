"""Lossless CSV and TSV exports, and ingestion of delivered files as raw records.

Deliveries are read as lines of text. Spark's CSV reader skips the blank lines that represent
all-null rows, provides no line numbers for reporting errors to the sender, and cannot split a file
across tasks if it may contain quoted line breaks.
"""

import logging
import posixpath
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions import fields
from tillmark.functions.columns import (
    with_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.fields import TAB, resolve_separator
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import (
    SLICE_COLUMN,
    WindowFrame,
    OrderedRows,
    RunningAggregate,
    in_order,
)
from tillmark.schemas import BASE_TABLES, TEXT, TableSchema, get_base_schema
from tillmark.session import run_concurrently, stage
from tillmark.sources import files

_VERSION_PREFIX = "edition-"
_COMPLETION_MARKER = "_COMPLETE"

# Limit file size, since an exported file with text columns is read back by a single task.
_RECORDS_PER_FILE = 2_000_000

# One task merges a record's lines. A quote left open beyond this limit is treated as unmatched.
MAX_RECORD_LINES = 10_000

log = logging.getLogger(__name__)


def table_path(folder: str, table: str, file_format: str) -> str:
    """Return the path of a table's file or folder within a delivery or backup."""
    return files.join(folder, f"{table}.{file_format.lower()}")


def write_delimited(
    df: DataFrame,
    folder: str,
    file_format: str,
    separator: str = TAB,
    partition_by: Sequence[str] = (),
) -> str:
    """Write a new export version as UTF-8 files with headers and return its path.

    Files go to the next numbered ``edition-`` subfolder. Readers use the latest complete version,
    so an interrupted export leaves the previous one intact. Superseded versions are logged but
    not deleted; ``list_superseded_versions`` lists them.
    """
    spark = df.sparkSession
    separator = resolve_separator(file_format, separator)
    previous_path = files.last_glob_match(
        spark, files.join(folder, f"{_VERSION_PREFIX}*")
    )
    version = (
        int(previous_path.rpartition(_VERSION_PREFIX)[2]) + 1 if previous_path else 1
    )
    version_path = files.join(folder, f"{_VERSION_PREFIX}{version:06d}")
    text_df = project(
        df,
        **{name: fields.format_value(name, data_type) for name, data_type in df.dtypes},
    )
    if len(df.columns) == 1:
        _write_single_column(text_df, version_path, separator)
    else:
        writer = text_df.write.partitionBy(*partition_by)
        writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
            version_path, **_csv_options(separator)
        )
    files.create_file_atomically(
        spark, files.join(version_path, _COMPLETION_MARKER), ""
    )
    for old_path in list_superseded_versions(spark, folder) if previous_path else ():
        log.warning(
            "%s is superseded, and may hold deleted rows until it is removed", old_path
        )
    return version_path


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List export versions older than the latest complete one, for a retention job to delete."""
    versions = files.glob(spark, files.join(folder, f"{_VERSION_PREFIX}*"))
    return (
        versions[: versions.index(resolve_latest_version(spark, folder))]
        if versions
        else []
    )


def _csv_options(separator: str) -> dict:
    return {
        "sep": separator.replace("\\", "\\\\"),
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def _write_single_column(text_df: DataFrame, folder: str, separator: str) -> None:
    """Write a single-column table with nulls as blank lines, which the CSV writer would drop."""
    (name,) = text_df.columns
    quoting_pattern = quoted(rf'^\z|["\r\n\x{{{ord(separator):x}}}]')
    line_expr = f"""IF({name} RLIKE {quoting_pattern}, concat('"', replace({name}, '"', '""'), '"'), {name})"""
    numbered = project(
        text_df,
        line=f"coalesce({line_expr}, '')",
        row_id="monotonically_increasing_id()",
    )
    # The low 33 bits of the ID are the row index within a partition, and each partition is one file.
    with_headers = project(
        numbered, line=f"IF(row_id % {2**33} = 0, concat('{name}\\n', line), line)"
    )
    # Spark writes the first partition even if it is empty, so make it a header-only file.
    header = project(text_df.sparkSession.range(1, numPartitions=1), line=quoted(name))
    header.union(with_headers).write.option("maxRecordsPerFile", 0).text(
        folder, lineSep="\n"
    )


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete export version, or ``path`` if it is unversioned."""
    marker = files.last_glob_match(
        spark, files.join(path, f"{_VERSION_PREFIX}*", _COMPLETION_MARKER)
    )
    if marker:
        return posixpath.dirname(marker)
    if files.last_glob_match(spark, files.join(path, f"{_VERSION_PREFIX}*")):
        raise FileNotFoundError(f"No export to {path} has finished")
    return str(path)


def read_export(
    spark: SparkSession, table: str, folder: str, file_format: str, separator: str = TAB
) -> DataFrame:
    """Read a base table's export with its declared schema, failing on malformed records."""
    schema = get_base_schema(table)
    separator = resolve_separator(file_format, separator)
    path = resolve_latest_version(spark, folder)
    if schema.columns_of(TEXT):
        # By default the reader parses quoted empty strings as null and drops quoted NUL characters.
        lossless_options = {
            "nullValue": uuid.uuid4().hex,
            "charToEscapeQuoteEscaping": '"',
        }
        options = _csv_options(separator) | lossless_options
        return spark.read.csv(
            path, schema.ddl, multiLine=True, mode="FAILFAST", **options
        )
    # Without text columns, each record is a single line and no data row can equal the header.
    lines = spark.read.text(path, lineSep="\n").toDF("record_text")
    records = lines.filter(f"record_text != {quoted(separator.join(schema.columns))}")
    tokenized = project(
        records, "record_text", raw=fields.split_record("record_text", separator)
    )
    field_exprs = {
        f"text_{i}": fields.unquote_field(f"get(raw, {i})")
        for i in range(len(schema.columns))
    }
    error_expr = f"raise_error(concat('Malformed {table} record: ', record_text))"
    parse_exprs = {
        column: f"""CASE
            WHEN NOT array_size(raw) <=> {len(field_exprs)} THEN {error_expr}
            WHEN {text_col} IS NOT NULL THEN coalesce({fields.parse_value(text_col, data_type)}, {error_expr})
        END"""
        for text_col, (column, data_type) in zip(field_exprs, schema.columns.items())
    }
    return project(with_columns(tokenized, **field_exprs), **parse_exprs)


def read_file(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    separator: str = TAB,
    delivery_id: int = 1,
) -> DataFrame:
    """Read one table's raw records from a file or a folder of files."""
    source_args = (
        f"{delivery_id:d}",
        quoted(file_format),
        resolve_separator(file_format, separator),
    )
    return _read_raw_records(
        spark, get_base_schema(table), resolve_latest_version(spark, path), *source_args
    )


def read_delivery(
    spark: SparkSession,
    folder: str,
    file_format: str,
    separator: str = TAB,
    delivery_id: int = 1,
) -> DataFrame:
    """Read raw records for every base table that has a ``<table>.<format>`` in ``folder``."""
    paths = {table: table_path(folder, table, file_format) for table in BASE_TABLES}
    readers = [
        partial(read_file, spark, table, path, file_format, separator, delivery_id)
        for table, path in paths.items()
        if files.last_glob_match(spark, path)
    ]
    if not readers:
        raise FileNotFoundError(f"No {file_format} file for a base table in {folder}")
    return union_by_name(run_concurrently(spark, *readers))


def read_inbox(spark: SparkSession, inbox: str, separator: str = TAB) -> DataFrame:
    """Read raw records from deliveries laid out as ``<inbox>/<number>/<table>.csv`` or ``.tsv``."""
    path_regex = quoted(r"/(\d+)/\w+\.([ct]sv)(/[^/]+)?\z")
    delivery_id = f"regexp_extract(file_path, {path_regex}, 1)"
    file_format = f"upper(regexp_extract(file_path, {path_regex}, 2))"
    patterns = {
        table: files.join(inbox, "[0-9]*", f"{table}.[ct]sv") for table in BASE_TABLES
    }
    readers = [
        partial(
            _read_raw_records,
            spark,
            schema,
            patterns[table],
            delivery_id,
            file_format,
            separator,
        )
        for table, schema in BASE_TABLES.items()
        if files.last_glob_match(spark, patterns[table])
    ]
    if not readers:
        raise FileNotFoundError(f"No delivery in {inbox}")
    return union_by_name(run_concurrently(spark, *readers))


def _read_raw_records(
    spark: SparkSession,
    schema: TableSchema,
    path: str,
    delivery_id: str,
    file_format: str,
    separator: str,
) -> DataFrame:
    """Read files into the ``import_records`` schema, with record IDs unique across tables."""
    lines = project(
        spark.read.text(path, lineSep="\n"),
        record_text="value",
        file_path="_metadata.file_path",
        block="_metadata.file_block_start",
        position="monotonically_increasing_id()",
    )
    # File splits depend on the available executors, so stage the lines to keep the blocks stable.
    lines = stage(with_columns(lines, delivery_id=f"CAST({delivery_id} AS bigint)"))
    if schema.columns_of(TEXT):
        records = _merge_multiline_records(
            _with_record_numbers(_with_continuation_flag(lines, file_format, separator))
        )
    else:
        records = _with_record_numbers(with_columns(lines, continues="false"))
    table_index = list(BASE_TABLES).index(schema.name)
    carriage_return = quoted(r"\r\z")
    return project(
        records,
        record_id=f"record_no * {len(BASE_TABLES)} + {table_index}",
        delivery_id="delivery_id",
        table_name=quoted(schema.name),
        file_format=file_format,
        line_no="line_no",
        record_text=f"regexp_replace(record_text, {carriage_return}, '')",
    )


def _slice_by_file_block(lines: DataFrame) -> OrderedRows:
    """Slice lines by file block to parallelize running aggregates over large files."""
    sliced = with_columns(
        lines, **{SLICE_COLUMN: "struct(delivery_id, file_path, block)"}
    )
    return OrderedRows(["position"], sliced=sliced)


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's record number within its file and across all files."""
    starts_record = "IF(continues, 0, 1)"
    numbered = _slice_by_file_block(lines).running(
        record_no=RunningAggregate("sum", starts_record, [], WindowFrame.THROUGH),
        line_no=RunningAggregate(
            "sum", starts_record, ["file_path"], WindowFrame.THROUGH
        ),
    )
    return numbered.rows()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    sorted_lines_expr = (
        "sort_array(collect_list(struct(block, position, record_text))).record_text"
    )
    return aggregate_by(
        lines,
        ["delivery_id", "file_path", "record_no", "line_no"],
        record_text=f"array_join({sorted_lines_expr}, '\\n')",
    )


def _with_continuation_flag(
    lines: DataFrame, file_format: str, separator: str
) -> DataFrame:
    """Add a ``continues`` flag for lines that continue a quoted field from the previous line.

    Lines are grouped into *runs*, each ending at a line that cannot be in the middle of a record.
    A run continues a record if the preceding line opens a quote at the start of a field and the
    run's last line closes one, so an unmatched quote corrupts only its own line. A line can match
    both patterns, so among consecutive candidate runs, every second one starts a record instead.
    """

    def matches_pattern(pattern_name: str) -> str:
        tsv_regex, csv_regex = (
            quoted(fields.build_multiline_patterns(sep)[pattern_name])
            for sep in (TAB, separator)
        )
        return f"IF({file_format} = 'TSV', record_text RLIKE {tsv_regex}, record_text RLIKE {csv_regex})"

    flagged = with_columns(lines, ends_run=f"NOT {matches_pattern('inside')}")
    if flagged.filter("ends_run").isEmpty():
        return with_columns(lines, continues="false")
    run_end = f"IF(ends_run, struct(block, position, {matches_pattern('opens')} AS opens), NULL)"
    with_run_ids = _slice_by_file_block(flagged).running(
        run=RunningAggregate(
            "sum", "int(ends_run)", ["file_path"], WindowFrame.PRECEDING
        ),
        before=RunningAggregate("max", run_end, ["file_path"], WindowFrame.PRECEDING),
    )
    is_closed = f"ends_run AND before.opens AND {matches_pattern('closes')}"
    lines = stage(
        project(with_run_ids.rows(), *lines.columns, "run", is_closed=is_closed)
    )

    run_keys = ["file_path", "run"]
    runs = aggregate_by(
        lines, run_keys, fits=f"bool_or(is_closed) AND count(*) < {MAX_RECORD_LINES}"
    )
    runs = stage(runs.filter("fits").select(*run_keys))
    chained_runs = runs.join(
        project(runs, "file_path", run="run + 1", follows="true"), run_keys, "left"
    )
    with_chain_start = in_order(chained_runs, ["file_path"], ["run"]).running(
        first=RunningAggregate(
            "max", "IF(follows, NULL, run)", ["file_path"], WindowFrame.THROUGH
        )
    )
    continuation_runs = project(
        with_chain_start.rows().filter("(run - first) % 2 = 0"),
        *run_keys,
        continues="true",
    )
    return skew_aware_join(lines, stage(continuation_runs), run_keys, "left")
