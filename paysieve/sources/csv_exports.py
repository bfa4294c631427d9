"""CSV exports of labelled payments: a reader that quarantines malformed lines, and a lossless writer.

Spark's CSV reader matches columns by position and silently pads or truncates lines. Column order
varies between exports and every malformed line must be accounted for, so files are read as text,
which is just as splittable, and columns are resolved against each file's own header.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from paysieve.columns import PCA_COLUMNS, RAW_INPUT_COLUMNS, double_columns_ddl
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    create_literal_df,
    to_named_columns,
    text,
)
from paysieve.functions.numeric import is_finite
from paysieve.operators.keyed import lookup_join
from paysieve.runtime import materialize, repartition_if_small
from paysieve.sources import files
from paysieve.sources.outputs import VersionedOutput

# Maps each labelled payment column to its CSV header name.
HEADERS = {
    "time_s": "Time",
    **{name: name.upper() for name in PCA_COLUMNS},
    "amount": "Amount",
    "is_fraud": "Class",
}
NULL_TOKENS = ("", "NA", "NaN")
LINES_PER_PART = 500_000

_EXPORT_ORDER = ("row_id", "account_id", *PCA_COLUMNS, "time_s", "amount", "is_fraud")
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NON_BLANK_PATTERN = r"\S"
_RESTORED_PATH_PATTERN = re.compile(r"file_name=[^/]*/part=\d+/")
_METADATA_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\..*\.crc)$")
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")
_HIDDEN_REASON = (
    "the file was not read, because its path marks it as hidden or unfinished"
)
_FIELD_PATTERN = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Restore archived lines (file_name, line_no, line_text) as CSV files in a new directory.

    Each export is written to ``file_name=<name>/`` and split into parts that each start with its
    header, so that no single task has to write a very large export.
    """
    part_expr = f"greatest(line_no - 2, 0) DIV {LINES_PER_PART}"
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(
            *to_named_columns(
                line_text="max(IF(line_no = 1, line_text, NULL))",
                last_part=f"max({part_expr})",
            )
        )
        .selectExpr(
            "file_name",
            "explode(sequence(0L, last_part)) AS part",
            "1L AS line_no",
            "line_text",
        )
    )
    body_df = lines_df.filter("line_no > 1").selectExpr(
        "file_name", f"{part_expr} AS part", "line_no", "line_text"
    )
    (
        headers_df.unionByName(body_df)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )


def _read_lines(spark: SparkSession, path: str, is_restored: bool) -> DataFrame:
    """Read each line with its source file. ``place`` increases within a file but is not stable across scans."""
    if is_restored:
        lines_df = spark.read.schema("value string, file_name string").text(path)
        file_name_expr = "file_name"
    else:
        lines_df = spark.read.text(path, recursiveFileLookup=True)
        file_name_expr = "_metadata.file_name"
    return lines_df.select(
        *to_named_columns(
            file_path="_metadata.file_path",
            file_name=file_name_expr,
            place="struct(_metadata.file_block_start, monotonically_increasing_id())",
            line_text="value",
        )
    )


def _split_fields_expr(line_expr: str) -> str:
    """Build a SQL expression that splits a CSV line into trimmed, unquoted fields."""
    regex_fields = (
        f"regexp_extract_all(concat(',', {line_expr}), {text(_FIELD_PATTERN)}, 1)"
    )
    raw_fields = (
        f"""IF({line_expr} RLIKE '"', {regex_fields}, split({line_expr}, ','))"""
    )
    unquoted = (
        """IF(value LIKE '"%"', trim(substr(value, 2, length(value) - 2)), value)"""
    )
    return (
        f"transform(transform({raw_fields}, value -> trim(value)), value -> {unquoted})"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header, field count and column positions.

    ``positions`` is null unless every required column appears exactly once.
    """
    headers_df = lines_df.groupBy("file_path").agg(
        *to_named_columns(header="min(struct(place, line_text))")
    )
    headers_df = with_sql_columns(
        headers_df, names=_split_fields_expr("header.line_text")
    )
    required_names = array(map(text, HEADERS.values()))
    is_valid_header = f"forall({required_names}, name -> size(filter(names, other -> other = name)) = 1)"
    positions_expr = (
        f"transform({required_names}, name -> int(array_position(names, name)) - 1)"
    )
    return headers_df.select(
        "file_path",
        *to_named_columns(
            header_text="header.line_text",
            n_fields="size(names)",
            positions=f"IF({is_valid_header}, {positions_expr}, NULL)",
        ),
    )


def read_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV export, or a directory of exports recursively, and return the payments and quarantined lines.

    Every non-blank line after a file's first appears in exactly one of the two results. A file that
    Spark treats as hidden is quarantined as a whole, as a single row with a null ``line_text``.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there are no exports at {path}")
    file_names = [
        name
        for name, size, _ in files.list_files(spark, path)
        if size and not _METADATA_FILE_PATTERN.search(name)
    ]
    hidden_files = [name for name in file_names if _HIDDEN_PATH_PATTERN.search(name)]
    lines_df = _read_lines(
        spark,
        path,
        is_restored=bool(file_names)
        and all(map(_RESTORED_PATH_PATTERN.match, file_names)),
    )
    records_df = lookup_join(
        lines_df.drop("place"),
        materialize(_parse_headers(lines_df)),
        ["file_path"],
        spread_by="line_text",
    )
    records_df = records_df.filter(f"line_text RLIKE {text(_NON_BLANK_PATTERN)}")
    number_expr = f"""CASE
        WHEN value IN ({', '.join(map(text, NULL_TOKENS))}) THEN NULL
        WHEN value RLIKE {text(_DECIMAL_PATTERN)} THEN double(value)
        ELSE double('nan') END"""
    records_df = with_sql_columns(records_df, fields=_split_fields_expr("line_text"))
    records_df = with_sql_columns(
        records_df,
        numbers=f"transform(transform(positions, i -> get(fields, i)), value -> {number_expr})",
    )
    label_expr = f"numbers[{len(RAW_INPUT_COLUMNS)}]"
    reason_expr = f"""CASE
        WHEN positions IS NULL
            THEN 'the header does not name Time, V1 to V28, Amount and Class once each'
        WHEN size(fields) != n_fields THEN concat(size(fields), ' fields instead of ', n_fields)
        WHEN exists(numbers, x -> NOT {is_finite('x')}) THEN 'a field is not a finite decimal number'
        WHEN {label_expr} NOT IN (0D, 1D) THEN 'Class is neither 0 nor 1' END"""
    validated_df = with_sql_columns(records_df, reason=reason_expr).selectExpr(
        "file_name",
        "numbers",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        "IF(line_text = header_text, file_path, NULL) AS header_of",
    )
    validated_df = materialize(validated_df)
    payments_df = validated_df.filter("reason IS NULL").selectExpr(
        "file_name",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(RAW_INPUT_COLUMNS)),
        f"int({label_expr}) AS is_fraud",
    )
    # Headers always fail validation. Skip one header line per file and quarantine any duplicates of it.
    quarantine_columns = "file_name", "reason", "line_text"
    header_counts_df = (
        validated_df.filter("header_of IS NOT NULL")
        .groupBy("header_of", *quarantine_columns)
        .count()
    )
    duplicate_headers_df = header_counts_df.filter("count > 1").selectExpr(
        "*", "explode(sequence(2, count))"
    )
    quarantined_df = validated_df.filter(
        "reason IS NOT NULL AND header_of IS NULL"
    ).select(*quarantine_columns)
    quarantined_df = quarantined_df.union(
        duplicate_headers_df.select(*quarantine_columns)
    )
    if hidden_files:
        hidden_files_df = create_literal_df(spark, file_name=hidden_files).selectExpr(
            "file_name", text(_HIDDEN_REASON), "NULL"
        )
        quarantined_df = quarantined_df.union(hidden_files_df)
    return payments_df, quarantined_df


def write_history_export(history_df: DataFrame, path: str) -> None:
    """Write the history as CSV files, replacing the entire directory at ``path``.

    Nulls are written as empty fields; NaN and infinities as text. Files are staged first and then
    moved into place. Any previous export is archived under ``<path>_versions``.
    """
    spark = history_df.sparkSession
    export_df = history_df.selectExpr(
        *(f"{name} AS {HEADERS.get(name, name)}" for name in _EXPORT_ORDER)
    )
    with VersionedOutput(spark, f"{path}_versions").writing() as staging_dir:
        repartition_if_small(export_df).write.csv(f"{staging_dir}/new", header=True)
        if files.exists(spark, path):
            files.move(spark, path, f"{staging_dir}/replaced")
        files.move(spark, f"{staging_dir}/new", path)


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_history_export``, restoring the history table's column names."""
    inputs_ddl = double_columns_ddl(
        HEADERS[name] for name in _EXPORT_ORDER if name in RAW_INPUT_COLUMNS
    )
    schema = f"row_id bigint, account_id bigint, {inputs_ddl}, Class int"
    aliased_columns = (f"{header} AS {name}" for name, header in HEADERS.items())
    return spark.read.csv(path, schema, header=True, mode="FAILFAST").selectExpr(
        "row_id", "account_id", *aliased_columns
    )
