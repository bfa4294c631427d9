"""Scoring requests: strict JSON parsing, validation and defaults, entirely inside the JVM.

A request is a single standard JSON object. ``amount`` must be a positive number. ``time`` may be
absent, null or a non-negative number. ``transaction_id`` and ``timestamp`` may be absent, null or a
string. Each PCA component ``V1`` to ``V28`` (or ``v1`` to ``v28``) must be absent or a number. Numbers
may be quoted but must be finite. Unknown keys are ignored, and duplicate keys take their last value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.columns import PCA_COLUMNS, RAW_INPUT_COLUMNS, double_columns_ddl
from paysieve.functions.literals import array, double, double_array, case_when, text
from paysieve.functions.numeric import is_finite
from paysieve.operators.keyed import deduplicate_within_batches
from paysieve.runtime import repartition_if_small
from paysieve.sources.tables import read_table

DEFAULT_TIME_S = 3600.0
REQUEST_COLUMNS = (
    "message_id",
    "account_id",
    "sent_at",
    "transaction_id",
    *RAW_INPUT_COLUMNS,
)
REJECTION_COLUMNS = ("message_id", "sent_at", "failed_field", "reason", "payload")
IS_VALID = "failed_field IS NULL"

# Default for each raw input, by JSON key. NaN marks a missing or malformed number.
_NUMERIC_FIELD_DEFAULTS = {
    "time": DEFAULT_TIME_S,
    **{name.upper(): 0.0 for name in PCA_COLUMNS},
    "amount": math.nan,
}
_REQUEST_SCHEMA = f"struct<seal string, transaction_id string, {double_columns_ddl(_NUMERIC_FIELD_DEFAULTS)}>"

_REJECTION_REASONS = {
    "payload": "the payload must be exactly one standard JSON object",
    "transaction_id": "transaction_id must be text or null",
    "amount": "amount is required and must be a finite number above 0",
    "time": "time must be null or a finite number of at least 0",
    "timestamp": "timestamp must be text or null",
}
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER_REPLACEMENT = r'"\$$1'

# Cases the request schema cannot distinguish: nulls, lower-case or escaped keys, and non-string ids.
# Factoring their first characters out into a character class makes the search three times as fast.
_NEEDS_FALLBACK_PATTERN = (
    r'[nv\\t](ull|(?<="v)[0-9]|(?<=\\)u|(ransaction_id|imestamp)"\s*:\s*+[^"])'
)
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""

# Spark stops parsing after the first JSON value, so it would accept trailing text. Wrapping the
# payload in an array between two sentinels, which it cannot forge, forces the parser to check all of it.
_SENTINEL_EXPR = """concat('{"seal":', xxhash64(payload), '}')"""


def _parse_object(payload_expr: str, schema: str) -> str:
    """Build SQL that parses the payload as ``schema``, yielding null unless it is exactly one matching JSON object."""
    envelope = f"""concat('{{"items":[', {_SENTINEL_EXPR}, ',', {payload_expr}, ',', {_SENTINEL_EXPR}, ']}}')"""
    parsed_expr = f"from_json({envelope}, 'items array<{schema}>, unparsed string', {_STRICT_JSON_OPTIONS})"
    sentinels_match = " AND ".join(
        f"get(found.items, {i}).seal = string(xxhash64(payload))" for i in (0, 2)
    )
    is_well_formed = (
        f"found.unparsed IS NULL AND size(found.items) = 3 AND {sentinels_match}"
    )
    return f"transform(array({parsed_expr}), found -> IF({is_well_formed}, found.items[1], NULL))[0]"


def _extract_typed_fields(request_expr: str) -> str:
    """Build SQL that extracts the id and raw inputs from a request that matches the schema."""
    numbers_expr = array(
        f"coalesce({request_expr}.{key}, {double(default)})"
        for key, default in _NUMERIC_FIELD_DEFAULTS.items()
    )
    return f"struct({request_expr}.transaction_id AS id, true AS id_is_text, true AS stamp_is_text, {numbers_expr} AS numbers)"


def _extract_untyped_fields(keys: str, values: str) -> str:
    """Build SQL that extracts the id and raw inputs from a request's key and value arrays.

    Both arrays must be in reverse order, with every JSON string prefixed by ``$``.
    """

    def index_expr(key: str) -> str:
        return f"nullif(int(array_position({keys}, concat('$', {key}))), 0) - 1"

    def value_expr(key: str) -> str:
        return f"get({values}, {index_expr(text(key))})"

    indices_expr = f"transform({array(map(text, _NUMERIC_FIELD_DEFAULTS))}, key -> coalesce({index_expr('key')}, {index_expr('lower(key)')}))"
    unprefixed_value = (
        f"substr({values}[place], IF(startswith({values}[place], '$'), 2, 1))"
    )
    numbers_expr = f"""transform({indices_expr}, (place, i) -> CASE
        WHEN place IS NULL OR {keys}[place] = '$time' AND {values}[place] IS NULL
            THEN {double_array(_NUMERIC_FIELD_DEFAULTS.values())}[i]
        WHEN {unprefixed_value} RLIKE {text(_JSON_NUMBER_PATTERN)} THEN double({unprefixed_value})
        ELSE double('nan') END)"""
    return f"""struct(
        substr({value_expr("transaction_id")}, 2) AS id,
        startswith({value_expr("transaction_id")}, '$') AS id_is_text,
        startswith({value_expr("timestamp")}, '$') AS stamp_is_text,
        {numbers_expr} AS numbers)"""


def _decode(messages_df: DataFrame) -> DataFrame:
    """Add ``_read``: the request's id and raw inputs, or null if the payload is not a single JSON object.

    Nearly all payloads are parsed with the request schema. The rest, such as those with quoted
    numbers, fall back to a string map, which is slower but preserves everything validation needs.
    """
    typed_expr = _parse_object("payload", _REQUEST_SCHEMA)
    marked_payload = f"""regexp_replace(payload, {text(_JSON_STRING_PATTERN)}, {text(_STRING_MARKER_REPLACEMENT)})"""
    return messages_df.selectExpr(
        "*",
        f"IF(payload RLIKE {text(_NEEDS_FALLBACK_PATTERN)}, NULL, {typed_expr}) AS _typed",
        f"IF(_typed IS NULL, {_parse_object(marked_payload, 'map<string, string>')}, NULL) AS _entries",
        "reverse(map_keys(_entries)) AS _keys",
        "reverse(map_values(_entries)) AS _values",
        f"""CASE
            WHEN _typed IS NOT NULL THEN {_extract_typed_fields("_typed")}
            WHEN _keys IS NOT NULL THEN {_extract_untyped_fields("_keys", "_values")} END AS _read""",
    )


def _first_invalid_field() -> str:
    """Build SQL that yields the name of the first field to fail validation, or null if all pass."""
    time, amount = (
        f"_read.numbers[{RAW_INPUT_COLUMNS.index(name)}]"
        for name in ("time_s", "amount")
    )
    pca_finite_flags = (
        f"transform(slice(_read.numbers, 2, {len(PCA_COLUMNS)}), x -> {is_finite('x')})"
    )
    return f"""CASE
        WHEN _read IS NULL THEN 'payload'
        WHEN NOT _read.id_is_text THEN 'transaction_id'
        WHEN NOT ({is_finite(amount)} AND {amount} > 0D) THEN 'amount'
        WHEN NOT ({is_finite(time)} AND {time} >= 0D) THEN 'time'
        WHEN NOT _read.stamp_is_text THEN 'timestamp'
        ELSE get({array(map(text, PCA_COLUMNS))}, int(array_position({pca_finite_flags}, false)) - 1) END"""


def validate_requests(messages_df: DataFrame) -> DataFrame:
    """Parse and validate batch or streaming messages. No message is dropped or can fail the job.

    Adds ``transaction_id``, the raw inputs, ``failed_field`` and ``reason``. For a valid request,
    ``failed_field``, ``reason`` and ``payload`` are null. A missing transaction id is derived from
    ``message_id``, so that a replay yields the same id.
    """
    generated_id_expr = "format_string('tx_%012x', message_id)"
    result_expr = f"""named_struct(
        'failed_field', {_first_invalid_field()},
        'transaction_id', coalesce(nullif(_read.id, ''), {generated_id_expr}),
        '_inputs', _read.numbers)"""
    decoded_df = _decode(messages_df).selectExpr(
        *messages_df.columns, f"{result_expr} AS _outcome"
    )
    # The generator blocks predicate pushdown, which would otherwise parse every payload again.
    validated_df = decoded_df.selectExpr(
        *messages_df.columns, "inline(array(_outcome))"
    )
    reason_expr = case_when(
        "failed_field",
        {field: text(reason) for field, reason in _REJECTION_REASONS.items()},
        "concat(failed_field, ' must be absent or a finite number')",
    )
    return validated_df.selectExpr(
        *(name for name in messages_df.columns if name != "payload"),
        f"IF({IS_VALID}, NULL, payload) AS payload",
        "transaction_id",
        *(f"_inputs[{i}] AS {name}" for i, name in enumerate(RAW_INPUT_COLUMNS)),
        "failed_field",
        f"{reason_expr} AS reason",
    )


def deduplicate_messages(validated_df: DataFrame) -> DataFrame:
    """Deduplicate parsed messages by ``message_id``.

    Streaming state retains every id, because a duplicate may arrive arbitrarily late. Deduplicating
    after parsing avoids shuffling valid payloads, and in batch mode only the columns used downstream
    are shuffled.
    """
    if validated_df.isStreaming:
        return deduplicate_within_batches(validated_df, "message_id").dropDuplicates(
            ["message_id"]
        )
    return repartition_if_small(
        validated_df.dropDuplicates(["message_id"]), below_bytes=8 << 20
    )


def validate_and_deduplicate(messages_df: DataFrame) -> DataFrame:
    """Apply ``validate_requests`` to batch or streaming messages and deduplicate the result."""
    return deduplicate_messages(validate_requests(messages_df))


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests from the output of ``validate_requests``."""
    return validated_df.filter(IS_VALID).selectExpr(*REQUEST_COLUMNS)


def filter_invalid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the invalid messages from the output of ``validate_requests``, with the field that failed."""
    return validated_df.filter(f"NOT {IS_VALID}").select(*REJECTION_COLUMNS)


def valid_requests(
    messages_df: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parse batch or streaming messages into valid, deduplicated requests with defaults applied."""
    return deduplicate_messages(
        filter_valid_requests(validate_requests(messages_df)).select(
            *dict.fromkeys(("message_id", *columns))
        )
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid requests from the topic messages stored in ``request_messages``."""
    return valid_requests(read_table(spark, data_dir, "request_messages"))
