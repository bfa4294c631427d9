"""Per-decision counts and means over the audit log, updated incrementally as writes are superseded.

Each transaction's latest write is stored in keyed state, in small hash buckets. A batch loads only the
buckets it writes to, and emits the new latest writes plus retractions of the writes they replace.
The running sums are integers, one per binary exponent, so retracting a value is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from paysieve.functions.decisions import DECISIONS
from paysieve.functions.literals import to_named_columns, text
from paysieve.functions.numeric import finite_or
from paysieve.functions.times import epoch_micros
from paysieve.operators.audit import WRITE_ORDER
from paysieve.runtime import ship_module_to_executors
from paysieve.sources.outputs import VersionedTable
from paysieve.streaming.runner import MicroBatch, Run, for_each_batch, save_state_only

ship_module_to_executors(__name__)

_TRANSACTIONS_PER_BUCKET = 256
_MEASURES = ("risk_score", "latency_ms")
_MANTISSA_BITS = 53
_CHANGES_SCHEMA = "decision string, sign int, " + ", ".join(
    f"{name} bigint, {name}_exponent int" for name in _MEASURES
)
_TOTALS_SCHEMA = "decision string, measure string, exponent int, n bigint, total decimal(38), batch string"
_METRICS_SCHEMA = """decision string, n_transactions bigint, share_pct double, average_risk_score double,
    average_latency_ms double"""


def bucket_count(expected_transactions: int) -> int:
    """Return the number of buckets needed to keep each small at the expected log size."""
    return max(1, math.ceil(expected_transactions / _TRANSACTIONS_PER_BUCKET))


def _get_latest_writes(writes: pd.DataFrame) -> pd.DataFrame:
    return writes.sort_values(list(WRITE_ORDER)).drop_duplicates(
        "transaction_id", keep="last"
    )


def _encode_changes(writes: pd.DataFrame, sign: int) -> pd.DataFrame:
    """Encode each measure as an integer mantissa and an exponent, which is null for a missing value."""
    columns = {"decision": writes["decision"].to_numpy(), "sign": sign}
    for name in _MEASURES:
        fractions, exponents = np.frexp(writes[name].to_numpy())
        columns[name] = np.ldexp(np.nan_to_num(fractions), _MANTISSA_BITS).astype(
            np.int64
        )
        columns[f"{name}_exponent"] = pd.arrays.IntegerArray(
            exponents - _MANTISSA_BITS, np.isnan(fractions)
        )
    return pd.DataFrame(columns)


def _update_bucket(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = current = (
        pa.ipc.deserialize_pandas(state.get[0]) if state.exists else None
    )
    for writes in arrivals:
        current = _get_latest_writes(pd.concat([current, writes]))
    state.update((pa.ipc.serialize_pandas(current, preserve_index=False).to_pybytes(),))
    previous = current[:0] if previous is None else previous
    added = current[~current.write_id.isin(previous.write_id)]
    retracted = previous[~previous.write_id.isin(current.write_id)]
    yield from (
        _encode_changes(writes, sign)
        for writes, sign in ((added, 1), (retracted, -1))
        if len(writes)
    )


def build_changelog(writes: DataFrame, buckets: int) -> DataFrame:
    """Build a changelog of each transaction's latest write: ``sign`` is 1 for additions and -1 for retractions."""
    projected = writes.select(
        "write_id",
        *to_named_columns(
            bucket=f"pmod(xxhash64(transaction_id), {buckets})",
            transaction_id="binary(transaction_id)",
            logged_at=epoch_micros("logged_at"),
            decision=f"IF(decision IN ({', '.join(map(text, DECISIONS))}), decision, 'OTHER')",
            **{name: finite_or(name) for name in _MEASURES},
        ),
    )
    # Deduplicate transactions within each Arrow batch before the shuffle to limit skew from hot keys.
    grouped = projected.mapInPandas(
        lambda batches: map(_get_latest_writes, batches), projected.schema
    ).groupBy("bucket")
    return grouped.applyInPandasWithState(
        _update_bucket, _CHANGES_SCHEMA, "writes binary", "append", "NoTimeout"
    )


def _update_totals(totals: DataFrame, batch: MicroBatch) -> DataFrame:
    stack_args = ", ".join(
        f"{text(name)}, {name}_exponent, bigint(sign), sign * {name}"
        for name in _MEASURES
    )
    changes = batch.rows.selectExpr(
        "decision", f"stack({len(_MEASURES)}, {stack_args})"
    )
    grouped = (
        changes.toDF(*totals.columns[:-1])
        .union(totals.drop("batch"))
        .groupBy("decision", "measure", "exponent")
    )
    return grouped.agg(
        *to_named_columns(n="sum(n)", total="sum(total)", batch=text(batch.label))
    ).coalesce(1)


def _compute_metrics(totals: DataFrame) -> DataFrame:
    def build_mean_expr(name: str) -> str:
        non_null_filter = (
            f"FILTER (WHERE measure = {text(name)} AND exponent IS NOT NULL)"
        )
        return f"coalesce(try_divide(sum(double(total) * pow(2D, exponent)) {non_null_filter}, sum(n) {non_null_filter}), 0D)"

    means = {f"average_{name}": build_mean_expr(name) for name in _MEASURES}
    metrics = (
        totals.coalesce(1)
        .groupBy("decision")
        .agg(*to_named_columns(n_transactions=f"sum(n) DIV {len(_MEASURES)}", **means))
    )
    share = to_named_columns(
        share_pct="100D * n_transactions / sum(n_transactions) OVER ()"
    )
    return metrics.where("n_transactions > 0").select(
        "decision", "n_transactions", *share, *means
    )


def run_metrics_stream(
    writes: DataFrame, output_dir: str, run: Run, buckets: int
) -> DataFrame:
    """Overwrite the ``totals`` and ``figures`` tables after each batch of audit writes; return the latest metrics.

    ``buckets`` must not change for the lifetime of the run's checkpoint.
    """
    totals = VersionedTable(writes.sparkSession, f"{output_dir}/totals", _TOTALS_SCHEMA)
    metrics = VersionedTable(
        writes.sparkSession, f"{output_dir}/figures", _METRICS_SCHEMA
    )
    applied_batches = [row.batch for row in totals.read().take(1)]

    def update_metrics(batch: MicroBatch) -> None:
        if batch.label in applied_batches:
            save_state_only(batch)
        else:
            totals.replace(_update_totals(totals.read(), batch))
        metrics.replace(_compute_metrics(totals.read()))

    for_each_batch(build_changelog(writes, buckets), update_metrics, run)
    return metrics.read()
