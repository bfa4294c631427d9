"""Exact two-sample Kolmogorov-Smirnov (KS) p-values for small samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

MAX_EXACT_VALUES = 10_000


def exact_p_value(statistic: float, n: int, m: int) -> float:
    """Compute the exact P(D >= ``statistic``) for samples of size ``n`` and ``m``, assuming no ties.

    Each step draws one value from the pooled sample. ``probs[j]`` is the probability of having drawn
    ``offset + j`` values from the first sample without the ECDF difference ever reaching the statistic.
    """
    threshold = round(statistic * n * m)
    offset = 0
    probs = np.ones(1)
    if threshold == 0:
        return 1.0
    for step in range(n + m):
        first_sample_probs = (
            probs * (n - offset - np.arange(len(probs))) / (n + m - step)
        )
        probs = np.append(probs - first_sample_probs, 0.0)
        probs[1:] += first_sample_probs
        # With i values from the first sample, n * m times the ECDF difference is i * (n + m) - (step + 1) * n.
        min_count = max(
            offset, step + 1 - m, ((step + 1) * n - threshold) // (n + m) + 1
        )
        max_count = min(n, ((step + 1) * n + threshold - 1) // (n + m))
        probs = probs[min_count - offset : max(max_count + 1 - offset, 0)]
        offset = min_count
    return max(0.0, 1.0 - float(probs.sum()))


def with_exact_p_values(
    report_df: DataFrame, max_values: int = MAX_EXACT_VALUES
) -> DataFrame:
    """Replace ``ks_p_value`` with the exact p-value, to 6 decimals, where neither sample exceeds ``max_values``."""

    @arrow_udf("double")
    def refine_p_values(
        statistics: pa.Array,
        n_ref: pa.Array,
        n_current: pa.Array,
        asymptotic_p: pa.Array,
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_pylist()
                for column in (statistics, n_ref, n_current, asymptotic_p)
            )
        )
        p_values = [
            round(exact_p_value(d, n, m), 6) if max(n, m) <= max_values else p
            for d, n, m, p in rows
        ]
        return pa.array(p_values, pa.float64())

    return report_df.withColumn(
        "ks_p_value",
        refine_p_values("ks_statistic", "n_reference", "n_current", "ks_p_value"),
    )
