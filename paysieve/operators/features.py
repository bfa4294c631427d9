"""Feature engineering. Statistics are fitted on the training rows and applied as literals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from paysieve.columns import PCA_COLUMNS, RAW_INPUT_COLUMNS, require_columns
from paysieve.functions.literals import array, with_sql_columns, double
from paysieve.functions.numeric import snap_to_zero, is_finite, finite_or
from paysieve.operators.selection import exact_quantiles
from paysieve.runtime import run_concurrently

HOUR_OF_DAY = "pmod(time_s / 3600D, 24D)"
IS_NIGHT = f"IF({HOUR_OF_DAY} < 6D, 1, 0)"

_SMALLEST_DIVISOR = 1e-4
_HOUR_ANGLE = f"2D * pi() * {HOUR_OF_DAY} / 24D"

CLOCK_FEATURES = {
    "hour_of_day": HOUR_OF_DAY,
    "hour_sin": snap_to_zero(f"sin({_HOUR_ANGLE})"),
    "hour_cos": snap_to_zero(f"cos({_HOUR_ANGLE})"),
    "is_night": IS_NIGHT,
}
LOG_AMOUNT = "log1p(IF(amount < 0D, 0D, amount))"

# Time-of-day features default to noon when the input has no time column.
_NOON_CLOCK_FEATURES = {
    "hour_of_day": "12D",
    "hour_sin": "0D",
    "hour_cos": "-1D",
    "is_night": "0",
}

# Pairs of PCA components that separate fraud better in combination than individually.
_INTERACTIONS = {
    "v14_v10_prod": ("v14", "*", "v10"),
    "v12_v17_prod": ("v12", "*", "v17"),
    "v4_v11_sum": ("v4", "+", "v11"),
    "v4_v14_diff": ("v4", "-", "v14"),
}


@dataclass(frozen=True)
class AmountStats:
    """Training set statistics used by the amount features. Fields are ``None`` if there were no amounts."""

    mean: float | None
    median: float | None
    iqr: float | None

    def formulas(self) -> dict[str, str]:
        """Return SQL expressions for the features that scale an amount by the training statistics."""
        feature_names = (
            "amount_to_median_ratio",
            "amount_to_mean_ratio",
            "amount_robust_scaled",
        )
        if self.median is None:
            return dict.fromkeys(feature_names, "double(NULL)")
        exprs = (
            f"amount / {double(max(self.median, _SMALLEST_DIVISOR))}",
            f"amount / {double(max(self.mean, _SMALLEST_DIVISOR))}",
            f"(amount - {double(self.median)}) / {double(self.iqr or 1)}",
        )
        return dict(zip(feature_names, exprs))


@dataclass(frozen=True)
class AmountSummary:
    """Count, mean and quartiles of payment amounts. For empty input, all fields but the count are ``None``."""

    n_rows: int
    mean: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def iqr(self) -> float | None:
        """The interquartile range."""
        return self.q3 - self.q1 if self.n_rows else None

    @property
    def figures(self) -> AmountStats:
        """The statistics required by ``add_features``."""
        return AmountStats(self.mean, self.median, self.iqr)


def summarize_amounts(train_df: DataFrame) -> AmountSummary:
    """Compute the count, mean and exact quartiles of the finite amounts."""
    require_columns(train_df, ["amount"])
    amounts_df = train_df.select("amount").filter(is_finite("amount"))
    count_and_mean, quartiles = run_concurrently(
        amounts_df.selectExpr("count(*)", "avg(amount)").first,
        lambda: exact_quantiles(amounts_df, "amount", (0.25, 0.5, 0.75)),
    )
    return AmountSummary(*count_and_mean, *quartiles.get(None, ()))


def build_feature_expressions(
    columns: Sequence[str], amount_stats: AmountStats, include_interactions: bool = True
) -> dict[str, str]:
    """Build SQL expressions for every feature that can be derived from ``columns``, in model input order."""
    exprs = {
        "log_amount": LOG_AMOUNT,
        "is_zero_amount": "IF(amount = 0D, 1, 0)",
        "is_micro_amount": "IF(amount > 0D AND amount < 2D, 1, 0)",
        "is_round_amount": "IF(amount > 0D AND amount % 10D = 0D, 1, 0)",
        **amount_stats.formulas(),
        **(CLOCK_FEATURES if "time_s" in columns else _NOON_CLOCK_FEATURES),
    }
    if pca_cols := [name for name in PCA_COLUMNS if name in columns]:
        exprs["v_vector_norm"] = f"sqrt({' + '.join(f'{v} * {v}' for v in pca_cols)})"
    for name, (left, operator, right) in _INTERACTIONS.items():
        if include_interactions and left in columns and right in columns:
            exprs[name] = f"{left} {operator} {right}"
    return exprs


FEATURES = (
    *RAW_INPUT_COLUMNS,
    *build_feature_expressions(RAW_INPUT_COLUMNS, AmountStats(1.0, 1.0, 1.0)),
)


def add_features(
    payments_df: DataFrame,
    amount_stats: AmountStats | None,
    include_interactions: bool = True,
) -> DataFrame:
    """Add the derived features in one projection, skipping those whose input columns are missing."""
    require_columns(payments_df, ["amount"])
    if amount_stats is None:
        raise ValueError(
            "features need amount figures; fit them on the training rows first"
        )
    return with_sql_columns(
        payments_df,
        **build_feature_expressions(
            payments_df.columns, amount_stats, include_interactions
        ),
    )


def nullify_non_finite(payments_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite inputs with nulls so that the features treat them as missing."""
    return with_sql_columns(
        payments_df,
        **{
            name: finite_or(name)
            for name in payments_df.columns
            if name in RAW_INPUT_COLUMNS
        },
    )


def with_feature_array(
    payments_df: DataFrame,
    amount_stats: AmountStats | None,
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Assemble the given features into the model input column ``features``, an array of doubles."""
    passthrough_cols = [name for name in payments_df.columns if name != "features"]
    features_expr = array(f"double({name})" for name in feature_names)
    return add_features(payments_df, amount_stats).selectExpr(
        *passthrough_cols, f"{features_expr} AS features"
    )


@dataclass(frozen=True)
class ScalingParams:
    """The center and scale used to standardize each element of a feature array."""

    centers: Sequence[float]
    spreads: Sequence[float]

    def apply(self, features_col: str) -> str:
        """Return SQL for the standardized array, unrolled per element because Spark has no codegen for lambdas."""
        indexed_params = enumerate(zip(self.centers, self.spreads))
        scaled_expr = array(
            f"({features_col}[{i}] - {double(center)}) / {double(scale)}"
            for i, (center, scale) in indexed_params
        )
        return f"IF({features_col} IS NULL, NULL, {scaled_expr})"


def fit_scaling(df: DataFrame) -> ScalingParams | None:
    """Compute the mean and population standard deviation of each ``features`` element, or ``None`` for empty input.

    A constant feature is centered on its exact value and gets a scale of 1.
    """
    summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
    # Group by a constant so that empty input yields no rows; a global summary would fail on it.
    grouped = df.selectExpr("features", "true AS everything").groupBy("everything")
    summary_rows = grouped.agg(
        summarizer.summary(array_to_vector("features"))
    ).collect()
    if not summary_rows:
        return None
    n, means, variances, min_values, max_values = summary_rows[0][1]
    centers, scales = [], []
    for mean, variance, min_value, max_value in zip(
        means, variances, min_values, max_values
    ):
        centers.append(float(min_value if min_value == max_value else mean))
        scales.append(
            1.0 if min_value == max_value else math.sqrt(variance * (n - 1) / n) or 1.0
        )
    return ScalingParams(centers, scales)
