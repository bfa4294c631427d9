"""Statistics for exploratory charts: box plots, density curves and class separation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.literals import (
    with_sql_columns,
    double,
    create_literal_df,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import snap_to_zero, is_finite, round_exact
from paysieve.operators.keyed import lookup_join
from paysieve.operators.metrics import compute_ranking_metrics
from paysieve.operators.selection import exact_quantiles
from paysieve.runtime import materialize

_FENCE_IQRS = 1.5

# At this many bandwidths from its center and beyond, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39.0


def box_plot(values_df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of ``value`` per group. Assumes few groups."""
    quartiles = exact_quantiles(values_df, "value", (0.25, 0.5, 0.75), group_col)
    quartile_exprs = {
        f"q{i + 1}": case_when(
            group_col, {group: double(qs[i]) for group, qs in quartiles.items()}, "0D"
        )
        for i in range(3)
    }
    margin = f"{double(_FENCE_IQRS)} * (q3 - q1)"
    is_inlier = f"value >= q1 - {margin} AND value <= q3 + {margin}"
    return (
        with_sql_columns(values_df.filter(is_finite("value")), **quartile_exprs)
        .groupBy(group_col)
        .agg(
            *to_named_columns(
                n_rows="count(*)",
                whisker_low=f"min(IF({is_inlier}, least(value, q1), q1))",
                **{name: f"max({name})" for name in quartile_exprs},
                whisker_high=f"max(IF({is_inlier}, greatest(value, q3), q3))",
                n_outliers=f"count_if(NOT ({is_inlier}))",
            )
        )
    )


def density_curves(
    values_df: DataFrame, group_cols: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``value`` per group on a uniform grid, using Scott's bandwidth.

    Each value contributes only to the grid points within the kernel cutoff, a small part of the grid
    that shrinks further as the data grows. Groups with a single distinct value are omitted.
    ``values_df`` is read several times and should be materialized.
    """
    group_stats_df = values_df.groupBy(*group_cols).agg(
        *to_named_columns(
            n_values="count(*)",
            bandwidth="pow(count(*), -0.2D) * stddev_samp(value)",
            lowest="min(value)",
            highest="max(value)",
        )
    )
    grids_df = (
        materialize(group_stats_df)
        .filter("lowest < highest AND bandwidth > 0D")
        .select(
            *group_cols,
            "n_values",
            "bandwidth",
            *to_named_columns(
                origin="lowest - 3D * bandwidth",
                step=f"((highest + 3D * bandwidth) - (lowest - 3D * bandwidth)) / {n_points - 1}",
            ),
        )
    )
    kernel_radius = f"{double(_KERNEL_CUTOFF)} * bandwidth"
    first_index = f"int(greatest(floor((value - {kernel_radius} - origin) / step), 0))"
    last_index = (
        f"int(least(ceil((value + {kernel_radius} - origin) / step), {n_points - 1}))"
    )
    distance = "((origin + point_no * step - value) / bandwidth)"
    normalizer = f"(n_values * bandwidth * {double(math.sqrt(2 * math.pi))})"
    contributions_df = (
        lookup_join(values_df, grids_df, group_cols, spread_by="value")
        .selectExpr("*", f"explode(sequence({first_index}, {last_index})) AS point_no")
        .select(
            *group_cols,
            "point_no",
            *to_named_columns(
                mass=f"exp(-0.5D * {distance} * {distance}) / {normalizer}"
            ),
        )
    )
    grid_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    ).select(
        *group_cols,
        "point_no",
        *to_named_columns(mass="0D", x="origin + point_no * step"),
    )
    return (
        contributions_df.unionByName(grid_points_df, allowMissingColumns=True)
        .groupBy(*group_cols, "point_no")
        .agg(
            *to_named_columns(
                x=snap_to_zero("max(x)"), density=snap_to_zero("sum(mass)")
            )
        )
    )


def class_separation(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank the elements of ``features`` by univariate class separation, using finite values only.

    Features are ranked by the distance of their ROC AUC from 0.5. Values are rounded to 9 decimals for
    the AUC, so that those differing only by floating-point noise count as ties. ``df`` is read twice.
    """
    values_df = df.selectExpr(
        "is_fraud", "posexplode(features) AS (feature_no, value)"
    ).filter(is_finite("value"))
    moments_df = values_df.groupBy("feature_no").agg(
        *to_named_columns(
            n_rows="count(*)",
            n_frauds="count_if(is_fraud = 1)",
            mean_fraud=snap_to_zero("avg(IF(is_fraud = 1, value, NULL))"),
            mean_legitimate=snap_to_zero("avg(IF(is_fraud = 0, value, NULL))"),
            correlation=snap_to_zero(
                "try_divide(covar_pop(value, is_fraud), stddev_pop(value) * stddev_pop(is_fraud))"
            ),
            both_vary="min(value) < max(value) AND min(is_fraud) < max(is_fraud)",
        )
    )
    auc_df = compute_ranking_metrics(
        with_sql_columns(values_df, score=round_exact("value", 9)), ["feature_no"]
    )
    report_df = create_literal_df(
        df.sparkSession, feature_no=range(len(feature_names)), feature=feature_names
    )
    report_df = report_df.join(moments_df, "feature_no", "left").join(
        auc_df.select("feature_no", "roc_auc"), "feature_no", "left"
    )
    order_by = f"{round_exact('abs(roc_auc - 0.5D)', 9)} DESC NULLS LAST, feature_no"
    return report_df.select(
        "feature",
        *to_named_columns(
            n_rows="coalesce(n_rows, 0L)", n_frauds="coalesce(n_frauds, 0L)"
        ),
        "mean_fraud",
        "mean_legitimate",
        *to_named_columns(correlation="IF(both_vary, correlation, NULL)"),
        "roc_auc",
        *to_named_columns(separation_rank=f"row_number() OVER (ORDER BY {order_by})"),
    )
