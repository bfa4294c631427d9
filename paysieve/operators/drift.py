"""Drift between reference and current values: stability index and Kolmogorov-Smirnov test.

Both sides come in long form, with a ``value`` column and *series* columns such as the feature name.
The current side may also have *period* columns; every period is then compared with the one
reference of its series, which is never copied. All series and periods share the same jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from paysieve.functions import stability
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    double_array,
    create_literal_df,
    to_named_columns,
    case_when,
    text,
)
from paysieve.functions.numeric import is_finite
from paysieve.functions.stability import EDGE_DECIMALS, BinningConfig
from paysieve.operators.keyed import lookup_join
from paysieve.operators.running import running_totals
from paysieve.operators.selection import exact_quantiles
from paysieve.runtime import map_concurrently, materialize

TRACKED_FEATURES = ("amount", "v14", "v10", "v4", "v12")

_SAMPLE_SIZE_AGGS = {"n_reference": "sum(n_reference)", "n_current": "sum(n_current)"}


def get_common_features(features: Sequence[str], *sides: DataFrame) -> list[str]:
    """The features that every side has a column for."""
    shared = [
        name
        for name in dict.fromkeys(features)
        if all(name in side.columns for side in sides)
    ]
    if not shared:
        raise ValueError(f"none of the features {', '.join(features)} is on both sides")
    return shared


def _explode_features(
    wide: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    values = array(f"double({name})" for name in features)
    return wide.selectExpr(
        *keep, f"posexplode({values}) AS (feature_no, value)"
    ).filter(is_finite("value"))


def _with_feature_names(numbered: DataFrame, features: Sequence[str]) -> DataFrame:
    """Put the ``feature`` in the place of its ``feature_no``."""
    name = f"{array(map(text, features))}[feature_no] AS feature"
    return numbered.selectExpr(
        *(name if column == "feature_no" else column for column in numbered.columns)
    )


def unpivot_features(
    wide: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """The finite values of some columns in long form: ``feature`` and ``value``."""
    return _with_feature_names(_explode_features(wide, features, keep), features)


def _union_samples(reference: DataFrame, current: DataFrame) -> DataFrame:
    return with_sql_columns(
        reference, is_current="false", n_reference="1L", n_current="0L"
    ).unionByName(
        with_sql_columns(current, is_current="true", n_reference="0L", n_current="1L"),
        allowMissingColumns=True,
    )


def _with_bin_edges(summary: DataFrame, binning: BinningConfig) -> DataFrame:
    """Add ``edges``, interpolated between the ``landmarks``: values with the rank at which each ends."""
    position = "(n_ranked - 1) * q"
    below, above = (
        f"array_min(filter(landmarks, mark -> mark.last_rank > {edge}({position}))).value"
        for edge in ("floor", "ceil")
    )
    borders = f"transform({double_array(binning.quantiles)}, q -> {below} + ({above} - {below}) * ({position} % 1D))"
    return with_sql_columns(summary, edges=stability.bin_edges(borders)).drop(
        "n_ranked", "landmarks"
    )


def _rank_summary(
    counts: DataFrame,
    series: Sequence[str],
    periods: Sequence[str],
    binning: BinningConfig,
) -> DataFrame:
    """The KS statistic of each current sample and the bin edges of each reference sample.

    Between two current values the gap between the two distributions moves in one direction only,
    so its extremes lie at a current value or just before one.
    """
    measures = {"n_reference": series, "n_current": [*series, *periods]}
    ranked = running_totals(counts, "value", measures, ties=True)
    gaps = (
        f"abs(try_divide(n_current_{upto}, n_current_total) - try_divide(n_reference_{upto}, n_reference_total))"
        for upto in ("so_far", "before")
    )
    # At most five reference values lie within two ranks of each border between bins.
    is_landmark = f"""NOT is_current AND (n_reference_before - 2) * {binning.bins} DIV n_reference_total
        < (n_reference_so_far + 2) * {binning.bins} DIV n_reference_total"""
    summary = ranked.groupBy(*series, "is_current", *periods).agg(
        *to_named_columns(
            ks_statistic=f"max(greatest({', '.join(gaps)}))",
            n_ranked="max(n_reference_total)",
            landmarks=f"collect_list(IF({is_landmark}, struct(n_reference_so_far AS last_rank, value), NULL))",
        )
    )
    return materialize(_with_bin_edges(summary, binning))


def compare_distributions(
    reference: DataFrame,
    current: DataFrame,
    series: Sequence[str],
    periods: Sequence[str] = (),
    expected: DataFrame | None = None,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Exact PSI, KS statistic, p-value and status for each series and period of the current side.

    Series must not be null. Those listed in ``expected``, with their periods, get a row even
    without current values. An empty side counts as no drift.
    """
    series, sample = list(series), [*series, "is_current", *periods]
    sides = _union_samples(reference, current)
    counts = materialize(
        sides.groupBy(*sample, "value").agg(*to_named_columns(**_SAMPLE_SIZE_AGGS))
    )
    summary = _rank_summary(counts, series, periods, binning)

    edges = summary.filter("NOT is_current").select(*series, "edges")
    binned = lookup_join(counts, edges, series, spread_by="value", how="left").select(
        *sample,
        *to_named_columns(
            bin_no=binning.bin_of("value", "edges"),
            n_bins="array_size(edges) + 1",
            weight="n_reference + n_current",
        ),
    )
    parts = binned.unionByName(summary.drop("edges"), allowMissingColumns=True)
    if expected is not None:
        parts = parts.unionByName(
            with_sql_columns(expected, is_current="true"), allowMissingColumns=True
        )
    samples = parts.groupBy(*sample).agg(
        *to_named_columns(
            n_values="coalesce(sum(weight), 0L)",
            in_bins=binning.counts("bin_no", "weight"),
            n_bins="max(n_bins)",
            ks_statistic="coalesce(max(ks_statistic), 0D)",
        )
    )
    samples = with_sql_columns(
        samples, shares=binning.shares("in_bins", "n_values", "n_bins")
    )

    def of_reference(column: str) -> str:
        return f"max(IF(is_current, NULL, {column})) OVER (PARTITION BY {', '.join(series)})"

    paired = with_sql_columns(
        samples,
        n_reference=f"coalesce({of_reference('n_values')}, 0L)",
        reference_shares=of_reference("shares"),
    )
    report = paired.filter("is_current").select(
        *periods,
        *series,
        "n_reference",
        *to_named_columns(
            n_current="n_values", psi=stability.psi("reference_shares", "shares")
        ),
        "ks_statistic",
        *to_named_columns(
            ks_p_value=stability.ks_p_value("ks_statistic", "n_reference", "n_values")
        ),
    )
    return with_sql_columns(report, status=stability.drift_status("psi"))


def feature_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str] = TRACKED_FEATURES,
    binning: BinningConfig = BinningConfig(),
    periods: Sequence[str] = (),
    expected: DataFrame | None = None,
) -> DataFrame:
    """One row of drift figures for each of the features that both tables have, and each current period.

    The periods listed in ``expected`` get their rows even without values. Features go through the
    shuffles as numbers, and are named last.
    """
    shared = get_common_features(features, reference, current)
    if not periods:
        expected = reference.sparkSession.range(1, numPartitions=1)
    if expected is not None:
        expected = expected.selectExpr(
            *periods, f"explode(sequence(0, {len(shared) - 1})) AS feature_no"
        )
    sides = _explode_features(reference, shared), _explode_features(
        current, shared, periods
    )
    return _with_feature_names(
        compare_distributions(*sides, ["feature_no"], periods, expected, binning),
        shared,
    )


@dataclass(frozen=True)
class Bins:
    """Fixed bin edges per feature. A feature without edges has a single bin."""

    edges: Mapping[str, Sequence[float]]
    binning: BinningConfig = BinningConfig()

    @classmethod
    def fit(
        cls,
        reference: DataFrame,
        features: Sequence[str],
        binning: BinningConfig = BinningConfig(),
    ) -> Bins:
        """Bins between the exact quantiles of each feature's column."""
        found = exact_quantiles(
            unpivot_features(reference, features),
            "value",
            binning.quantiles,
            by="feature",
        )
        edges = {
            name: sorted({round(q, EDGE_DECIMALS) + 0.0 for q in found.get(name, ())})
            for name in features
        }
        return cls(edges, binning)

    @property
    def edges_sql(self) -> str:
        """SQL for the edges of a row's ``feature``."""
        return case_when(
            "feature", {name: double_array(edges) for name, edges in self.edges.items()}
        )

    def assign(self, wide: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The finite values of the features' columns in long form: ``feature`` and ``bin_no``."""
        all_edges = array(map(double_array, self.edges.values()))
        values = with_sql_columns(
            _explode_features(wide, list(self.edges), keep),
            edges=f"{all_edges}[feature_no]",
        )
        binned = with_sql_columns(
            values, bin_no=self.binning.bin_of("value", "edges")
        ).drop("value", "edges")
        return _with_feature_names(binned, list(self.edges))


def _compute_bin_proportions(
    reference: DataFrame, current: DataFrame, bins: Bins
) -> DataFrame:
    """Per feature: its edges, and each side's size, bin counts and bin shares."""
    everyone = with_sql_columns(
        create_literal_df(reference.sparkSession, feature=bins.edges),
        n_reference="0L",
        n_current="0L",
    )
    values = _union_samples(bins.assign(reference), bins.assign(current))
    per_bin = values.groupBy("feature", "bin_no").agg(
        *to_named_columns(**_SAMPLE_SIZE_AGGS)
    )
    binned = per_bin.unionByName(everyone, allowMissingColumns=True)
    sides = ("reference", "current")
    counted = binned.groupBy("feature").agg(
        *to_named_columns(
            **_SAMPLE_SIZE_AGGS,
            **{
                f"{side}_counts": bins.binning.counts("bin_no", f"n_{side}")
                for side in sides
            },
        )
    )
    shares = {
        f"{side}_shares": bins.binning.shares(
            f"{side}_counts", f"n_{side}", "size(edges) + 1"
        )
        for side in sides
    }
    return with_sql_columns(with_sql_columns(counted, edges=bins.edges_sql), **shares)


def psi_by_bin(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str] = TRACKED_FEATURES,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """The terms of the stability index: one row per bin of each feature with both sides."""
    shared = get_common_features(features, reference, current)
    per_feature = _compute_bin_proportions(
        reference, current, Bins.fit(reference, shared, binning)
    )
    per_bin = per_feature.filter("n_reference > 0 AND n_current > 0").selectExpr(
        "*", "explode(sequence(0, size(edges))) AS bin_no"
    )
    per_bin = per_bin.select(
        "feature",
        "bin_no",
        *to_named_columns(
            bin_low="get(edges, bin_no - 1)",
            bin_high="get(edges, bin_no)",
            n_reference="reference_counts[bin_no]",
            n_current="current_counts[bin_no]",
            reference_share="reference_shares[bin_no]",
            current_share="current_shares[bin_no]",
        ),
    )
    return with_sql_columns(
        per_bin, psi_term=stability.psi_term("reference_share", "current_share")
    )


def _sketch_quantiles(values: DataFrame, steps: int) -> dict[str, np.ndarray]:
    """Each feature's approximate quantiles 1/steps to 1, off by at most a quarter step in rank."""
    shares = double_array(step / steps for step in range(1, steps + 1))
    quantiles = to_named_columns(
        quantiles=f"percentile_approx(value, {shares}, {4 * steps})"
    )
    return {
        name: np.array(found)
        for name, found in values.groupBy("feature").agg(*quantiles).collect()
    }


def _approx_ks_statistic(first: np.ndarray, second: np.ndarray) -> float:
    points = np.concatenate([first, second])
    gaps = np.searchsorted(first, points, "right") - np.searchsorted(
        second, points, "right"
    )
    return np.abs(gaps).max() / len(first)


def screen_drift(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Approximate drift in two scans, without shuffling the values.

    The first scan sketches a thousand quantiles per side, which give the decile edges and put the
    KS statistic within 0.0025 of the exact one. The second counts the bins exactly.
    """
    steps = 1000
    shared = get_common_features(features, reference, current)
    past, present = map_concurrently(
        lambda side: _sketch_quantiles(unpivot_features(side, shared), steps),
        (reference, current),
    )
    deciles, gaps = dict.fromkeys(shared, ()), {}
    for name in past.keys() & present.keys():
        deciles[name] = [
            past[name][round(q * steps) - 1] for q in BinningConfig().quantiles
        ]
        gaps[name] = double(_approx_ks_statistic(past[name], present[name]))
    bins = Bins({name: sorted(set(edges)) for name, edges in deciles.items()})
    return _compute_bin_proportions(reference, current, bins).select(
        "feature",
        "n_reference",
        "n_current",
        *to_named_columns(
            edges=Bins(deciles).edges_sql,
            psi=stability.psi("reference_shares", "current_shares"),
            ks_statistic=case_when("feature", gaps, "0D"),
        ),
    )
