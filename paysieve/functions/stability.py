"""SQL expressions for the population stability index (PSI) and the two-sample Kolmogorov-Smirnov test."""

from __future__ import annotations

from dataclasses import dataclass

from paysieve.functions.literals import array, double
from paysieve.functions.numeric import array_sum, snap_to_zero, round_exact

EDGE_DECIMALS = 9
WARNING_PSI = 0.10
ALERT_PSI = 0.25
SIGNIFICANCE_LEVEL = 0.01


@dataclass(frozen=True)
class BinningConfig:
    """PSI binning settings. The reference data is split into ``bins`` equal-frequency bins.

    ``smoothing`` is added to each bin's proportion to avoid log(0) for empty bins.
    """

    bins: int = 10
    smoothing: float = 1e-4

    def __post_init__(self) -> None:
        if self.bins < 2 or not self.smoothing > 0:
            raise ValueError(
                "the stability index needs at least two bins and a positive smoothing"
            )

    @property
    def quantiles(self) -> tuple[float, ...]:
        """The reference quantile levels that define the bin edges."""
        return tuple(i / self.bins for i in range(1, self.bins))

    def bin_of(self, value: str, edges: str) -> str:
        """Compute the bin index as the number of edges <= ``value``."""
        return " + ".join(
            f"IF(get({edges}, {i}) <= {value}, 1, 0)" for i in range(self.bins - 1)
        )

    def counts(self, bin_index: str, weight: str = "1L") -> str:
        """Build an aggregate that returns an array of weighted counts, one per bin."""
        return array(
            f"sum(IF({bin_index} = {i}, {weight}, 0L))" for i in range(self.bins)
        )

    def shares(self, counts: str, total: str, n_bins: str) -> str:
        """Convert the first ``n_bins`` counts to smoothed proportions that sum to 1."""
        smoothing = double(self.smoothing)
        share = f"(try_divide(in_bin, {total}) + {smoothing}) / (1D + ({n_bins}) * {smoothing})"
        return f"transform(slice({counts}, 1, {n_bins}), in_bin -> {share})"


def bin_edges(quantiles: str) -> str:
    """Convert ascending quantiles to bin edges, rounding and deduplicating to merge near-equal values."""
    return f"array_distinct(transform({quantiles}, q -> {round_exact('q', EDGE_DECIMALS)} + 0D))"


def psi_term(reference_share: str, current_share: str) -> str:
    """Compute one bin's contribution to the PSI, which is never negative."""
    return snap_to_zero(
        f"({current_share} - {reference_share}) * ln({current_share} / {reference_share})"
    )


def psi(reference_shares: str, current_shares: str) -> str:
    """Compute the PSI from two arrays of bin proportions, or 0 if either sample is empty."""
    terms = f"zip_with({reference_shares}, {current_shares}, (r, c) -> {psi_term('r', 'c')})"
    return f"coalesce({array_sum(terms)}, 0D)"


def drift_status(psi_value: str) -> str:
    """Map a PSI value to a drift alert level."""
    return f"""CASE
        WHEN {psi_value} >= {double(ALERT_PSI)} THEN 'ALERT_SIGNIFICANT_DRIFT'
        WHEN {psi_value} >= {double(WARNING_PSI)} THEN 'WARNING_MODERATE_DRIFT'
        ELSE 'STABLE' END"""


def ks_p_value(statistic: str, n: str, m: str) -> str:
    """Compute the asymptotic two-sided p-value from the Kolmogorov distribution, to 6 decimals.

    For a scaled statistic below 0.1 the series converges too slowly, so its limit of 1 is used.
    """
    scaled = f"({statistic} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"
    term = f"IF(k % 2 = 1, 2D, -2D) * exp(-2D * k * k * pow({scaled}, 2))"
    rounded = round_exact("p", 6)
    series = f"aggregate(sequence(1, 100), 0D, (p, k) -> p + {term}, p -> {rounded})"
    return f"IF({scaled} >= 0.1D, {series}, 1D)"
