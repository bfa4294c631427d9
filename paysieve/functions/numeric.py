"""Numeric SQL expressions that handle null, NaN and infinity the same way with ANSI mode on or off.

Arguments are SQL expressions. Most are repeated in the generated SQL, so pass column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from paysieve.functions.literals import array, double, double_array

EPSILON = 1e-12

_MAX_UNROLLED_EDGES = 64


def is_finite(x: str) -> str:
    """Check whether ``x`` is finite. Spark orders NaN above infinity, so one comparison is enough."""
    return f"(abs({x}) < double('inf'))"


def all_finite(columns: Sequence[str]) -> str:
    """Check that no column is null, NaN or infinite. The result is never null.

    Multiplying 0 by every column gives 0 only if all are finite. One predicate plans far faster than one per column.
    """
    return f"((0D * {' * '.join(columns)}) <=> 0D)"


def finite_or(x: str, default: float | None = None) -> str:
    """Return ``x`` if it is finite, otherwise ``default``."""
    return f"IF({is_finite(x)}, {x}, {'NULL' if default is None else double(default)})"


def is_probability(x: str) -> str:
    """Check whether ``x`` is in [0, 1]."""
    return f"({x} >= 0D AND {x} <= 1D)"


def is_label(x: str) -> str:
    """Check whether ``x`` is a valid label: 0 (legitimate) or 1 (fraud)."""
    return f"({x} IN (0, 1))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip(x: str) -> str:
    """Clip ``x`` to [0, 1]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN ({x}) < 0D THEN 0D WHEN ({x}) > 1D THEN 1D ELSE ({x}) END"


def snap_to_zero(x: str) -> str:
    """Replace values within ``EPSILON`` of 0 with exactly 0 to remove floating-point noise."""
    return f"IF(abs({x}) <= {double(EPSILON)}, 0D, {x})"


def sigmoid(x: str) -> str:
    """Convert the log-odds ``x`` to a probability."""
    return f"(1D / (1D + exp(-({x}))))"


def array_sum(values: str, start: float = 0.0) -> str:
    """Sum an array of doubles, using ``start`` as the initial value."""
    return f"aggregate({values}, {double(start)}, (so_far, entry) -> so_far + entry)"


def log_scale_bin(x: str, resolution: int) -> str:
    """Assign ``x`` to a signed log-scale histogram bin, preserving order without needing a known range.

    The full range of finite doubles spans about 1,400 times ``resolution`` bins.
    """
    return f"int(floor(signum({x}) * log1p(abs(double({x}))) * {resolution}))"


def round_exact(x: str, digits: int) -> str:
    """Round the exact binary value of ``x`` half to even, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.175 as a
    tie although the double is slightly smaller. Here an apparent tie is broken by the sign of the
    rounding error from scaling, recovered by splitting ``x`` into two 26-bit parts (Dekker, 1971).
    """
    if not 0 <= digits <= 11:
        raise ValueError("exact rounding supports 0 to 11 decimals")
    scale = double(10**digits)
    scaled = f"(({x}) * {scale})"
    split_product = f"(({x}) * {double(2**27 + 1)})"
    high_part = f"({split_product} - ({split_product} - ({x})))"
    rounding_error = (
        f"(({high_part} * {scale} - {scaled}) + (({x}) - {high_part}) * {scale})"
    )
    return f"""CASE
        WHEN abs({scaled}) >= {double(2**52)} THEN ({x})
        WHEN abs({scaled} - rint({scaled})) = 0.5D
            THEN rint({scaled} + signum({rounding_error}) * 0.5D) / {scale}
        ELSE rint({scaled}) / {scale} END"""


def _binary_search_expr(edges: Sequence[float], x: str, result_expr: str) -> str:
    """Binary search any number of edges. In ``result_expr``, ``seen`` is the number of edges <= ``x``."""
    strides = array(str(1 << bit) for bit in reversed(range(len(edges).bit_length())))
    step_expr = (
        f"IF(get({double_array(edges)}, seen + stride - 1) <= {x}, seen + stride, seen)"
    )
    return (
        f"aggregate({strides}, 0, (seen, stride) -> {step_expr}, seen -> {result_expr})"
    )


def count_at_most(edges: Sequence[float], x: str) -> str:
    """Count the ascending ``edges`` that are <= ``x``. Small searches are unrolled so they can use codegen."""

    def unroll(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({x} < {double(edges[mid])}, {unroll(low, mid)}, {unroll(mid + 1, high)})"

    return (
        unroll(0, len(edges))
        if len(edges) <= _MAX_UNROLLED_EDGES
        else _binary_search_expr(edges, x, "seen")
    )


def interpolate(x: str, knots_x: Sequence[float], knots_y: Sequence[float]) -> str:
    """Interpolate linearly between the knots, clamping to the endpoint values outside their range."""
    xs = double_array(knots_x)
    ys = double_array(knots_y)
    fraction = f"({x} - {xs}[seen - 1]) / ({xs}[seen] - {xs}[seen - 1])"
    result_expr = f"""CASE
        WHEN {x} IS NULL THEN NULL
        WHEN seen = 0 THEN {double(knots_y[0])}
        WHEN seen = {len(knots_x)} THEN {double(knots_y[-1])}
        ELSE {ys}[seen - 1] + ({ys}[seen] - {ys}[seen - 1]) * ({fraction}) END"""
    return _binary_search_expr(knots_x, x, result_expr)
