"""Ratio and rounding expressions that are robust to floating-point error."""

from __future__ import annotations


def ratio(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def percent(count: str, total: str, decimals: int | None = None) -> str:
    """Return `count` as a percentage of `total`, or null if `total` is 0.

    If `decimals` is set, round half away from zero using integer arithmetic, so ties are exact.
    """
    if decimals is None:
        return ratio(f"100 * ({count})", total)
    scale = 10**decimals
    scaled_pct = (
        f"(abs({count}) * {200 * scale}L + ({total})) div nullif(2 * ({total}), 0)"
    )
    return f"(if(({count}) < 0, -1, 1) * ({scaled_pct}) / {scale}D)"


def fixed_point(value: str, decimals: int) -> str:
    """Cast a coordinate to decimal, rounding its shortest representation half away from zero.

    Overflow returns null, so that a single out-of-range record cannot fail a streaming query.
    """
    return f"try_cast({value} AS decimal({decimals + 3}, {decimals}))"


def millionths(value: str) -> str:
    """Convert a coordinate or similarity score to an integer number of millionths."""
    return f"bigint({fixed_point(value, 6)} * 1000000)"


def floor_div(value: str, divisor: int) -> str:
    """Return the integer quotient, rounded down even when `value` is negative."""
    return f"((({value}) - pmod({value}, {divisor}L)) div {divisor}L)"
