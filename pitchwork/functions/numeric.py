"""SQL expressions for missing values, infinities and approximate equality. Null and NaN both count as missing."""

INFINITY = "double('inf')"


def nan_to_null(value: str) -> str:
    return f"nanvl(double({value}), NULL)"


def is_missing(value: str) -> str:
    return f"({nan_to_null(value)} IS NULL)"


def is_finite(value: str) -> str:
    """Check that a value is finite; false for null. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"coalesce(abs(double({value})) < {INFINITY}, false)"


def is_infinite(value: str) -> str:
    return f"(abs(double({value})) <=> {INFINITY})"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, double({value}), NULL)"


def is_close(left: str, right: str, tolerance: float) -> str:
    """Check that both values are non-null and differ by at most ``tolerance * max(1, abs(left), abs(right))``."""
    return f"coalesce(abs({left} - {right}) <= {tolerance!r}D * greatest(1D, abs({left}), abs({right})), false)"


def exceeds_float32_tolerance(stored: str, computed: str) -> str:
    """Check whether the stored and computed values differ by more than float32 rounding error."""
    return f"(abs(({computed}) - {stored}) > 1e-6D + 1e-5D * abs({stored}))"


def ceil_div(dividend: str, divisor: object) -> str:
    """Compute the exact ceiling division of non-negative integers."""
    return f"((({dividend}) + {divisor} - 1) div {divisor})"
