"""SQL expression builders for arithmetic on daily time series stored as arrays."""


def array_sum(values: str, zero: str = "0D") -> str:
    """Return SQL that sums an array. The ``zero`` literal determines the result type."""
    return f"aggregate({values}, {zero}, (so_far, term) -> so_far + term)"


def sum_of_squares(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + double(term) * term)"


def zip_with_lag(values: str, lag: int | str, merge_expr: str) -> str:
    """Return SQL that evaluates ``merge_expr`` on each ``(later, earlier)`` pair of values ``lag`` days apart."""
    length = f"greatest(size({values}) - {lag}, 0)"
    return f"""
        zip_with(slice({values}, {lag} + 1, {length}), slice({values}, 1, {length}),
            (later, earlier) -> {merge_expr})
    """


def differences(values: str, lag: int) -> str:
    return zip_with_lag(values, lag, "later - earlier")
