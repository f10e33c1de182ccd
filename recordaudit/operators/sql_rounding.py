"""Exact rounding of integer ratios in DuckDB SQL text.

The SQL restatements of the audit queries round means and shares from exact
integer sums and counts, so they agree digit for digit with the decimal
rounding of the DataFrame operators.
"""


def half_up(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero to ``places`` decimals, as DOUBLE."""
    scale = 10**places
    q = f"((2 * abs(({num})::HUGEINT) * {scale} + ({den})) // (2 * ({den})))"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * {q} / {scale}.0 END)"


def half_even_units(num: str, den: str, places: int) -> str:
    """num / den rounded half to even, as an integer count of 10^-places units (sign kept)."""
    scale = 10**places
    a = f"(abs(({num})::HUGEINT) * {scale})"
    q0 = f"({a} // ({den}))"
    r = f"({a} - {q0} * ({den}))"
    q = (
        f"({q0} + CASE WHEN 2 * {r} > ({den}) THEN 1 WHEN 2 * {r} = ({den}) THEN {q0} % 2 ELSE 0 END)"
    )
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * {q} END)"


def half_even(num: str, den: str, places: int) -> str:
    """num / den rounded half to even to ``places`` decimals, as DOUBLE."""
    return f"({half_even_units(num, den, places)} / {10**places}.0)"
