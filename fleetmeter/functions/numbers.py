"""Deterministic arithmetic that does not depend on row order or partitioning.

Floating-point addition is order-dependent, and the rounding differences would break ties in rankings.
Amounts are therefore summed exactly, to six decimal places.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact_sum(*amounts: str, where: str | None = None) -> Column:
    """Return the exact sum of the given columns over a group as a double, or null if there are no values.

    Whole units and millionths are summed separately as whole numbers, which avoids rounding error. This is several
    times faster than a wide decimal, which is deserialized for every row, and no amount can overflow it.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    units = " + ".join(f"rint({amount})" for amount in amounts)
    millionths = " + ".join(
        f"bigint(rint(({amount} - rint({amount})) * 1e6))" for amount in amounts
    )
    return F.expr(
        f"(sum({units}){filter_clause} * 1e6 + sum({millionths}){filter_clause}) / 1e6"
    )


def _millionths_sql(amounts: Iterable[str]) -> str:
    """Build SQL for the row-wise sum in millionths.

    As in `exact_sum`, whole units are summed separately so that cents are not lost next to very large amounts.
    """
    amounts = list(amounts)
    units = " + ".join(f"rint({amount})" for amount in amounts)
    return f"({units}) * 1e6 + ({' + '.join(f'rint(({amount} - rint({amount})) * 1e6)' for amount in amounts)})"


def row_total_sql(*amounts: str) -> str:
    """Build SQL for the row-wise sum of the given columns, avoiding floating-point error as in 0.1 + 0.2."""
    return f"(({_millionths_sql(amounts)}) / 1e6)"


def row_total(*amounts: str) -> Column:
    """Return `row_total_sql` as a Column."""
    return F.expr(row_total_sql(*amounts))


def total_is_positive_sql(*amounts: str) -> str:
    """Build SQL that checks whether the exact row-wise sum is positive (0.1 + 0.2 - 0.3 is not). Nulls count as 0."""
    return _millionths_sql(f"coalesce({amount}, 0)" for amount in amounts) + " > 0"


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0 or either input is null."""
    return F.try_divide(_to_column(dividend).cast("double"), divisor)


def relative_change(value: Column | str, baseline: Column | str) -> Column:
    """Return (value - baseline) / baseline as a fraction, or null if the baseline is 0 or either input is null."""
    return ratio(_to_column(value) - _to_column(baseline), baseline)


def round_for_ranking(value: Column | str) -> Column:
    """Round a double so that values differing only by floating-point error rank as ties."""
    return F.round(value, RANKING_DECIMALS)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
