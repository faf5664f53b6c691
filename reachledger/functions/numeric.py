"""Sums, means and rounding with decimal accuracy at the speed of double arithmetic.

Rates and monetary amounts have few decimal places but are stored as doubles. Summing them directly causes
partition-dependent floating-point error that affects ties: a mean of exactly 0.03 could miss a 0.03 benchmark.
Values are therefore summed as integer millionths, which is exact and order-independent up to 2**53. Totals can
far exceed that limit, so their whole units and remaining millionths are summed separately and then combined
as decimals. Values with more decimal places keep ordinary double precision, and nothing overflows.
Summing with Spark's high-precision decimal type would take about three times as long.

All aggregates ignore null and NaN, and return null if no values remain.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MILLION = 1e6

# Relative error that can accumulate over about a dozen floating-point operations.
_RELATIVE_EPSILON = 2.0**-49


def number(col_name: str) -> Column:
    """Replace NaN with null in a double column. Spark orders NaN above all numbers, so it would pass any minimum."""
    return F.expr(f"nanvl(`{col_name}`, NULL)")


def is_finite(col_name: str) -> Column:
    """Return true for values that are not null, NaN or infinite."""
    return F.abs(col_name) < float("inf")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_half_up(value: Column, places: int) -> Column:
    """Round the result of a short calculation, with ties rounded away from zero.

    A product or quotient that is an exact tie in decimal may be slightly smaller in binary, so the value
    is first scaled up by a relative epsilon.
    """
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * (scale * (1 + _RELATIVE_EPSILON))) / scale + 0.0


def round_sum_half_up(value: Column, places: int) -> Column:
    """Like ``round_half_up``, but for mixed-sign sums, where cancellation increases the relative error."""
    return round_half_up(round_half_up(value, places + 10), places)


def falls_below(value: Column, fraction: float, baseline: Column) -> Column:
    """Check ``value < fraction * baseline`` with floating-point tolerance. Values at the threshold return false."""
    threshold = baseline * fraction
    return value < threshold - F.abs(threshold) * _RELATIVE_EPSILON


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded to one decimal place."""
    return F.round(numerator * 100.0 / denominator, 1)


def _millionths_sql(col_name: str) -> str:
    col_sql = f"`{col_name}`"
    rounded_sql = f"rint({col_sql} * 1e6)"
    return f"nanvl(if({rounded_sql} / 1e6 = {col_sql}, {rounded_sql}, {col_sql} * 1e6), NULL)"


def _value_count_sql(col_name: str) -> str:
    return f"count(nanvl(`{col_name}`, NULL))"


def _aggregate_expr(sql: str, places: int | None) -> Column:
    return F.expr(sql if places is None else f"round({sql}, {places})")


def _units_sql(col_name: str) -> str:
    return f"nanvl(rint(`{col_name}`), NULL)"


def _remainder_sql(col_name: str) -> str:
    """Build SQL for the signed offset from the nearest integer, in millionths. Offsets mostly cancel when summed."""
    return f"nanvl({_millionths_sql(col_name)} - rint(`{col_name}`) * 1e6, 0)"


def _combine_units_and_millionths(
    units: str, millionths: str, places: int | None
) -> Column:
    """Compute ``units + millionths / 1e6``, switching to decimals when a double could lose precision."""
    double_sql = f"(({units}) * 1e6 + ({millionths})) / 1e6"
    decimal_sql = f"try_cast({units} AS DECIMAL(28, 0)) + try_cast({millionths} AS DECIMAL(28, 0)) * 0.000001"
    if places is not None:
        double_sql = f"round({double_sql}, {places})"
        decimal_sql = f"round({decimal_sql}, {places})"
    return F.expr(
        f"coalesce(if(abs({units}) > 1e9, double({decimal_sql}), NULL), {double_sql})"
    )


def total(col_name: str, places: int | None = None) -> Column:
    """Sum a column, rounding if ``places`` is given."""
    return _combine_units_and_millionths(
        f"sum({_units_sql(col_name)})", f"sum({_remainder_sql(col_name)})", places
    )


def sum_excluding_max(col_name: str, places: int | None = None) -> Column:
    """Sum a column and subtract its maximum, rounding if ``places`` is given."""
    sum_exprs = (
        f"sum({expr}) - max_by({expr}, nanvl(`{col_name}`, NULL))"
        for expr in (_units_sql(col_name), _remainder_sql(col_name))
    )
    return _combine_units_and_millionths(*sum_exprs, places)


def mean(col_name: str, places: int | None = None) -> Column:
    """Compute the unweighted mean of a column, rounding if ``places`` is given."""
    return _aggregate_expr(
        f"try_divide(sum({_millionths_sql(col_name)}), {_value_count_sql(col_name)} * 1e6)",
        places,
    )


def partial_mean_aggs(col_name: str) -> list[Column]:
    """Build partial aggregates ``<col_name>_sum`` and ``<col_name>_count`` to roll up with ``pooled_mean``."""
    return [
        F.expr(f"sum({_millionths_sql(col_name)}) AS `{col_name}_sum`"),
        F.expr(f"{_value_count_sql(col_name)} AS `{col_name}_count`"),
    ]


def partial_sum_aggs(col_name: str) -> list[Column]:
    """Build partial sums ``<col_name>_units`` and ``<col_name>_millionths`` to roll up with ``merge_partial_sums``."""
    return [
        F.expr(f"sum({_units_sql(col_name)}) AS `{col_name}_units`"),
        F.expr(f"sum({_remainder_sql(col_name)}) AS `{col_name}_millionths`"),
    ]


def merge_partial_sums(col_name: str, places: int | None = None) -> Column:
    """Merge ``partial_sum_aggs`` rows into a total, rounding if ``places`` is given."""
    return _combine_units_and_millionths(
        f"sum(`{col_name}_units`)", f"sum(`{col_name}_millionths`)", places
    )


def pooled_mean(
    col_name: str, *, over: WindowSpec | None = None, where: Column | None = None
) -> Column:
    """Merge ``partial_mean_aggs`` rows into a mean over a group or window, optionally filtered by ``where``."""

    def sum_partials(partial_col: str) -> Column:
        values = col(partial_col) if where is None else when(where, col(partial_col))
        return F.sum(values) if over is None else F.sum(values).over(over)

    return try_divide(
        sum_partials(f"{col_name}_sum"), sum_partials(f"{col_name}_count") * MILLION
    )
