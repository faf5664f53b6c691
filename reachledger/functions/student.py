"""Critical values of Student's t distribution for two-sided 95% confidence intervals."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, when

_COVERAGE = 0.95

# Above this cutoff, the series expansion in 1 / degrees is accurate to about twelve digits.
_MAX_EXACT_DEGREES = 200


def _central_probability(angle: float, degrees: int) -> float:
    """Compute P(|T| <= sqrt(degrees) * tan(angle)) as a finite series (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    parity = degrees % 2
    term, series = math.cos(angle) ** parity, 0.0
    for power in range(parity, degrees - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series *= math.sin(angle)
    return (angle + series) * 2 / math.pi if parity else series


@cache
def _solve_t_critical(degrees: int) -> float:
    low, high = 0.0, math.pi / 2
    while (mid := (low + high) / 2) not in (low, high):
        low, high = (
            (mid, high)
            if _central_probability(mid, degrees) < _COVERAGE
            else (low, mid)
        )
    return math.sqrt(degrees) * math.tan(mid)


def t_critical(degrees: Column) -> Column:
    """Return the t critical value for a column of degrees of freedom, or null where ``degrees`` is below 1."""
    z = NormalDist().inv_cdf((1 + _COVERAGE) / 2)
    # Cornish-Fisher expansion (Abramowitz and Stegun, 26.7.5).
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    approximation = sum(
        F.pow(degrees, -power) * coefficient
        for power, coefficient in enumerate(coefficients)
    )
    exact_values = expr(
        f"array({', '.join(f'{_solve_t_critical(dof)!r}D' for dof in range(1, _MAX_EXACT_DEGREES + 1))})"
    )
    return when(degrees > _MAX_EXACT_DEGREES, approximation).otherwise(
        get(exact_values, degrees.cast("int") - 1)
    )
