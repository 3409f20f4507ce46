"""Column helpers with IEEE floating-point semantics.

Spark's ANSI mode raises on division by zero and ``ln`` returns null for
non-positive input.  The indicators are defined with IEEE results instead
(±inf, NaN), and a later null filter must not drop those rows, so every
division and logarithm in the indicator code goes through these helpers.
NaN is never treated as null here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` giving ±inf or NaN on a zero divisor instead of an error or null."""
    a, b = col_(a), col_(b)
    return (F.when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF))
                   .when(a.isNotNull(), F.lit(NAN)))
             .otherwise(a / b))


def ieee_log(x: Column | str) -> Column:
    """Natural log with ``ln(0) = -inf`` and ``ln(x < 0) = NaN``; NaN and null pass through."""
    x = col_(x)
    return (F.when(x > 0, F.ln(x)).when(x == 0, F.lit(-INF))
            .when(x < 0, F.lit(NAN)).otherwise(x))


def ieee_sqrt(x: Column | str) -> Column:
    """Square root with NaN for negative input (Spark already does this; kept explicit)."""
    x = col_(x)
    return F.when(x < 0, F.lit(NAN)).otherwise(F.sqrt(x))


def is_finite(x: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = col_(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def zero_if_not_finite(x: Column | str) -> Column:
    """Null, NaN and ±inf become 0.0."""
    x = col_(x)
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the scaled value.

    ``round(x * 10^d) / 10^d`` is used rather than ``round(x, d)`` so that the
    result matches engines that round the binary product the same way.
    """
    scale = float(10 ** digits)
    return F.round(col_(x) * F.lit(scale)) / F.lit(scale)


#: Coefficients of Hart's rational approximation of the normal distribution's tail, highest power first.
NORMAL_TAIL = (
    (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931,
     220.206867912376),
    (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831,
     793.826512519948, 440.413735824752))


def normal_cdf(x: Column | str) -> Column:
    """The standard normal distribution function, within 1e-14 of the exact value.

    Beyond 7.07 standard deviations a continued fraction takes over.  Null gives null and NaN gives NaN.
    """
    x = col_(x)
    size = F.abs(x)

    def polynomial(coefficients: tuple[float, ...]) -> Column:
        value = F.lit(coefficients[0])
        for c in coefficients[1:]:
            value = value * size + F.lit(c)
        return value

    fraction = size + 0.65
    for k in (4, 3, 2, 1):
        fraction = size + F.lit(float(k)) / fraction
    density = F.exp(-size * size / 2)
    above, below = NORMAL_TAIL
    tail = (F.when(F.isnan(x), x).when(size < 7.07106781186547, density * polynomial(above) / polynomial(below))
            .when(size < 38, density / fraction / math.sqrt(2 * math.pi)).when(size >= 38, 0.0))
    return F.when(x > 0, 1 - tail).otherwise(tail)
