"""Exact decimal arithmetic over double prices.

Prices arrive as doubles but mean decimal quotes. Averages are computed over
the shortest decimal form of each price (Spark's double-to-decimal cast goes
through that form), so a two-decimal moving average rounds the way a person
reading the quotes would, half up, without binary floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Scale of the exact price representation: prices with up to ten decimals are
# represented exactly, and values stay inside a 64-bit unscaled long.
PRICE_SCALE = 10
PRICE_DECIMAL = f"decimal(38,{PRICE_SCALE})"


def is_finite(x: Column) -> Column:
    """True for finite numbers; false for NaN and infinities; null for null.

    A single use of ``x`` (NaN sorts above infinity in Spark), so a filter
    on it stays cheap when ``x`` is a field of a parsed payload.
    """
    return F.abs(x) < F.lit(float("inf"))


def exact_price(x: Column) -> Column:
    """Finite prices as exact decimals; null for null, NaN and infinities."""
    return F.when(is_finite(x), x.try_cast(PRICE_DECIMAL))


def running_total(x: Column, window: WindowSpec) -> Column:
    """Exact sum of the prices up to a row; null from where it overflows.

    One digit less than the widest decimal, so that a difference of two totals keeps
    all ten fraction digits.
    """
    return F.try_sum(F.coalesce(exact_price(x), F.lit(0))).over(window).try_cast("decimal(37,10)")


def exact_mean(total: Column, count: Column) -> Column:
    """Quotient of an exact decimal sum and a count.

    Sums up to 1e18 keep 20 fraction digits: far finer than the gap between a mean of
    10-decimal prices and a rounding tie, so rounding it later is exact. Larger sums
    keep ten, more than the doubles they come from.
    """
    count = count.cast("decimal(20,0)")
    return F.when(count > 0, F.coalesce(total.try_cast("decimal(28,10)") / count, F.try_divide(total, count)))


def rounded_mean(total: Column, exact_count: Column, count: Column, mean: Column, decimals: int) -> Column:
    """Half-up rounded mean of ``count`` finite prices, as a double.

    ``total`` is the exact sum of the ``exact_count`` prices that fit a decimal. Where
    some don't, or their sum doesn't, the double ``mean`` is rounded instead.
    """
    exact = F.when(exact_count == count, F.round(exact_mean(total, exact_count), decimals).cast("double"))
    return F.when(count > 0, F.coalesce(exact, F.round(mean, decimals)))


def rounded_difference(a: Column, b: Column, decimals: int) -> Column:
    """``a - b`` rounded half up, exact over the decimal forms of finite
    prices; NaN and infinities follow IEEE arithmetic; null if either is null."""
    exact = F.round(exact_price(a) - exact_price(b), decimals).cast("double")
    return F.coalesce(exact, F.round(a - b, decimals))
