"""Numeric column expressions: parsing, money, yields and liquidity math.

Everything here returns a native ``Column`` so it runs inside whole-stage
code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent, surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The textual tokens the site collector treats as a missing number.
NON_FINITE_TOKENS = ["NaN", "nan", "NAN", "Inf", "INF", "-Inf", "-INF"]

Q96 = float(2**96)


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (so '1d', '0x1f', '12%' are not)."""
    return text.rlike(DECIMAL_TEXT)


def parse_number(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL.

    Spark's own cast also accepts '1d', 'NaN' and 'Infinity'; those are not
    numbers to the collectors.  A finite text can still overflow to infinity
    (``1e400``), which is nulled as well.
    """
    value = F.trim(text).try_cast("double")
    return F.when(is_decimal_text(text) & (F.abs(value) < F.lit(float("inf"))), value)


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def to_decimal38(x: Column) -> Column:
    """A number as decimal(38,18) from its shortest decimal text; out of range is NULL."""
    return x.try_cast("decimal(38,18)")


def text_to_decimal38(text: Column) -> Column:
    """Metric text to decimal(38,18).

    Trim; empty text and 'nan' in any case give NULL; remove every ',' and '%'
    without rescaling; anything that is then not a decimal number gives NULL;
    more than 20 digits before the point gives NULL.
    """
    trimmed = F.trim(text)
    cleaned = F.translate(trimmed, ",%", "")
    ok = (
        trimmed.isNotNull()
        & (trimmed != "")
        & (F.lower(trimmed) != "nan")
        & cleaned.rlike(DECIMAL_TEXT)
    )
    return F.when(ok, cleaned.try_cast("decimal(38,18)"))


def round2(x: Column) -> Column:
    """Round to 2 decimals by the exact binary value, ties to even.

    ``format_number`` rounds the exact binary expansion (2.675 is stored as
    2.67499999... and gives 2.67), which is how the collectors round.
    """
    text = F.regexp_replace(F.format_number(x, 2), ",", "")
    return F.when(is_finite(x), text.cast("double")).otherwise(x)


def fee_apr(tvl: Column, volume: Column, fee_rate: float = 0.0025) -> Column:
    """Yearly fee APR in percent of a pool with the given TVL and 24-hour volume.

    0 when TVL is not positive; NULL when either input is NULL.  The operation
    order (volume * rate * 365 / tvl * 100) is kept so results match exactly.
    """
    apr = volume * F.lit(fee_rate) * F.lit(365) / tvl * F.lit(100)
    return (
        F.when(tvl.isNull() | volume.isNull(), F.lit(None).cast("double"))
        .when(tvl <= 0, F.lit(0.0))
        .otherwise(apr)
    )


def effective_apy(apy: Column, apy_base: Column, apy_reward: Column) -> Column:
    """The stated APY, else base plus reward (NULL if either part is missing)."""
    return F.coalesce(apy, apy_base + apy_reward)


def decode_sqrt_price(q96_text: Column) -> Column:
    """A Q64.96 fixed-point square-root price (unbounded integer text) as a double."""
    return q96_text.try_cast("double") / F.lit(Q96)


def tick_to_sqrt_price(tick: Column) -> Column:
    """sqrt(1.0001 ** tick), the square-root price at a tick boundary."""
    return F.sqrt(F.pow(F.lit(1.0001), tick.cast("double")))


def position_amounts(liquidity: Column, cur: Column, tick_lower: Column, tick_upper: Column):
    """Token amounts (raw units) a concentrated-liquidity position holds.

    ``cur`` is the pool's square-root price.  Reversed tick bounds are
    swapped.  With ``p`` the price clamped to the range:
    amount0 = L*(hi-p)/(p*hi) while the price is below the upper bound, and
    amount1 = L*(p-lo) while it is above the lower bound.
    Returns ``(amount0, amount1, lo, hi)``.
    """
    a = tick_to_sqrt_price(tick_lower)
    b = tick_to_sqrt_price(tick_upper)
    lo = F.least(a, b)
    hi = F.greatest(a, b)
    p = F.least(F.greatest(cur, lo), hi)
    amount0 = F.when(cur < hi, liquidity * (hi - p) / (p * hi)).otherwise(F.lit(0.0))
    amount1 = F.when(cur > lo, liquidity * (p - lo)).otherwise(F.lit(0.0))
    return amount0, amount1, lo, hi
