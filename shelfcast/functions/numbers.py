"""Number expressions: text conversion to stored types, cents rounding, price drift and noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# Text accepted as an integer: optional sign and digits, optionally a zero fraction such as 120.0.
INTEGER_TEXT = r"^[+-]?\d+\z"
INTEGER_ZERO_FRACTION_TEXT = r"^[+-]?\d+(\.0*)?\z"


def rounded_cents(value: Column) -> Column:
    """Round a decimal to cents, half away from zero (exact decimal arithmetic)."""
    return F.round(value, 2)


def decimal_text(text: Column) -> Column:
    """Decimal text as DECIMAL(38,18), exact to 18 places; null when it is not a plain decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)"))


def cents_within(value: Column, limit: int, precision: int) -> Column:
    """Round to cents and keep the value when its magnitude stays below ``limit``; else null."""
    cents = rounded_cents(value)
    return F.when(F.abs(cents) < F.lit(limit), cents.cast(f"decimal({precision},2)"))


def integer_text(text: Column, allow_zero_fraction: bool = False, kind: str = "bigint") -> Column:
    """Integer text as ``kind``; null when it is not an integer or does not fit."""
    pattern = INTEGER_ZERO_FRACTION_TEXT if allow_zero_fraction else INTEGER_TEXT
    whole = F.regexp_replace(text, r"\.0*\z", "") if allow_zero_fraction else text
    return F.when(text.rlike(pattern), whole.try_cast(kind))


def unit_hash(*parts: Column) -> Column:
    """A deterministic number in [0, 1) from the given columns (xxhash64, 53 bits)."""
    h = F.xxhash64(*parts)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(2**53))


def price_jitter(seed: int, product_id: Column, days_ago: Column, width: float = 0.005) -> Column:
    """Uniform noise in [-width, width], independent per product and day, repeatable for a seed."""
    u = unit_hash(F.lit(seed), product_id, days_ago)
    return (u * 2 - 1) * F.lit(width)


def drift_price(base: Column, annual_rate: Column, days_ago: Column, noise: Column) -> Column:
    """Back-date a price: ``base × (1 − rate × d / 365 + noise)`` rounded to cents; day 0 is ``base``.

    Time runs backwards here, so a category whose prices rise was cheaper in the past.
    Each day starts from the base price, so changes never compound.
    """
    factor = F.lit(1.0) - annual_rate * days_ago / F.lit(365.0) + noise
    adjusted = base.cast("double") * factor
    cents = F.round(adjusted.cast("decimal(38,10)"), 2)
    return F.when(days_ago == 0, base).otherwise(cents.cast("decimal(10,2)"))
