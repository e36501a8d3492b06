"""Price bands and validation predicates for listing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.logic import all_of
from forecourt.functions.numbers import is_finite_positive

# Report labels for the low, middle and high bands, and the bounds of the middle band.
BANDS = ("bassa", "media", "alta")
BAND_LIMITS = (20_000, 50_000)

VIN_LENGTH = 17


def price_band(
    price: Column | None = None, limits: tuple[float, float] = BAND_LIMITS
) -> Column:
    """Bucket `price`. The middle band includes both limits; null and NaN map to the high band."""
    price = F.col("price") if price is None else price
    low, middle, high = BANDS
    return (
        F.when(price < limits[0], low).when(price <= limits[1], middle).otherwise(high)
    )


def has_price() -> Column:
    """Check that the price is finite and positive."""
    return is_finite_positive(F.col("price"))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. NaN and empty strings count as non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def has_vin() -> Column:
    """Check that the VIN is full length, which excludes placeholders such as `UNKNOWN`."""
    return F.length("vin") == VIN_LENGTH


def has_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
