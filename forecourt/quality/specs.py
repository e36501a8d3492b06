"""Parse vehicle specifications from text and impute missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_iso_date
from forecourt.functions.listings import all_not_null
from forecourt.functions.logic import all_of
from forecourt.functions.numbers import is_finite_positive
from forecourt.operators.joins import LookupTable
from forecourt.operators.quantiles import lower_medians
from forecourt.schema import MODEL_KEYS

_DIGITS_PATTERN = r"[0-9]++(?:,[0-9]++)*+"
_AMOUNT_PATTERN = rf"{_DIGITS_PATTERN}(?:\.{_DIGITS_PATTERN})?"

_LENGTH_COLUMNS = (
    "back_legroom",
    "front_legroom",
    "height",
    "length",
    "wheelbase",
    "width",
)

# Engine specs required by the cleaning rules, mapped to the columns that record their source.
_ENGINE_SPECS = {
    "horsepower": "horsepower_source",
    "engine_displacement": "displacement_source",
}
_ALL_YEARS = "all"


def _extract_number(column: str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group without commas, or an empty string if there is no full match."""
    return F.replace(
        F.regexp_extract(column, rf"\A{pattern}\z", group), F.lit(","), F.lit("")
    )


def _parse_rating(column: str, unit: str, output_column: str) -> list[Column]:
    """The amount and the engine speed in text like `325 hp @ 6,250 RPM` or `325 hp`."""
    pattern = f"({_AMOUNT_PATTERN}) {unit}(?: @ ({_DIGITS_PATTERN}) RPM)?"
    rpm_text = _extract_number(column, pattern, 2)
    rpm = rpm_text.try_cast("int")
    is_valid = (rpm_text == "") | rpm.isNotNull()
    amount = F.when(is_valid, _extract_number(column, pattern).try_cast("double"))
    return [amount.alias(output_column), rpm.alias(f"{column}_rpm")]


def parse_vehicle_specs(listings: DataFrame) -> DataFrame:
    """Parse dates, dimensions, power and torque into typed columns. Malformed values are null."""
    return listings.select(
        "listing_id",
        parse_iso_date(F.col("listed_date")).alias("listed_on"),
        *(
            _extract_number(c, f"({_AMOUNT_PATTERN}) in")
            .try_cast("double")
            .alias(f"{c}_in")
            for c in _LENGTH_COLUMNS
        ),
        _extract_number("fuel_tank_volume", f"({_AMOUNT_PATTERN}) gal")
        .try_cast("double")
        .alias("tank_gal"),
        _extract_number("maximum_seating", f"({_DIGITS_PATTERN}) seats")
        .try_cast("int")
        .alias("seats"),
        *_parse_rating("power", "hp", "power_hp"),
        *_parse_rating("torque", "lb-ft", "torque_lbft"),
    )


def fill_engine_specs(listings: DataFrame) -> DataFrame:
    """Impute missing or invalid horsepower and displacement so that cleaning keeps the row.

    Uses the lower median for the same model and year, falling back to that of the model. Two new
    columns record each value's source: `own`, `model_year`, `model` or `none`.
    """
    medians = LookupTable(_median_specs(listings), [*MODEL_KEYS, "_years"])
    # Join only the incomplete rows to avoid shuffling the rest.
    is_complete = all_of(
        is_finite_positive(F.col(spec)) for spec in _ENGINE_SPECS
    ).eqNullSafe(True)
    df = incomplete = listings.filter(~is_complete)
    for source, year_key in {
        "model_year": _year_key(),
        "model": F.lit(_ALL_YEARS),
    }.items():
        keyed_incomplete = incomplete.withColumn("_years", year_key)
        joined = medians.join_to(
            df.withColumn("_years", year_key), "left", keyed_incomplete
        )
        df = joined.withColumnRenamed("usual", f"_{source}")
    df = df.unionByName(listings.filter(is_complete), allowMissingColumns=True)

    imputed_columns = {}
    for spec, source_column in _ENGINE_SPECS.items():
        candidates = {
            "own": F.when(is_finite_positive(F.col(spec)), F.col(spec)),
            "model_year": F.col("_model_year")[spec],
            "model": F.col("_model")[spec],
        }
        sources = (
            F.when(value.isNotNull(), source) for source, value in candidates.items()
        )
        imputed_columns[spec] = F.coalesce(*candidates.values())
        imputed_columns[source_column] = F.coalesce(*sources, F.lit("none"))
    return df.withColumns(imputed_columns).drop("_years", "_model_year", "_model")


def _year_key() -> Column:
    return F.col("year").cast("string")


def _median_specs(listings: DataFrame) -> DataFrame:
    """Compute a `usual` struct of medians per model and `_years` (one model year or all years)."""
    keys = [*MODEL_KEYS, "_years"]
    values = (
        listings.withColumn(
            "_years", F.explode(F.array(_year_key(), F.lit(_ALL_YEARS)))
        )
        .filter(all_not_null(*keys))
        .unpivot(keys, list(_ENGINE_SPECS), "spec", "value")
        .filter(is_finite_positive(F.col("value")))
    )
    medians = lower_medians(values, [*keys, "spec"], "value", "median")
    pivot_exprs = (
        F.max(F.when(F.col("spec") == s, F.col("median"))).alias(s)
        for s in _ENGINE_SPECS
    )
    return medians.groupBy(*keys).agg(F.struct(*pivot_exprs).alias("usual"))
