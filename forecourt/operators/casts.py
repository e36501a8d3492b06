"""Type casting for raw string columns and already typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import numbers
from forecourt.functions.text import empty_to_null

INTEGER_TYPES = ("int", "bigint")


def cast_column(
    df: DataFrame,
    name: str,
    dtype: str,
    *,
    strict: bool = False,
    words: Sequence[str] = ()
) -> Column:
    """Cast column `name` to `dtype`, returning null for values that cannot be converted.

    Integer types truncate fractions, unless `strict` requires digit-only strings. Floating-point
    types accept decimal strings and the special literals in `words`, such as `NaN`.
    """
    column = F.col(name)
    source_type = df.schema[name].dataType.simpleString()
    if source_type == dtype:
        return column
    if (source_type, dtype) == ("float", "double"):
        # Cast via string so that 19999.99 does not become 19999.990234375.
        return column.cast("string").cast("double")
    if source_type != "string":
        return column.try_cast(dtype)
    if dtype == "boolean":
        return numbers.parse_boolean(column)
    if dtype in INTEGER_TYPES:
        return (numbers.parse_integer if strict else numbers.parse_truncated)(
            column, dtype
        )
    return numbers.parse_number(column, dtype, words)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns leniently: `2019.0` parses as an int, `NaN` as a float, invalid text as null."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: cast_column(df, name, dtype, words=numbers.NAN_OR_INFINITY)
            for name, dtype in target_types.items()
            if source_types[name] != dtype
        }
    )


def normalize_digits(df: DataFrame, *names: str) -> DataFrame:
    """Normalize numeric strings to fit any integer type, for audits that only check the format."""
    string_columns = (name for name in names if dict(df.dtypes)[name] == "string")
    return df.withColumns(
        {name: numbers.number_form(F.col(name)) for name in string_columns}
    )


def nullable_text(listings: DataFrame, name: str) -> Column:
    """Return a string column with missing values represented as null.

    A raw export, detected by its string `price` column, stores missing values as empty strings. A
    typed table has real nulls, so its empty strings are preserved.
    """
    is_raw = listings.schema["price"].dataType.simpleString() == "string"
    return empty_to_null(F.col(name)) if is_raw else F.col(name)
