"""Name normalization and description tokenizers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes for Unicode words and whitespace. Plain \w and \s are ASCII-only in Spark.
WORD = r"\p{L}\p{N}_"
SPACE = r"\s\p{Z}\x1C-\x1F\x85"

Tokenizer = Callable[[Column], Column]


def strip(text: Column) -> Column:
    """Remove surrounding whitespace. Unlike `trim`, this includes tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A[{SPACE}]++|[{SPACE}]++\z", "")


def strip_leading(text: Column) -> Column:
    """Remove leading Unicode whitespace."""
    return F.regexp_replace(text, rf"\A[{SPACE}]++", "")


def has_text(text: Column) -> Column:
    """Check that `text` contains a non-whitespace character. Null input returns null."""
    return text.rlike(f"[^{SPACE}]")


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a make or model, so case and padding variants match."""
    return F.upper(strip(name))


def empty_to_null(text: Column) -> Column:
    """Convert an empty string to null."""
    return F.when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Convert null to an empty string."""
    return F.coalesce(text, F.lit(""))


def model_label(make: Column, model: Column, separator: str = "::") -> Column:
    """Build the composite key `MAKE::MODEL`, returning null if either name is null."""
    return F.concat(make, F.lit(separator), model)


def join_sorted(values: Column, separator: str) -> Column:
    """Sort an array in its element type's natural order and join it into a delimited string."""
    return F.array_join(F.sort_array(values).cast("array<string>"), separator)


def replace_delimiter(text: Column, delimiter: str = ",") -> Column:
    """Replace a delimiter with spaces, so the text is safe in an unquoted field."""
    return F.replace(text, F.lit(delimiter), F.lit(" "))


def strip_punctuation(text: Column, *, unicode: bool) -> Column:
    """Keep only word characters and whitespace, so `4-door` becomes `4door`."""
    return F.regexp_replace(
        text, f"[^{WORD}{SPACE}]++" if unicode else r"[^\w\s]++", ""
    )


def split_whitespace(text: Column, *, unicode: bool) -> Column:
    """Split on whitespace and drop empty tokens."""
    return F.array_remove(F.split(text, f"[{SPACE}]++" if unicode else r"\s++"), "")


def glued_ascii_words(text: Column) -> Column:
    """Strip punctuation and tokenize as ASCII: `It's a 4-door café` gives its, a, 4door, caf."""
    return split_whitespace(
        F.lower(strip_punctuation(text, unicode=False)), unicode=False
    )


def glued_words(text: Column) -> Column:
    """Strip punctuation and tokenize as Unicode: `It's a 4-door café` gives its, a, 4door, café."""
    return split_whitespace(
        strip_punctuation(F.lower(text), unicode=True), unicode=True
    )


def ascii_words(text: Column, min_length: int = 2) -> Column:
    """Extract ASCII tokens of at least `min_length`: `It's a 4-door café` gives it, door, caf."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\w{{{min_length},}}+"), 0)


def words(text: Column) -> Column:
    """Tokenize with the library default: `It's a 4-door café` gives it, s, a, 4, door, café."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD}]++"), 0)


def word_pairs(tokens: Column) -> Column:
    """Return the bigrams of `tokens` as structs of `first` and `second`."""
    num_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.arrays_zip(F.slice(tokens, 1, num_pairs), F.slice(tokens, 2, num_pairs))
    return bigrams.cast("array<struct<first:string,second:string>>")


def quoted_items(text: Column) -> Column:
    """The distinct non-empty items of a list written as `['Glass Roof', 'Mats, All-Weather']`."""
    return F.array_distinct(
        F.array_remove(F.regexp_extract_all(text, F.lit("'([^']*+)'"), 1), "")
    )
