"""CSV parsing for string columns.

`from_csv` cannot distinguish missing fields from empty ones, and it handles stray quotes
differently. Exports follow a simpler rule: a field is quoted only if it starts with a quote,
text after the closing quote belongs to the field, and an unclosed quote runs to the end of input.

All regex quantifiers are possessive, so matching is linear and stack-safe on long descriptions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null

QUOTE = '"'
BACKSLASH = "\\"

# Patterns for quoted field content and for a single escape sequence, keyed by escape character.
_QUOTED_CONTENT_PATTERNS = {
    QUOTE: r'(?:[^"]++|"")*+',
    BACKSLASH: r'(?:[^"\\]++|\\["\\]?+)*+',
}
_ESCAPE_PATTERNS = {QUOTE: r'"(")', BACKSLASH: r'\\(["\\])'}


def _quoted_pattern(escape: str) -> str:
    return f'(?:"{_QUOTED_CONTENT_PATTERNS[escape]}"?+)?+'


def split_fields(record: Column, escape: str = QUOTE) -> Column:
    """Split a record into raw fields, preserving quotes. Call `unquote` on the fields you need."""
    pattern = f",({_quoted_pattern(escape)}[^,]*+)"
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(pattern), 1)


def unquote(field: Column, escape: str = QUOTE) -> Column:
    """Unquote and unescape a field returned by `split_fields`."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERNS[escape]})"?+(.*+)'
    content = F.regexp_replace(
        F.regexp_extract(field, pattern, 1), _ESCAPE_PATTERNS[escape], "$1"
    )
    unquoted = F.concat(content, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith(QUOTE), unquoted).otherwise(field)


def record_values(record: Column, escape: str = QUOTE) -> Column:
    """Parse a record into unquoted values, converting empty fields to null."""
    unquoted = F.transform(
        split_fields(record, escape), lambda field: unquote(field, escape)
    )
    return F.transform(unquoted, empty_to_null)


def split_records(content: Column, escape: str = QUOTE) -> Column:
    """Split file content into non-empty records on LF or CRLF outside quotes."""
    field_pattern = _quoted_pattern(escape) + r"(?:[^,\r\n]++|\r(?!\n))*+"
    pattern = rf"({field_pattern}(?:,{field_pattern})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(pattern), 1), "")


def parse_with_row_dialect(
    parser: Callable[[Column, str], Column], text: Column
) -> Column:
    """Apply a parser from this module using each row's `escape_char`."""
    uses_backslash = F.col("escape_char") == BACKSLASH
    return F.when(uses_backslash, parser(text, BACKSLASH)).otherwise(
        parser(text, QUOTE)
    )
