"""Test column functions against Python's standard parsers and on boundary values."""

import csv
import datetime
import io
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.functions import dates, numbers, records, text
from forecourt.functions.listings import price_band


@pytest.fixture
def evaluate(spark):
    """Apply a column function to a list of values."""

    def run(column_fn, values):
        df = spark.createDataFrame(
            pa.table({"n": range(len(values)), "value": list(values)})
        )
        results = df.select("n", column_fn(F.col("value"))).collect()
        return [value for _, value in sorted(results, key=lambda row: row[0])]

    return run


def generate_random_texts(alphabet, count=2000, longest=14):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(count)
    ]


def test_parse_number_accepts_only_decimal_strings(evaluate):
    cases = {"18495": 18495, " 1.8495E+04 ": 18495, ".5": 0.5, "-5.": -5, "+0": 0}
    invalid_inputs = [
        "",
        " ",
        "18,495",
        "$5",
        "12d",
        "0x1p3",
        "inf",
        "NaN",
        "5\n",
        "1e",
        ".",
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate(numbers.parse_number, cases) == list(cases.values())


def test_parse_number_optionally_accepts_nan_and_infinity(evaluate):
    def parse(value):
        return numbers.parse_number(value, "float", numbers.NAN_OR_INFINITY)

    nan, infinity, lowercase_nan = evaluate(parse, [" NaN", "Infinity", "nan"])
    assert math.isnan(nan) and infinity == math.inf and lowercase_nan is None


def test_strict_and_truncating_integer_parsing(evaluate):
    texts = [
        "2019",
        " +2019 ",
        "2019.0",
        "2019.7",
        "-0.5",
        "2e3",
        "n/a",
        "3000000000",
        "NaN",
    ]
    assert evaluate(numbers.parse_integer, texts) == [2019, 2019, *[None] * 7]
    assert evaluate(numbers.parse_truncated, texts) == [2019] * 4 + [
        0,
        2000,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("digits", [1, 2])
def test_round_half_even_matches_python_round(evaluate, digits):
    values = [n / 1000 for n in range(-3000, 3000, 5)] + [
        1234567.125,
        1e20,
        math.inf,
        0.05,
    ]
    rounded = evaluate(lambda value: numbers.round_half_even(value, digits), values)
    assert rounded == [round(value, digits) for value in values]


def test_round_half_up_uses_decimal_representation(evaluate):
    rounded = evaluate(
        lambda value: numbers.round_half_up(value, 2), [2.675, 1.005, None]
    )
    assert rounded == [2.68, 1.01, None]


def test_middle_price_band_includes_both_bounds(evaluate):
    prices = [-1.0, 19999.9999, 20000.0, 50000.0, 50000.01, math.nan, None]
    assert evaluate(price_band, prices) == ["bassa"] * 2 + ["media"] * 2 + ["alta"] * 3


PYTHON_REFERENCE_FUNCTIONS = {
    text.words: lambda s: re.findall(r"\w+", s.lower()),
    text.ascii_words: lambda s: re.findall(r"\w\w+", s.lower(), re.ASCII),
    text.glued_words: lambda s: "".join(re.findall(r"[\w\s]", s.lower())).split(),
    text.glued_ascii_words: lambda s: "".join(re.findall(r"[\w\s]", s, re.ASCII))
    .lower()
    .split(),
}


@pytest.mark.parametrize(
    "tokenizer", PYTHON_REFERENCE_FUNCTIONS, ids=lambda fn: fn.__name__
)
def test_tokenizer_matches_python_reference(evaluate, tokenizer):
    texts = generate_random_texts("aB7_ -'\t\n\xa0\u2009éÉ\u0301²½Я车🚗İ")
    assert evaluate(tokenizer, texts) == [
        PYTHON_REFERENCE_FUNCTIONS[tokenizer](value) for value in texts
    ]


def test_normalize_name_trims_unicode_whitespace(evaluate):
    names = ["\t ar den\xa0", "émeu\u2009\n", "straße", " ", None]
    assert evaluate(text.normalize_name, names) == [
        "AR DEN",
        "ÉMEU",
        "STRASSE",
        "",
        None,
    ]


def test_word_pairs_require_at_least_two_words(evaluate):
    pairs = evaluate(text.word_pairs, [["a", "b", "c"], ["a"], [], None])
    assert pairs == [[("a", "b"), ("b", "c")], [], [], None]


def test_quoted_items_are_deduplicated_and_may_contain_commas(evaluate):
    list_strings = ["['Mats, Rubber', 'Radio', 'Radio', '']", "[]", "['open", None]
    assert evaluate(text.quoted_items, list_strings) == [
        ["Mats, Rubber", "Radio"],
        [],
        [],
        None,
    ]


def test_record_values_match_python_csv_reader(evaluate):
    lines = generate_random_texts('ab ,,""\\')
    expected = [[field or None for field in next(csv.reader([line]))] for line in lines]
    assert evaluate(records.record_values, lines) == expected


def test_parses_very_long_quoted_field(evaluate):
    assert evaluate(records.record_values, ['a,"' + 'x"", ' * 100_000 + '",b']) == [
        ["a", 'x", ' * 100_000, "b"]
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("escape", [records.QUOTE, records.BACKSLASH])
def test_csv_round_trip(evaluate, escape, line_end):
    fields = iter(generate_random_texts('a,"\\\r\n ', count=900, longest=6))
    files = [[[next(fields) for _ in range(3)] for _ in range(3)] for _ in range(100)]
    dialect = (
        {"doublequote": False, "escapechar": escape}
        if escape == records.BACKSLASH
        else {}
    )

    def to_csv(rows):
        content = io.StringIO()
        writer = csv.writer(
            content, quoting=csv.QUOTE_ALL, lineterminator=line_end, **dialect
        )
        writer.writerows(rows)
        return content.getvalue()

    def parse(content):
        raw_records = records.split_records(content, escape)
        return F.transform(
            raw_records, lambda record: records.record_values(record, escape)
        )

    assert evaluate(parse, [to_csv(rows) for rows in files]) == files


def test_parse_iso_date_accepts_only_valid_dates(evaluate):
    invalid_inputs = [
        "2023-02-29",
        "2023-9-1",
        "09/12/2023",
        "2023-09-01 ",
        "0000-01-01",
        None,
    ]
    parsed = evaluate(dates.parse_iso_date, ["2024-02-29", *invalid_inputs])
    assert parsed == [datetime.date(2024, 2, 29), *[None] * len(invalid_inputs)]


def test_date_changes_at_utc_midnight(evaluate):
    days = evaluate(lambda micros: dates.utc_date(F.timestamp_micros(micros)), [-1, 0])
    assert days == [datetime.date(1969, 12, 31), datetime.date(1970, 1, 1)]
