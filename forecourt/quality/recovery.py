"""Recover records that line-based jobs drop because of embedded newlines or backslash escapes.

A record is one or more consecutive lines that form at least 66 correctly quoted fields. Each file
is read from the top: if a record starts at the next unconsumed line, it is accepted; otherwise
that line is skipped. A file's CSV dialect is the one that yields more records.

Although this rule is sequential, no file is processed by a single task. Each line is parsed
independently, both as a record start and as a continuation, and `walk_groups` then links the lines.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.logic import holds
from forecourt.functions.records import (
    BACKSLASH,
    QUOTE,
    parse_with_row_dialect,
    record_values,
)
from forecourt.operators.joins import lookup
from forecourt.operators.lines import is_blank, is_header, with_raw_listing
from forecourt.operators.ordered import walk_groups
from forecourt.operators.skew import SkewEstimate, estimate_skew
from forecourt.schema import LISTING_COLUMNS
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import stage
from forecourt.sources.tables import write_table

RECORDS_TABLE = "raw_listings"
QUARANTINE_TABLE = "quarantine"

# Regex for the contents of a quoted field in each dialect. Ties resolve to the first dialect.
DIALECTS = {"doubled": r'(?:[^"]++|"")*+', "backslash": r'(?:[^"\\]++|\\["\\])*+'}

_FILE_DIALECT_KEYS = ("file_name", "dialect")
_LINE_ORDER = ("line_no", "line_id")


def recover_broken_records(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the non-header CSV records in `lines_df`, and quarantine skipped lines.

    Each record has the `line_id` of its first line, `file_name`, `dialect`, `num_lines` and the 66
    listing columns as strings. Both tables are written under `output_dir`, overwriting any
    existing ones.
    """
    parsed_df = stage(_parse_with_each_dialect(lines_df))
    assigned_df = lookup(
        parsed_df, _detect_dialects(parsed_df), _FILE_DIALECT_KEYS, "left_semi"
    )
    assigned_df = stage(
        lines_df.join(assigned_df.select("line_id", "dialect", "first_id"), "line_id")
    )

    skipped_df = assigned_df.filter(F.col("first_id").isNull() & ~is_blank())
    write_table(
        skipped_df.select(*lines_df.columns), join_path(output_dir, QUARANTINE_TABLE)
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct(*_LINE_ORDER, "line")))
    escape_char = F.when(F.col("dialect") == "doubled", QUOTE).otherwise(BACKSLASH)
    assembled_df = (
        assigned_df.filter(F.col("first_id").isNotNull())
        .groupBy("first_id", *_FILE_DIALECT_KEYS)
        .agg(F.count("*").cast("int"), F.array_join(sorted_lines["line"], "\n"))
        .toDF("line_id", *_FILE_DIALECT_KEYS, "num_lines", "line")
        .withColumn("escape_char", escape_char)
    )
    values = parse_with_row_dialect(record_values, F.col("line"))
    records_df = with_raw_listing(assembled_df.filter(~is_header()), values).drop(
        "field_count"
    )
    return write_table(
        records_df.drop("line", "escape_char"), join_path(output_dir, RECORDS_TABLE)
    )


def _parse_with_each_dialect(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and dialect, with its record's `first_id` (null if skipped)."""
    line = F.col("line")
    dialect_states = (
        F.struct(
            F.lit(dialect).alias("dialect"),
            _parse_state(line, content_pattern).alias("alone"),
            _parse_state(F.concat(F.lit(QUOTE), line), content_pattern).alias(
                "continuing"
            ),
        )
        for dialect, content_pattern in DIALECTS.items()
    )
    states_df = stage(
        lines_df.select("file_name", *_LINE_ORDER, F.inline(F.array(*dialect_states)))
    )
    sizes = estimate_skew(states_df, _FILE_DIALECT_KEYS)
    walk = partial(walk_groups, keys=_FILE_DIALECT_KEYS, order=_LINE_ORDER, sizes=sizes)
    numbered_df = stage(
        walk(states_df, running={"n": F.lit(1), "commas": F.col("continuing.commas")})
    )

    # An unclosed quote extends the record to the next line that does not end inside a quote.
    end_line = F.when(
        ~F.col("continuing.open"), F.struct("n", "commas", "continuing.closed")
    )
    delimiter_count = F.col("alone.commas") + F.col("stop.commas") - F.col("commas")
    is_start = (
        F.col("alone.open") & F.col("stop.closed") & _has_enough_fields(delimiter_count)
    )
    candidates_df = walk(numbered_df, following={"stop": end_line}).filter(is_start)
    accepted_df = _select_multiline_records(
        candidates_df.select(*_FILE_DIALECT_KEYS, "n", F.col("stop.n").alias("end")),
        sizes,
    )

    start_line = F.when(F.col("end").isNotNull(), F.struct("line_id", "end"))
    annotated_df = walk(
        numbered_df.join(accepted_df, [*_FILE_DIALECT_KEYS, "n"], "left"),
        previous={"start": start_line},
    )
    is_single_line_record = F.col("alone.closed") & _has_enough_fields(
        F.col("alone.commas")
    )
    first_id = F.when(F.col("n") <= F.col("start.end"), F.col("start.line_id"))
    first_id = first_id.when(
        F.col("end").isNotNull() | is_single_line_record, F.col("line_id")
    )
    return annotated_df.select(
        "line_id", *_FILE_DIALECT_KEYS, first_id.alias("first_id")
    )


def _parse_state(text: Column, content_pattern: str) -> Column:
    """Return whether `text` ends after a field or inside a quote, plus its delimiter count."""
    field_pattern = f'(?:"{content_pattern}"|[^",\\n]*+)'
    return F.struct(
        text.rlike(rf"\A(?:{field_pattern},)*+{field_pattern}\z").alias("closed"),
        text.rlike(rf'\A(?:{field_pattern},)*+"{content_pattern}\z').alias("open"),
        F.regexp_count(text, F.lit(rf"\G{field_pattern},")).alias("commas"),
    )


def _has_enough_fields(delimiter_count: Column) -> Column:
    return delimiter_count >= len(LISTING_COLUMNS) - 1


def _select_multiline_records(
    candidates_df: DataFrame, sizes: SkewEstimate
) -> DataFrame:
    """Select non-overlapping multiline records from candidates spanning lines `n` to `end`.

    Among candidates with the same end, the earliest is accepted unless it starts on the last line
    of a previously accepted record. In a chain of overlapping candidates with no fallback start,
    every second one is accepted.
    """
    walk = partial(walk_groups, keys=_FILE_DIALECT_KEYS, sizes=sizes)
    lagged_df = walk(candidates_df, order=["n"], previous={"before": F.col("end")})
    overlaps = holds(F.col("n") == F.col("before"))
    starts_by_end_df = lagged_df.groupBy(*_FILE_DIALECT_KEYS, "end").agg(
        F.min("n").alias("earliest"), F.min(F.when(~overlaps, F.col("n"))).alias("safe")
    )
    ranked_df = walk(starts_by_end_df, order=["end"], running={"turn": F.lit(1)})
    non_overlapping_rank = F.when(F.col("safe").isNotNull(), F.col("turn"))
    chains_df = walk(
        ranked_df, order=["end"], previous={"sure_turn": non_overlapping_rank}
    )
    follows_accepted = (F.col("turn") - F.col("sure_turn")) % 2 == 1
    start_line = F.when(follows_accepted, F.col("safe")).otherwise(F.col("earliest"))
    return chains_df.select(*_FILE_DIALECT_KEYS, start_line.alias("n"), "end").dropna()


def _detect_dialects(parsed_df: DataFrame) -> DataFrame:
    doubled_count, backslash_count = (
        F.count_if(
            (F.col("dialect") == dialect) & (F.col("first_id") == F.col("line_id"))
        )
        for dialect in DIALECTS
    )
    detected_dialect = F.get(
        F.lit(list(DIALECTS)), (backslash_count > doubled_count).cast("int")
    )
    return parsed_df.groupBy("file_name").agg(detected_dialect.alias("dialect"))
