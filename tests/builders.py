"""Builders for small test tables. All vehicles, dealers and locations are fictional."""

import csv
import datetime
import io

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.feed.events import EVENT_VALUES
from forecourt.schema import LISTING_COLUMNS, LISTING_TYPES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_TABLE_SCHEMAS = {
    "listings": LISTING_TYPES,
    "raw_listings": dict.fromkeys(LISTING_COLUMNS, "string"),
    "listing_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "listing_files": {
        "file_id": "bigint",
        "file_name": "string",
        "escape_char": "string",
        "content": "string",
    },
    "listing_feed": {
        "event_id": "bigint",
        "listing_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp",
        "published_at": "timestamp",
        **{name: LISTING_TYPES[name] for name in EVENT_VALUES},
    },
}
TABLES = tuple(_TABLE_SCHEMAS)

HEADER = ",".join(LISTING_COLUMNS)
FEED_START = datetime.datetime(2023, 10, 1, tzinfo=datetime.timezone.utc)

_DEFAULT_LISTING = {
    "listing_id": 1,
    "make_name": "Arden",
    "model_name": "Comet",
    "year": 2020,
    "price": 15000.0,
    "horsepower": 150.0,
    "engine_displacement": 2000.0,
    "city": "Northam",
    "daysonmarket": 10,
    "description": "clean car",
}


def make_listing(**overrides):
    """Build a listing from valid defaults and the given overrides."""
    return {**_DEFAULT_LISTING, **overrides}


def make_raw_listing(**overrides):
    """Build a listing with string values, as in a raw export."""
    return {name: _as_text(value) for name, value in make_listing(**overrides).items()}


def _as_text(value):
    if isinstance(value, float):
        return {"nan": "NaN", "inf": "Infinity"}.get(str(value), str(value))
    return None if value is None else str(value)


def make_csv_line(**overrides):
    """Build a listing serialized as one CSV record."""
    row = make_raw_listing(**overrides)
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row.get(name) for name in LISTING_COLUMNS)
    return buffer.getvalue().removesuffix("\r\n")


def make_line_rows(*lines, file_name="export.csv", first_id=0):
    return [
        {
            "line_id": first_id + n,
            "file_name": file_name,
            "line_no": n + 1,
            "line": line,
        }
        for n, line in enumerate(lines)
    ]


def make_file_row(file_id, content, escape='"'):
    name = f"drop-{file_id}.csv"
    return {
        "file_id": file_id,
        "file_name": name,
        "escape_char": escape,
        "content": content,
    }


def make_event(event_id, listing_id, event_type, hour, delay=0, **overrides):
    """Build an event occurring `hour` hours after `FEED_START`, published `delay` hours later."""
    event_time = FEED_START + datetime.timedelta(hours=hour)
    return {
        **({} if event_type == "remove" else make_listing(**overrides)),
        "event_id": event_id,
        "listing_id": listing_id,
        "event_type": event_type,
        "event_time": event_time,
        "published_at": event_time + datetime.timedelta(hours=delay),
    }


def _make_arrow_table(table, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in _TABLE_SCHEMAS[table].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    """Create a DataFrame from dicts, using the full schema of the named table."""
    return spark.createDataFrame(_make_arrow_table(table, rows))


def append_to_table(data_dir, table, rows):
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _make_arrow_table(table, rows), table_dir / f"part-{part_number}.parquet"
    )


def read_output_lines(folder):
    """Read the lines of all Spark part files in `folder`, in file name order."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))
    )
    return text.split("\n")[:-1]
