"""Change feed events: `add` and `change` carry the full new listing, `remove` has no payload.

Events may arrive late or be redelivered as exact duplicates. Jobs always use event-time order,
never arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import has_price
from forecourt.operators.ranking import first_per_group

EVENT_ORDER = ("event_time", "event_id")

# Listing columns included in the event payload.
EVENT_VALUES = (
    "vin",
    "sp_id",
    "city",
    "make_name",
    "model_name",
    "year",
    "price",
    "mileage",
    "horsepower",
    "engine_displacement",
    "daysonmarket",
    "description",
)


def is_addition() -> Column:
    """Return whether the event adds a listing."""
    return F.col("event_type") == "add"


def is_removal() -> Column:
    """Return whether the event removes a listing."""
    return F.col("event_type") == "remove"


def is_offer() -> Column:
    """Return whether the event has a valid price and is not a removal."""
    return ~is_removal() & has_price()


def last_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest event per listing, also grouping by `extra_keys` if given."""
    return first_per_group(
        events, ["listing_id", *extra_keys], [F.desc(name) for name in EVENT_ORDER]
    )
