"""Preset resolution and row count metrics shared by the two report jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

Preset = TypeVar("Preset")

# Row count columns carried on a report's intermediate aggregates.
ROW_COUNTS = ("input_rows", "valid_rows")


@dataclass(frozen=True)
class RowCounts:
    """Input and valid row counts for a report run."""

    input_rows: int
    valid_rows: int

    @property
    def discarded_rows(self) -> int:
        """The number of rows that failed the preset's validation rules."""
        return self.input_rows - self.valid_rows


@dataclass(frozen=True)
class ReportRun:
    """A written report and its row counts. Using `report` does not rescan the input."""

    report: DataFrame
    counts: RowCounts


def resolve_preset(presets: Mapping[str, Preset], preset: str | Preset) -> Preset:
    """Look up a preset by name, or return a preset instance unchanged."""
    if not isinstance(preset, str):
        return preset
    if preset not in presets:
        raise ValueError(f"unknown preset {preset!r}; choose from {', '.join(presets)}")
    return presets[preset]


def materialize_groups(groups: DataFrame) -> tuple[DataFrame, RowCounts]:
    """Materialize an aggregate that includes groups for discarded rows, and sum its `ROW_COUNTS`.

    The counts need no extra scan. Unlike an accumulator before a shuffle, they also stay exact
    when tasks are retried after an executor is lost.
    """
    materialized, metrics = materialize_with_metrics(
        groups, **{name: F.sum(name) for name in ROW_COUNTS}
    )
    counts = RowCounts(*(metrics[name] or 0 for name in ROW_COUNTS))
    log.info(
        "%d input rows: %d valid, %d discarded",
        counts.input_rows,
        counts.valid_rows,
        counts.discarded_rows,
    )
    return materialized, counts
