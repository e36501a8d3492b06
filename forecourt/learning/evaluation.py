"""Train/test splitting and model evaluation on held-out data."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_iso_date
from forecourt.functions.listings import has_price
from forecourt.operators.ordered import walk_groups

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime.date(2023, 9, 15)


@dataclass(frozen=True)
class Predictions:
    """Predictions for held-out rows and their evaluation metrics.

    A metric is None if there are no rows to compute it from.
    """

    rows: DataFrame
    metrics: dict[str, float | None]


def report_predictions(
    job: str, df: DataFrame, metrics: dict[str, float | None]
) -> Predictions:
    """Log a job's metrics and return them with its predictions."""
    log.info(
        "%s: %s", job, ", ".join(f"{name} = {value}" for name, value in metrics.items())
    )
    return Predictions(df, metrics)


def split_by_date(
    listings: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split listings with a valid price and date into train (before `cutoff`) and test sets."""
    priced = listings.filter(has_price())
    listed_date = parse_iso_date(F.col("listed_date"))
    return priced.filter(listed_date < cutoff), priced.filter(listed_date >= cutoff)


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Compute ROC AUC: the fraction of positive/negative pairs ranked correctly (ties count half)."""
    counts = df.groupBy(score_col).agg(
        F.count_if(label_col).cast("double").alias("true"),
        F.count_if(~F.col(label_col)).cast("double").alias("false"),
    )
    ranked = walk_groups(
        counts, [], [score_col], running={"false_so_far": F.col("false")}
    )
    u_statistic = F.sum(F.col("true") * (F.col("false_so_far") - F.col("false") / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum("true") * F.sum("false"))
    ).first()[0]
