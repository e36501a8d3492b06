"""Price index per city, adjusted for its mix of models and years.

The model is ln(price) = an intercept per make, model and year + an effect per city. A ridge penalty
shrinks the effects of small cities towards zero. For fixed effects the optimal intercept is a
simple mean, which leaves a symmetric, positive definite system in the effects alone:

    (listings + penalty) * effect - sum over the city's listings of their cohort's mean effect
        = sum over the city's listings of (ln(price) - their cohort's mean ln(price))

It is solved with the Chronopoulos and Gear (1989) conjugate gradient variant, which needs one pass
per iteration. Listings are scanned once and aggregated into one cell per cohort and city. The
solver is matrix-free and all vectors are DataFrame columns, so each iteration collects only a few
aggregates to the driver.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import all_not_null
from forecourt.market.prices import comparable
from forecourt.operators.joins import LookupTable
from forecourt.schema import COHORT_KEYS
from forecourt.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MAX_STEPS = 1_000


def city_price_index(
    listings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each city's listing count and `price_index`; 1.05 means 5% above the average city.

    Every index is within a relative `tolerance` of the exact solution.
    """
    cells = materialize(
        comparable(listings)
        .filter(all_not_null("city"))
        .groupBy(*COHORT_KEYS, "city")
        .agg(F.count("*").alias("n"), F.avg(F.log("price")).alias("log_price"))
    )
    effects = _solve(_CityLinearSystem(cells, penalty), tolerance)
    return effects.select("city", "num_auto", F.exp("effect").alias("price_index"))


def _cohort_mean(column_name: str) -> Column:
    """Return the mean of a column over cells, weighted by listing count."""
    return (F.sum(F.col("n") * F.col(column_name)) / F.sum("n")).alias("cohort_mean")


class _CityLinearSystem:
    """Linear system for the city effects.

    `cities` holds the right-hand side as `residual` and the matrix diagonal as `diagonal`.
    """

    def __init__(self, cells: DataFrame, penalty: float):
        self.cells = cells
        self.penalty = penalty
        n = F.col("n")
        cohorts = cells.groupBy(*COHORT_KEYS).agg(
            F.sum(n).alias("cohort_n"), _cohort_mean("log_price")
        )
        self.cohorts = LookupTable(cohorts, COHORT_KEYS)
        by_city = self.cohorts.join_to(cells).groupBy("city")
        cities = by_city.agg(
            F.sum(n).alias("num_auto"),
            (F.sum(n * (1 - n / F.col("cohort_n"))) + penalty).alias("diagonal"),
            F.sum(n * (F.col("log_price") - F.col("cohort_mean"))).alias("residual"),
        )
        self.cities = LookupTable(cities, ["city"])

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add `image`, the product of the system matrix and the `guess` vector."""
        guesses = self.cities.hint_like(state.select("city", "guess"))
        means = (
            self.cells.join(guesses, "city")
            .groupBy(*COHORT_KEYS)
            .agg(_cohort_mean("guess"))
        )
        by_city = self.cells.join(
            self.cohorts.hint_like(means), list(COHORT_KEYS)
        ).groupBy("city")
        expected = by_city.agg(
            F.sum(F.col("n") * F.col("cohort_mean")).alias("expected")
        )
        matvec = (F.col("num_auto") + self.penalty) * F.col("guess") - F.col("expected")
        joined = expected.join(self.cities.hint_like(state), "city")
        return joined.withColumn("image", matvec).drop("expected")


def _solve(system: _CityLinearSystem, tolerance: float) -> DataFrame:
    residual = F.col("residual")
    precond_residual = F.col("guess")
    matvec = F.col("image")
    zeros = dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    state = system.cities.table.withColumns(zeros)
    prev_rho = step_size = float("inf")
    for iteration in range(MAX_STEPS):
        state, metrics = materialize_with_metrics(
            system.with_image(state.withColumn("guess", residual / F.col("diagonal"))),
            spread=F.max(residual) - F.min(residual),
            offset=F.avg(precond_residual),
            gain=F.covar_pop(precond_residual, residual),
            curvature=F.covar_pop(precond_residual, matvec),
        )
        # The matrix is diagonally dominant by the penalty, so this bounds every effect's error.
        error_bound = (metrics["spread"] or 0.0) / system.penalty
        log.info(
            "city effects after %d steps: error at most %.1e", iteration, error_bound
        )
        if error_bound <= tolerance:
            return state

        # The effects sum to zero. Centering the preconditioned residual removes the
        # slowest-converging component.
        rho, offset = metrics["gain"], metrics["offset"]
        beta, prev_rho = rho / prev_rho, rho
        step_size = rho / (metrics["curvature"] - beta * rho / step_size)
        direction = precond_residual - offset + beta * F.col("direction")
        direction_matvec = (
            matvec - system.penalty * offset + beta * F.col("direction_image")
        )
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        ).drop("image")
    raise RuntimeError(f"the city effects did not settle within {MAX_STEPS} steps")
