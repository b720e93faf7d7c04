"""Win probabilities from a Bradley-Terry model: the log odds are the difference in strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.ratings import (
    update_ratings,
    aggregate_pair_records,
    compute_win_residuals,
    with_ratings,
)
from matchyard.runtime import iterate, spool

# Precision of the normal prior, which shrinks the strength of teams with few matches toward zero.
PRIOR_PRECISION = 1.0

# Each match contributes at most 1/4 to the curvature of the log-likelihood. Both teams are updated
# simultaneously, so a slightly larger value prevents a step from overshooting.
CURVATURE = 0.3


def fit_strengths(matches: DataFrame, num_refinements: int = 2) -> DataFrame:
    """Fit each team's `rating`, in log odds, to the decided `matches`.

    The first Newton step assumes every opponent has average strength. Each refinement takes another
    step using the latest opponent ratings.
    """
    pair_records = spool(aggregate_pair_records(matches))
    newton_step = f"(surplus - {PRIOR_PRECISION}D * rating) / ({CURVATURE}D * played + {PRIOR_PRECISION}D)"
    initial_residuals = (
        compute_win_residuals(pair_records, odds="1")
        .groupBy("team_id", F.expr("0D AS rating"))
        .agg(F.expr("sum(played) AS played"), F.expr("sum(surplus) AS surplus"))
    )

    def refine_ratings(ratings: DataFrame, _: int) -> DataFrame:
        return update_ratings(
            ratings, pair_records, odds="exp(rating_1 - rating_2)", change=newton_step
        )

    initial_ratings = spool(
        initial_residuals.selectExpr("team_id", f"{newton_step} AS rating")
    )
    return iterate(initial_ratings, refine_ratings, range(num_refinements))


def win_probabilities(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add the first opponent's `win_probability`. Unrated teams are treated as average."""
    rating_diff = "coalesce(rating_2, 0) - coalesce(rating_1, 0)"
    # Round off floating-point noise, which depends on the order in which task results are summed.
    probability_expr = f"round(1 / (1 + exp({rating_diff})), 9) AS win_probability"
    return with_ratings(matches, strengths).selectExpr(
        *matches.columns, probability_expr
    )
