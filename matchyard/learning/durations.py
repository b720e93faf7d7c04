"""Match duration prediction by game and best-of format.

The model is a hierarchy of geometric means, which are robust to a few unusually long matches.
For small samples, the mean for a game and format shrinks towards the format mean, and the format
mean shrinks towards the global mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import finished
from matchyard.functions.times import seconds_between
from matchyard.operators.joins import lookup_join
from matchyard.runtime import spool

_FORMAT_KEYS = ["number_of_games"]
_GAME_FORMAT_KEYS = ["videogame_name", "number_of_games"]

# Smoothing weight of the parent group's mean, as a pseudo-count of matches.
PRIOR_MATCHES = 1

# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 3_600


def get_match_durations(matches: DataFrame) -> DataFrame:
    """Return finished matches with a positive duration, adding `actual_seconds`."""
    valid_matches = finished(matches).filter("begin_at < end_at")
    return valid_matches.withColumn(
        "actual_seconds", seconds_between("begin_at", "end_at")
    )


@dataclass(frozen=True)
class DurationModel:
    """Hierarchical model of match duration in log seconds.

    `overall` is the global mean, `formats` holds the smoothed mean per format (`by_format`), and
    `kinds` holds the smoothed mean per game and format (`by_kind`).
    """

    overall: float
    formats: DataFrame
    kinds: DataFrame

    @classmethod
    def fit(cls, matches: DataFrame) -> DurationModel:
        sum_exprs = [F.expr("sum(matches) AS matches"), F.expr("sum(logs) AS logs")]
        log_durations = get_match_durations(matches).selectExpr(
            *_GAME_FORMAT_KEYS,
            "1 AS matches",
            "ln(greatest(actual_seconds, 1)) AS logs",
        )
        game_format_stats = spool(
            log_durations.groupBy(*_GAME_FORMAT_KEYS).agg(*sum_exprs)
        )
        match_count, log_sum = game_format_stats.agg(*sum_exprs).first()
        global_mean = (
            log_sum / match_count if match_count else math.log(DEFAULT_DURATION_SECONDS)
        )
        format_stats = game_format_stats.groupBy(*_FORMAT_KEYS).agg(*sum_exprs)
        format_stats = format_stats.selectExpr(
            *_FORMAT_KEYS, f"{_smoothed_mean_sql(f'{global_mean}D')} AS by_format"
        )
        game_format_stats = lookup_join(
            game_format_stats, format_stats, _FORMAT_KEYS, nulls_match=True
        )
        game_format_stats = game_format_stats.selectExpr(
            *_GAME_FORMAT_KEYS, f"{_smoothed_mean_sql('by_format')} AS by_kind"
        )
        return cls(global_mean, format_stats, game_format_stats)

    def predict(self, matches: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, falling back to the format or global mean for unseen groups."""
        joined = lookup_join(matches, self.kinds, _GAME_FORMAT_KEYS, nulls_match=True)
        joined = lookup_join(joined, self.formats, _FORMAT_KEYS, nulls_match=True)
        prediction_sql = f"round(exp(coalesce(by_kind, by_format, {self.overall}D)), 1)"
        return joined.selectExpr(
            *matches.columns, f"{prediction_sql} AS predicted_seconds"
        )


def _smoothed_mean_sql(prior: str) -> str:
    return f"(logs + {PRIOR_MATCHES} * {prior}) / (matches + {PRIOR_MATCHES})"
