"""Queries that train and apply models on the raw matches in a data folder.

Prediction queries train on matches scheduled before a cutoff and score those scheduled at or
after it, returning the predictions alongside the actual outcomes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.analytics.results import (
    OPPONENT_COLUMNS,
    OUTCOME_COLUMNS,
    filter_decided_matches,
)
from matchyard.analytics.schedule import TIMING_COLUMNS
from matchyard.functions.times import timestamp_ntz_literal
from matchyard.learning import durations, segments, volume, winners
from matchyard.runtime import spool
from matchyard.schemas import MATCHES
from matchyard.sources.tables import read_current, read_table

TRAIN_TEST_CUTOFF = datetime(2025, 7, 1)


def _split_train_test(
    matches: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    matches = spool(matches)
    is_train = F.col("scheduled_at") < timestamp_ntz_literal(cutoff)
    return matches.filter(is_train), matches.filter(~is_train)


def match_winner_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Return the first opponent's win probability and result for each decided test-set match."""
    matches = read_current(spark, data_dir, MATCHES, ["scheduled_at", *OUTCOME_COLUMNS])
    train_df, test_df = _split_train_test(filter_decided_matches(matches), cutoff)
    return winners.win_probabilities(
        test_df, winners.fit_strengths(train_df)
    ).selectExpr(
        "match_id",
        *OPPONENT_COLUMNS,
        "winner_id = opponent_1_id AS opponent_1_won",
        "win_probability",
    )


def match_duration_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration in seconds for each finished test-set match."""
    matches = durations.get_match_durations(
        read_current(spark, data_dir, MATCHES, TIMING_COLUMNS)
    )
    train_df, test_df = _split_train_test(matches, cutoff)
    predictions = durations.DurationModel.fit(train_df).predict(test_df)
    return predictions.select("match_id", "actual_seconds", "predicted_seconds")


def team_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams with 5+ results into five segments by matches, win rate and tournaments."""
    matches = read_current(
        spark, data_dir, MATCHES, ["tournament_id", *OUTCOME_COLUMNS]
    )
    return segments.segment_teams(segments.build_team_profiles(matches))


def match_volume_forecast(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Forecast daily match volume per game for the next `days`, with an 80% prediction interval."""
    return volume.forecast(read_table(spark, data_dir, MATCHES.name), days)


def match_volume_backtest(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compare volume forecast error with a naive baseline per game over the last `days`."""
    return volume.backtest(read_table(spark, data_dir, MATCHES.name), days)
