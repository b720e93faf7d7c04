"""Tests for the ML models: accuracy on held-out matches and handling of insufficient data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchyard.analytics.plain_sql import TEAM_RESULTS
from matchyard.learning import durations, queries, segments, volume, winners
from matchyard.plans.plain_sql import STG_MATCHES
from matchyard.runtime import create_local_df
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.folders import write_data_folder
from tests.support.rows import day, matches, played


def make_match_with_duration(minutes, game="Chase", best_of=1):
    match_attributes = {"videogame_name": game, "number_of_games": best_of}
    return played(1, 2, begin_at=day(), end_at=day(minutes=minutes), **match_attributes)


def test_win_probabilities_beat_chance_on_held_out_matches(spark, sample_dir):
    predictions_pdf = queries.match_winner_prediction(spark, sample_dir).toPandas()
    assert (
        len(predictions_pdf) >= 500
        and predictions_pdf.win_probability.between(0, 1).all()
    )
    assert (
        (predictions_pdf.win_probability - predictions_pdf.opponent_1_won) ** 2
    ).mean() <= 0.22


def test_win_over_stronger_opponent_yields_higher_strength(spark):
    results = [played(1, 2, 1)] * 8 + [
        played(3, 1, 3),
        played(2, 4, 4),
        played(4, 4, 4),
    ]
    strengths = winners.fit_strengths(matches(spark, results))
    test_df = matches(
        spark, [played(1, 2), played(2, 1), played(3, 4), played(98, None)]
    )
    rows = winners.win_probabilities(test_df, strengths).orderBy("match_id").collect()
    p_favourite, p_underdog, p_upset_winner, p_unseen = (
        row.win_probability for row in rows
    )
    assert p_favourite > 0.8 and p_favourite + p_underdog == pytest.approx(1)
    assert p_upset_winner > 0.5 == p_unseen


def test_duration_predictions_beat_median_baseline_on_held_out_matches(
    spark, sample_dir
):
    predictions_pdf = queries.match_duration_prediction(spark, sample_dir).toPandas()
    train_median_sql = f"""
        SELECT median(epoch(end_at - begin_at)) FROM ({STG_MATCHES})
        WHERE match_status = 'finished' AND end_at > begin_at AND scheduled_at < '{queries.TRAIN_TEST_CUTOFF}'
    """
    ((median,),) = run_sql(sample_dir, train_median_sql).fetchall()
    mae = (
        (predictions_pdf.predicted_seconds - predictions_pdf.actual_seconds)
        .abs()
        .mean()
    )
    assert len(predictions_pdf) >= 500
    assert mae <= 0.5 * (predictions_pdf.actual_seconds - median).abs().mean()


def test_duration_predictions_fall_back_to_format_then_global_estimate(spark):
    train_rows = (
        [make_match_with_duration(10)] * 200
        + [make_match_with_duration(160, None, None)] * 200
        + [make_match_with_duration(-5)]
    )
    model = durations.DurationModel.fit(matches(spark, train_rows))
    test_rows = [
        make_match_with_duration(0),
        make_match_with_duration(0, None, None),
        make_match_with_duration(0, "New"),
        make_match_with_duration(0, "New", 7),
    ]
    rows = model.predict(matches(spark, test_rows)).orderBy("match_id").collect()
    minutes = [row.predicted_seconds / 60 for row in rows]
    assert minutes == pytest.approx([10, 160, 10, 40], rel=0.02)


@pytest.mark.parametrize(
    "query", [queries.match_winner_prediction, queries.match_duration_prediction]
)
def test_predictions_have_no_target_leakage(spark, tmp_path_factory, query):
    def get_predictions(winner, minutes):
        train_match = {
            **make_match_with_duration(30),
            "match_id": 1,
            "winner_id": 1,
            "scheduled_at": day(),
        }
        test_match = {
            **make_match_with_duration(minutes),
            "winner_id": winner,
            "scheduled_at": queries.TRAIN_TEST_CUTOFF,
        }
        folder = write_data_folder(
            tmp_path_factory.mktemp("data"), {"raw_matches": [train_match, test_match]}
        )
        return [row[-1] for row in query(spark, folder).collect()]

    assert get_predictions(1, 10) == get_predictions(2, 500) != []


@pytest.mark.parametrize(
    ("query", "expected", "is_valid"),
    [
        (
            queries.match_winner_prediction,
            f"""
            SELECT match_id, team_id, opponent_id, is_winner FROM ({TEAM_RESULTS})
            WHERE slot = 1 AND team_id <> opponent_id AND winner_id IN (team_id, opponent_id)
              AND scheduled_at >= '{queries.TRAIN_TEST_CUTOFF}'
            """,
            lambda probability: 0 < probability < 1,
        ),
        (
            queries.match_duration_prediction,
            f"""
            SELECT match_id, floor(epoch(end_at - begin_at))::BIGINT FROM ({STG_MATCHES})
            WHERE match_status = 'finished' AND end_at > begin_at
              AND scheduled_at >= '{queries.TRAIN_TEST_CUTOFF}'
            """,
            lambda seconds: seconds > 0,
        ),
        (
            queries.team_segments,
            f"""
            SELECT team_id, count(*), avg(is_winner::INT), count(DISTINCT tournament_id)
            FROM ({TEAM_RESULTS}) GROUP BY team_id HAVING count(*) >= 5
            """,
            lambda segment: segment in range(5),
        ),
    ],
    ids=["winners", "durations", "segments"],
)
def test_fuzzed_rows_get_valid_predictions_and_other_columns_match_reference_sql(
    spark, odd_dir, query, expected, is_valid
):
    rows = query(spark, odd_dir).collect()
    assert rows and all(is_valid(row[-1]) for row in rows)
    assert_rows_equal([row[:-1] for row in rows], run_sql(odd_dir, expected).fetchall())


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    teams_pdf = queries.team_segments(spark, sample_dir).toPandas().set_index("segment")
    features_pdf = teams_pdf.assign(
        played=np.log(teams_pdf.played), tournaments=np.log1p(teams_pdf.tournaments)
    )
    features_pdf = features_pdf.drop(columns="team_id").transform(
        lambda c: (c - c.mean()) / c.std()
    )
    within_cluster_sse = sum(
        ((group - group.mean()) ** 2).sum().sum()
        for _, group in features_pdf.groupby(level=0)
    )
    assert set(teams_pdf.index) == {0, 1, 2, 3, 4} and teams_pdf.played.min() >= 5
    assert within_cluster_sse <= 0.45 * (features_pdf**2).sum().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_profiles_share_a_segment(spark, kinds):
    rows = [(team_id, 5 + team_id % kinds, 0.4, 3) for team_id in range(12)]
    schema = "team_id long, played long, win_rate double, tournaments long"
    segments_df = segments.segment_teams(create_local_df(spark, rows, schema))
    assert segments_df.select("played", "segment").distinct().count() == kinds
    assert segments_df.select("segment").distinct().count() == kinds


def test_forecast_continues_weekly_seasonality_after_last_played_day(spark):
    def make_matches_on_day(day_offset):
        return [played(1, 2, scheduled_at=day(day_offset))] * (
            90 if day(day_offset).weekday() == 5 else 20
        )

    history_rows = [
        match for day_offset in range(140) for match in make_matches_on_day(day_offset)
    ]
    ignored_rows = [{"match_status": "canceled", "scheduled_at": day(139)}] * 500
    ignored_rows += [
        {"match_status": "not_started", "scheduled_at": day(150)},
        played(1, 2),
    ]
    forecast = (
        volume.forecast(matches(spark, history_rows + ignored_rows))
        .orderBy("match_date")
        .collect()
    )
    assert [row.match_date for row in forecast] == [
        day(day_offset).date() for day_offset in range(140, 168)
    ]
    expected = [len(make_matches_on_day(day_offset)) for day_offset in range(140, 168)]
    assert [row.forecast_matches for row in forecast] == pytest.approx(
        expected, rel=0.08
    )
    assert all(
        0 <= row.low_matches <= row.forecast_matches <= row.high_matches
        for row in forecast
    )


def test_forecast_uses_only_matches_announced_before_start_date(spark):
    def make_announced_match(day_offset, lead_days=2):
        return played(
            1, 2, scheduled_at=day(day_offset), ingested_at=day(day_offset - lead_days)
        )

    match_rows = [
        *map(make_announced_match, range(70)),
        *[make_announced_match(71)] * 9,
        *[make_announced_match(72)] * 30,
    ]
    counts_df = volume.count_daily_matches(matches(spark, match_rows))
    forecast_df = volume.forecast_from_counts(counts_df, day(70).date(), 3)
    assert_rows_equal(
        forecast_df.select("announced_matches", "forecast_matches"),
        [(0, 0), (9, 9), (0, 1)],
    )


def make_daily_matches(num_days):
    return [
        played(1, 2, scheduled_at=day(n), ingested_at=day(n, hours=5))
        for n in range(num_days)
    ]


def test_forecast_ignores_future_dated_finished_matches(spark):
    misdated_rows = [
        played(1, 2, scheduled_at=day(2000), ingested_at=ts) for ts in (day(30), None)
    ]
    forecast_df = volume.forecast(
        matches(spark, make_daily_matches(40) + misdated_rows)
    )
    assert_rows_equal(
        forecast_df,
        volume.forecast(
            matches(spark, make_daily_matches(40)), first_day=day(40).date()
        ),
    )


def test_as_of_forecast_ignores_rows_ingested_on_or_after_start_date(spark):
    announced_rows = [
        {"match_id": 500, "scheduled_at": day(42), "ingested_at": day(38)}
    ]
    late_rows = [
        {**announced_rows[0], "match_status": "canceled", "ingested_at": day(40)},
        played(1, 2, scheduled_at=day(39), ingested_at=day(41)),
    ]
    expected_df, actual_df = (
        volume.forecast_as_of(
            matches(spark, make_daily_matches(40) + announced_rows + extra_rows),
            day(40).date(),
            7,
        )
        for extra_rows in ([], late_rows)
    )
    assert_rows_equal(actual_df, expected_df)
    assert actual_df.where("announced_matches = 1").count() == 1


def test_days_without_matches_lower_the_forecast(spark):
    counts_df = volume.count_daily_matches(
        matches(spark, [played(1, 2, scheduled_at=day())] * 10)
    )
    for first_day, expected in ((date(2025, 1, 2), 10.0), (date(2027, 1, 2), 0.0)):
        forecast_df = volume.forecast_from_counts(counts_df, first_day, 7)
        assert_rows_equal(
            forecast_df.agg(F.round(F.avg("forecast_matches"), 1)), [(expected,)]
        )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    backtest_pdf = queries.match_volume_backtest(spark, sample_dir).toPandas()
    assert backtest_pdf.forecast_error.sum() < backtest_pdf.naive_error.sum()
    assert backtest_pdf.coverage.mean() >= 0.7
    assert queries.match_volume_forecast(spark, sample_dir).count() == 28 * len(
        backtest_pdf
    )
