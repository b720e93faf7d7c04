"""Forecast the daily number of matches per game.

A forecast is the number of announced matches plus an estimate of the unannounced ones. That
estimate is the product of the game's level (an exponentially weighted mean of its daily counts), a
weekday seasonality factor, and the historical share of matches announced at shorter notice. All
terms are weighted sums, so every game is fitted in the same aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.functions.times import truncate_to_day
from matchyard.operators.joins import lookup_join
from matchyard.operators.versions import current_rows
from matchyard.runtime import spool
from matchyard.schemas import CANCELED, FINISHED, MATCHES

HALF_LIFE_DAYS = 28

# Pseudo-count added to each weekday, which keeps the factors of low-volume games close to one.
WEEKDAY_PRIOR = 50

# Half-width of the 80% prediction interval, in standard deviations.
INTERVAL_Z_SCORE = 1.28

_GAME_DAY_KEYS = ["videogame_name", "match_date"]
_INPUT_COLUMNS = ["match_status", "scheduled_at", "videogame_name", "ingested_at"]


def count_daily_matches(history: DataFrame) -> DataFrame:
    """Count current, non-canceled matches in the raw history by game, date and days of `notice`.

    `matches` is the count and `played` flags whether any of them is finished. A match ingested as
    finished before its scheduled date does not count as played. If its ingestion timestamp is null,
    it is unknown whether it was played.
    """
    match_date = truncate_to_day("scheduled_at").alias("match_date")
    announcements = history.groupBy("match_id", match_date).agg(
        F.min("ingested_at").alias("announced_at")
    )
    valid_matches = (
        current_rows(history, MATCHES, _INPUT_COLUMNS)
        .filter(f"scheduled_at IS NOT NULL AND NOT match_status <=> '{CANCELED}'")
        .select("*", match_date)
    )
    notice_days = F.expr(
        "greatest(datediff(match_date, date(announced_at)), 0) AS notice"
    )
    played_expr = f"any(match_status <=> '{FINISHED}' AND match_date <= date(ingested_at)) AS played"
    return (
        lookup_join(
            valid_matches, announcements, ["match_id", "match_date"], nulls_match=True
        )
        .groupBy(*_GAME_DAY_KEYS, notice_days)
        .agg(F.expr("count(*) AS matches"), F.expr(played_expr))
    )


def forecast_from_counts(counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return announced and forecast matches per game and day, with an 80% prediction interval.

    The forecast starts on `first_day` and uses only the matches known before that date, according
    to the output of `count_daily_matches`.
    """
    if days < 1:
        raise ValueError(f"a forecast needs at least one day, not {days}")
    counts = counts.withColumn("lead", F.datediff("match_date", F.lit(first_day)))
    past_counts = counts.filter("lead < 0")
    future_counts = counts.filter("lead BETWEEN 0 AND notice - 1")
    lead_shares = F.posexplode(
        F.lit(_estimate_unannounced_shares(past_counts, days))
    ).alias("lead", "open_share")
    grid = (
        _fit_weighted_moments(past_counts)
        .select("*", lead_shares)
        .withColumn("match_date", F.lit(first_day) + F.col("lead"))
    )
    weekday_factor = f"(by_weekday[weekday(match_date)] + {WEEKDAY_PRIOR}) / (even_share + {WEEKDAY_PRIOR})"
    components = lookup_join(
        grid, _aggregate_by_day(future_counts), _GAME_DAY_KEYS, nulls_match=True
    ).selectExpr(
        *_GAME_DAY_KEYS,
        "coalesce(matches, 0) AS announced_matches",
        f"open_share * level * {weekday_factor} AS more",
        f"{INTERVAL_Z_SCORE}D * sqrt(open_share * greatest(square - level * level, 0)) AS margin",
    )
    return components.selectExpr(
        *_GAME_DAY_KEYS,
        "announced_matches",
        "round(announced_matches + more, 3) AS forecast_matches",
        "round(announced_matches + greatest(more - margin, 0), 3) AS low_matches",
        "round(announced_matches + more + margin, 3) AS high_matches",
    )


def _aggregate_by_day(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy(*_GAME_DAY_KEYS, *extra_keys).agg(
        F.expr("sum(matches) AS matches")
    )


def _fit_weighted_moments(past_counts: DataFrame) -> DataFrame:
    """Compute the weighted mean and mean square of each game's daily counts; missing days are 0."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = f"pow({decay}D, -lead - 1)"
    total_weight = f"((1 - pow({decay}D, -min(lead))) / (1 - {decay}D))"
    weekday_sums = ", ".join(
        f"sum(IF(weekday(match_date) = {weekday}, matches, 0))" for weekday in range(7)
    )
    return (
        _aggregate_by_day(past_counts, "lead")
        .groupBy("videogame_name")
        .agg(
            F.expr(f"sum({weight} * matches) / {total_weight} AS level"),
            F.expr(f"sum({weight} * matches * matches) / {total_weight} AS square"),
            F.expr(f"array({weekday_sums}) AS by_weekday"),
            F.expr("sum(matches) / 7 AS even_share"),
        )
    )


def _estimate_unannounced_shares(past_counts: DataFrame, days: int) -> list[float]:
    """Return the historical share of matches still unannounced at lead times of 0, 1, ... days."""
    counts_by_notice = dict(
        past_counts.groupBy(F.least("notice", F.lit(days))).sum("matches").collect()
    )
    total = sum(counts_by_notice.values()) or 1
    return [
        sum(counts_by_notice.get(notice, 0) for notice in range(lead + 1)) / total
        for lead in range(days)
    ]


def forecast(
    history: DataFrame, days: int = 28, first_day: date | None = None
) -> DataFrame:
    """Forecast match volume from `first_day`, by default the day after the last played match."""
    counts = spool(count_daily_matches(history))
    return forecast_from_counts(
        counts, first_day or _get_forecast_start_date(counts), days
    )


def forecast_as_of(history: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Return a point-in-time forecast that uses only the rows ingested before `first_day`."""
    return forecast(
        history.filter(truncate_to_day("ingested_at") < F.lit(first_day)),
        days,
        first_day,
    )


def backtest(
    history: DataFrame, days: int = 28, first_day: date | None = None
) -> DataFrame:
    """Evaluate `forecast_as_of` per game, by default over the `days` up to the last played match.

    `forecast_error` is its mean absolute error (MAE), `naive_error` is the MAE of a baseline that
    repeats the previous `days`, and `coverage` is the share of days within the prediction interval.
    """
    counts = spool(count_daily_matches(history))
    forecasts = forecast_as_of(
        history, first_day or _get_forecast_start_date(counts) - timedelta(days), days
    )
    actuals = _aggregate_by_day(counts)
    baseline = actuals.selectExpr(
        "videogame_name", f"match_date + {days} AS match_date", "matches AS repeated"
    )
    for lookup_df in (actuals, baseline):
        forecasts = lookup_join(forecasts, lookup_df, _GAME_DAY_KEYS, nulls_match=True)
    return (
        forecasts.fillna(0, subset=["matches", "repeated"])
        .groupBy("videogame_name")
        .agg(
            F.expr("sum(matches) AS actual_matches"),
            F.expr("avg(abs(forecast_matches - matches)) AS forecast_error"),
            F.expr("avg(abs(repeated - matches)) AS naive_error"),
            F.expr(
                "avg(int(matches BETWEEN low_matches AND high_matches)) AS coverage"
            ),
        )
    )


def _get_forecast_start_date(counts: DataFrame) -> date:
    """Return the day after the last confirmed played date, falling back to the last possible one."""
    conditions = "played", "played IS NULL", "true"
    max_date_exprs = ", ".join(
        f"max(match_date) FILTER (WHERE {condition})" for condition in conditions
    )
    return counts.selectExpr(f"coalesce({max_date_exprs}, current_date()) + 1").first()[
        0
    ]
