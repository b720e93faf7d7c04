"""Team clustering by matches played, win rate and tournaments entered."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import get_team_results
from matchyard.runtime import spool

# Log-transform the counts because they span orders of magnitude.
_FEATURES = ("ln(played)", "win_rate", "ln(1 + tournaments)")


def build_team_profiles(matches: DataFrame, min_results: int = 5) -> DataFrame:
    """Compute match count, win rate and tournament count for teams with at least `min_results`."""
    return (
        get_team_results(matches, "tournament_id")
        .groupBy("team_id")
        .agg(
            F.expr("count(*) AS played"),
            F.expr("count_if(is_winner) / count(*) AS win_rate"),
            F.expr("count(DISTINCT tournament_id) AS tournaments"),
        )
        .filter(f"played >= {min_results}")
    )


def segment_teams(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based `segment` label by running k-means on the standardised profiles."""
    profiles = spool(profiles)
    feature_stats = profiles.selectExpr(
        *(f"(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=10, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
