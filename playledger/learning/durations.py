"""Estimate track durations from other tracks by the same artist."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, exp, expr, lit

from playledger.learning.features import role
from playledger.operators.enrich import get_latest_records
from playledger.operators.joins import look_up
from playledger.session import materialize

# Fallback estimate when there is no training data: four minutes.
_DEFAULT_DURATION_MS = 240_000

# Weight of the global median in each artist's estimate, as a pseudo-count of tracks.
_PRIOR_TRACKS = 0.5


def estimate_durations(tracks_df: DataFrame, train_before: int) -> DataFrame:
    """Return each track mbid with its ``role``, known ``duration`` and ``estimate``.

    The estimate is the artist's median duration, shrunk towards the global median, more strongly
    for artists with few tracks. Log-scale medians are robust to outliers such as hour-long
    recordings. Only tracks created before ``train_before`` are used for training.
    """
    latest_df = get_latest_records(
        tracks_df, "track_mbid", "artist_name", "duration", "created_date"
    )
    examples_df = materialize(
        latest_df.withColumn(
            "duration", expr("IF(duration > 0, duration, NULL)")
        ).select(
            "track_mbid",
            role("duration", "missing", train_before),
            "duration",
            "artist_name",
        )
    )
    training_df = examples_df.filter("role = 'train'")
    # Average the two middle values, using a quantile sketch to keep memory bounded.
    middle_values_sql = "percentile_approx(ln(duration), array(0.5, 0.500001))"
    log_median = expr(f"({middle_values_sql}[0] + {middle_values_sql}[1]) / 2")
    global_log_median = training_df.agg(
        coalesce(log_median, lit(math.log(_DEFAULT_DURATION_MS)))
    ).first()[0]
    artist_weight = count("*") / (count("*") + _PRIOR_TRACKS)
    effects_df = training_df.groupBy("artist_name").agg(
        ((log_median - global_log_median) * artist_weight).alias("effect")
    )
    estimate = exp(expr("coalesce(effect, 0)") + global_log_median).alias("estimate")
    joined_df = look_up(examples_df, effects_df, "artist_name")
    return joined_df.select("track_mbid", "role", "duration", estimate)
