"""Aggregations for the monthly charts.

``plays`` must be timestamped and deduplicated, see ``deduplicate_plays``. If ``tracks`` is
``None``, they must have their own ``duration`` column. Plays are always aggregated before metadata
is joined, so a popular artist appears only once per month and does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from playledger.functions.calendar import epoch_to_month, format_month
from playledger.functions.measures import hours, metalness, percent
from playledger.operators.enrich import (
    aggregate_listening_time,
    get_latest_records,
    filter_labelled,
    get_tags_by_mbid,
    with_duration,
    with_label,
)
from playledger.operators.joins import look_up, with_match_flag
from playledger.operators.ranking import get_first_per_group, get_top_n_per_group
from playledger.operators.series import fill_missing_months, share_of_month
from playledger.session import materialize


def count_by_month(plays: DataFrame, *keys: str) -> DataFrame:
    """Count ``plays`` grouped by ``month`` and ``keys``."""
    return plays.groupBy(epoch_to_month(), *keys).agg(expr("count(*) AS plays"))


def plays_monthly(plays: DataFrame) -> DataFrame:
    """Count ``plays`` per month, filling in missing months between the first and the last."""
    return fill_missing_months(count_by_month(plays), counts=["plays"])


def hours_monthly(
    plays: DataFrame, tracks: DataFrame | None, *group_cols: str
) -> DataFrame:
    """Return ``plays`` and ``hours`` for every month, with one series per ``group_cols`` value."""
    monthly = aggregate_listening_time(
        plays.withColumn("month", epoch_to_month()), tracks, *group_cols, "month"
    )
    filled = fill_missing_months(monthly, counts=["plays"], per=group_cols)
    return filled.select(*group_cols, "month", "plays", hours(col("milliseconds")))


def count_plays_by_label(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Count ``plays`` per month and label, excluding unlabelled plays."""
    labelled = filter_labelled(count_by_month(plays, "artist_mbid"), artists)
    monthly = labelled.groupBy("month", "is_metal").agg(expr("sum(plays) AS plays"))
    return fill_missing_months(monthly, counts=["plays"], series="is_metal")


def count_artists_by_label(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Count distinct ``artists`` per month and label. Plays need not be deduplicated first."""
    labelled = filter_labelled(
        plays.select(epoch_to_month(), "artist_mbid").distinct(), artists
    )
    monthly = labelled.groupBy("month", "is_metal").agg(expr("count(*) AS artists"))
    return fill_missing_months(monthly, counts=["artists"], series="is_metal")


def listening_time_by_label(
    plays: DataFrame, artists: DataFrame, tracks: DataFrame | None
) -> DataFrame:
    """Return distinct artists and listening time per month and label, with monthly percentages."""
    plays_with_month = plays.withColumn("month", epoch_to_month())
    monthly = (
        filter_labelled(
            aggregate_listening_time(plays_with_month, tracks, "month", "artist_mbid"),
            artists,
        )
        .groupBy("month", "is_metal")
        .agg(expr("count(*) AS artists"), expr("sum(milliseconds) AS milliseconds"))
    )
    return fill_missing_months(monthly, counts=["artists"], series="is_metal").select(
        "month",
        "is_metal",
        "artists",
        share_of_month("artists").alias("artist_pct"),
        col("milliseconds").try_cast("bigint").alias("duration"),
        hours(col("milliseconds")),
        share_of_month("milliseconds").alias("hours_pct"),
    )


def pivot_label_counts(
    plays: DataFrame, artists: DataFrame, *group_cols: str
) -> DataFrame:
    """Pivot monthly play counts to one column per label and add the genre's share of the total."""
    label_values = {
        "metal_plays": "TRUE",
        "other_plays": "FALSE",
        "unlabelled_plays": "NULL",
    }
    monthly = (
        with_label(count_by_month(plays, *group_cols, "artist_mbid"), artists)
        .groupBy(*group_cols, "month")
        .agg(
            *(
                expr(f"sum(IF(is_metal IS {v}, plays, 0)) AS {k}")
                for k, v in label_values.items()
            )
        )
    )
    metal_share = metalness(col("metal_plays"), expr(" + ".join(label_values)))
    return fill_missing_months(
        monthly, counts=list(label_values), per=group_cols
    ).select("*", metal_share)


def top_track_monthly(plays: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most played ``(track_name, artist_name)`` per month and ``group_cols``."""
    valid_plays = plays.filter("track_name IS NOT NULL AND artist_name IS NOT NULL")
    track_counts = count_by_month(valid_plays, *group_cols, "track_name", "artist_name")
    top_tracks = get_first_per_group(
        track_counts,
        [*group_cols, "month"],
        [desc("plays"), "track_name", "artist_name"],
    )
    return top_tracks.select(*group_cols, "track_name", "artist_name", format_month())


def top_tags_monthly(plays: DataFrame, artist_tags: DataFrame, limit: int) -> DataFrame:
    """Return each month's most played tags, with their percentage of the month's total plays."""
    artist_counts = materialize(count_by_month(plays, "artist_mbid"))
    monthly_totals = artist_counts.groupBy("month").agg(expr("sum(plays) AS total"))
    tag_counts = (
        look_up(artist_counts, get_tags_by_mbid(artist_tags), "artist_mbid", "inner")
        .groupBy("month", "tag")
        .agg(expr("sum(plays) AS plays"))
    )
    top_tags = get_top_n_per_group(tag_counts, ["month"], [desc("plays"), "tag"], limit)
    pct = percent(col("plays"), col("total")).alias("pct")
    return top_tags.join(monthly_totals, "month").select(
        format_month(), "position", "tag", "plays", pct
    )


def label_changes_monthly(plays: DataFrame, relabelled_artists: DataFrame) -> DataFrame:
    """Count monthly plays that gain or lose the genre label, from ``was_metal`` to ``is_metal``."""
    labels = get_latest_records(
        relabelled_artists, "artist_mbid", "was_metal", "is_metal"
    )
    artist_counts = look_up(
        count_by_month(plays, "artist_mbid"), labels, "artist_mbid", "inner"
    )
    return _count_plays_where(
        artist_counts,
        old_metal="was_metal",
        new_metal="is_metal",
        gained="is_metal AND was_metal IS NOT TRUE",
        lost="was_metal AND NOT is_metal",
    )


def coverage_monthly(
    plays: DataFrame, artists: DataFrame, artist_tags: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count each month's plays that have the ids and metadata the charts depend on."""
    track_counts = with_duration(
        count_by_month(plays, "artist_mbid", "track_mbid"), tracks
    )
    artist_counts = track_counts.groupBy(
        "month",
        "artist_mbid",
        expr("track_mbid IS NOT NULL AS has_track_mbid"),
        expr("duration > 0 AS has_duration"),
    ).agg(expr("sum(plays) AS plays"))
    labels = get_latest_records(artists, "artist_mbid", "is_metal").withColumn(
        "is_known", lit(True)
    )
    valid_tags = artist_tags.filter("tag IS NOT NULL")
    return _count_plays_where(
        with_match_flag(
            look_up(artist_counts, labels, "artist_mbid"),
            valid_tags,
            "artist_mbid",
            "has_tags",
        ),
        with_artist_mbid="artist_mbid IS NOT NULL",
        with_track_mbid="has_track_mbid",
        with_artist="is_known",
        with_label="is_metal IS NOT NULL",
        with_tags="has_tags",
        with_duration="has_duration",
    )


def _count_plays_where(play_counts: DataFrame, **conditions: str) -> DataFrame:
    """Sum ``plays`` per month, in total and for each of the named SQL ``conditions``."""
    conditional_sums = (
        expr(f"sum(IF({condition}, plays, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    monthly = play_counts.groupBy("month").agg(
        expr("sum(plays) AS plays"), *conditional_sums
    )
    return monthly.withColumn("month", format_month())
