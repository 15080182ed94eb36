"""Enrich plays with metadata: labels, durations, tags and artist details.

A metadata table can hold several records per mbid. The record with the highest ``id`` is used,
even if its values are null, so a lookup never duplicates a play. The mbid is the only join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from playledger.operators.joins import look_up

# Play columns required by :func:`enrich_plays`, in addition to ``user_id`` and ``time_utc``.
ENRICHMENT_INPUT_COLUMNS = (
    "artist_mbid",
    "artist_name",
    "track_mbid",
    "track_name",
    "album_name",
)

ARTIST_DETAIL_COLUMNS = (
    "listeners",
    "playcount",
    "placeformed",
    "yearformed",
    "yearfrom",
    "yearto",
    "image",
    "is_metal",
)


def get_latest_records(df: DataFrame, mbid_col: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the row with the highest ``id`` for each non-empty ``mbid_col``."""
    latest_values = (expr(f"max_by(`{name}`, id) AS `{name}`") for name in columns)
    return df.filter(f"{mbid_col} <> ''").groupBy(mbid_col).agg(*latest_values)


def with_label(rows: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``is_metal``, which is null for an unknown or unlabelled artist."""
    return look_up(
        rows, get_latest_records(artists, "artist_mbid", "is_metal"), "artist_mbid"
    )


def filter_labelled(monthly: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``is_metal`` and keep the rows where it is not null.

    Each artist has at most one row per month, so there are no hot keys and the join can reuse the
    partitioning from the aggregation that selects the latest labels.
    """
    labels = get_latest_records(artists, "artist_mbid", "is_metal").filter(
        "is_metal IS NOT NULL"
    )
    return monthly.join(labels, "artist_mbid")


def get_track_durations(tracks: DataFrame) -> DataFrame:
    """Return the latest ``duration`` for each track mbid."""
    return get_latest_records(tracks, "track_mbid", "duration")


def with_duration(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the track's ``duration``, which is null for an unknown track."""
    return look_up(rows, get_track_durations(tracks), "track_mbid")


def with_duration_range_partitioned(
    plays: DataFrame, tracks: DataFrame, *sort_cols: Column | str
) -> DataFrame:
    """Like :func:`with_duration`, but range-partitioned by ``sort_cols`` (user and time).

    Only the key columns go through the lookup join. Its results are partitioned into the same
    ranges as the plays, so the string columns are shuffled once, and deduplicating or sorting the
    output needs no further shuffle.
    """
    lookup_keys = plays.filter("track_mbid <> ''").select(
        "user_id", "time_utc", "track_mbid"
    )
    durations = with_duration(lookup_keys, tracks).selectExpr(
        "user_id", "time_utc", "xxhash64(track_mbid) AS answered", "duration"
    )
    partitioned = plays.unionByName(
        durations, allowMissingColumns=True
    ).repartitionByRange(*sort_cols)
    track_hash = coalesce("answered", xxhash64("track_mbid"))
    duration = F.max("duration").over(
        Window.partitionBy("user_id", "time_utc", track_hash)
    )
    return (
        partitioned.withColumn("duration", duration)
        .filter("answered IS NULL")
        .drop("answered")
    )


def with_artist_details(rows: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the ``ARTIST_DETAIL_COLUMNS`` and the stored artist name as ``known_name``."""
    details = get_latest_records(
        artists, "artist_mbid", "artist_name", *ARTIST_DETAIL_COLUMNS
    )
    return look_up(
        rows, details.withColumnRenamed("artist_name", "known_name"), "artist_mbid"
    )


def get_tags_by_mbid(artist_tags: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-empty ``artist_mbid`` and non-null ``tag``."""
    valid_tags = artist_tags.filter("artist_mbid <> '' AND tag IS NOT NULL")
    return valid_tags.select("artist_mbid", "tag").distinct()


def build_artist_profiles(artists: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Return ``is_metal`` and the sorted, comma-separated ``tags`` for each artist mbid.

    Combining labels and tags first saves one join against the plays.
    """
    tags = (
        get_tags_by_mbid(artist_tags)
        .groupBy("artist_mbid")
        .agg(expr("array_join(sort_array(collect_list(tag)), ',') AS tags"))
    )
    return get_latest_records(artists, "artist_mbid", "is_metal").join(
        tags, "artist_mbid", "full"
    )


def build_track_profiles(tracks: DataFrame) -> DataFrame:
    """Return ``duration``, ``listeners`` and the stored name (``known_track_name``) per mbid."""
    latest_tracks = get_latest_records(
        tracks, "track_mbid", "duration", "listeners", "track_name"
    )
    return latest_tracks.withColumnRenamed("track_name", "known_track_name")


def enrich_plays(
    plays: DataFrame, artist_profiles: DataFrame, track_profiles: DataFrame
) -> DataFrame:
    """Join plays to the artist and track profiles, returning one denormalized row per play.

    The profiles come from :func:`build_artist_profiles` and :func:`build_track_profiles`.
    """
    plays_with_tracks = look_up(plays, track_profiles, "track_mbid")
    return select_enriched_columns(
        look_up(plays_with_tracks, artist_profiles, "artist_mbid")
    )


def select_enriched_columns(joined: DataFrame) -> DataFrame:
    """Select the output columns of plays joined to both profiles, preferring stored track names."""
    return joined.selectExpr(
        "user_id",
        "time_utc",
        "artist_name",
        "album_name",
        "tags",
        "duration",
        "listeners",
        "coalesce(known_track_name, track_name) AS track_name",
        "is_metal",
    )


def count_recordings(
    plays: DataFrame, tracks: DataFrame | None, *keys: Column | str
) -> DataFrame:
    """Return ``plays``, ``last_utc`` and the per-play ``duration`` by ``keys`` and recording.

    Plays are aggregated before the lookup, so the join sees a popular track once rather than once
    per play. If ``tracks`` is ``None``, plays must have their own ``duration``, as log events do.
    """
    play_counts = plays.groupBy(
        *keys, "duration" if tracks is None else "track_mbid"
    ).agg(expr("count(*) AS plays"), expr("max(time_utc) AS last_utc"))
    return play_counts if tracks is None else with_duration(play_counts, tracks)


def listening_time_aggregates() -> list[Column]:
    """Return the ``plays`` and ``milliseconds`` aggregates for :func:`count_recordings` output.

    ``milliseconds`` is null if all durations are null. It is summed as a decimal so that outlier
    durations cannot overflow it and fail a report.
    """
    return [
        expr("sum(plays) AS plays"),
        expr("sum(CAST(duration AS DECIMAL(19, 0)) * plays) AS milliseconds"),
    ]


def aggregate_listening_time(
    plays: DataFrame, tracks: DataFrame | None, *keys: str
) -> DataFrame:
    """Return total ``plays`` and ``milliseconds`` grouped by ``keys``."""
    return (
        count_recordings(plays, tracks, *keys)
        .groupBy(*keys)
        .agg(*listening_time_aggregates())
    )
