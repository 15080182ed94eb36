"""Dashboard panels as one long-format table, computed per *owner* (a listener or an index).

The schema is ``(owner, panel, period, item, amount, detail, position)``. ``period`` is a month, a
year or ``all``, and ``item`` is a track, an artist, a label or empty. Plays must be timestamped and
deduplicated, and have an ``owner`` column. No row depends on the plays of another owner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    desc_nulls_last,
    explode,
    expr,
    lit,
    struct,
    when,
)

from playledger.functions.calendar import epoch_to_month
from playledger.functions.measures import hours, metalness
from playledger.functions.text import equals_ignoring_case
from playledger.operators import charts, sequence
from playledger.operators.enrich import (
    count_recordings,
    listening_time_aggregates,
    with_duration,
    with_label,
)
from playledger.operators.joins import split_skewed_keys
from playledger.operators.leaderboards import latest_track_length
from playledger.operators.plays import filter_by_artist
from playledger.operators.ranking import with_position_in_group
from playledger.operators.series import fill_missing_months, share_of_month
from playledger.session import materialize, run_concurrently


def build_play_panels(
    plays: DataFrame, artists: DataFrame, tracks: DataFrame | None, artist: str
) -> DataFrame:
    """Build the six ``artist`` panels, the four genre charts, the year list and yearly rankings.

    If ``tracks`` is ``None``, ``plays`` must have a ``duration`` column. The plays are scanned
    several times, so materialize them first. Durations are joined once for all panels, and all
    rankings share one sort.
    """
    group_keys = ("owner", "month", "artist_mbid", "artist_name", "own_track")
    is_target_artist = equals_ignoring_case("artist_name", artist)
    annotated_plays = plays.select(
        "*",
        epoch_to_month(),
        when(is_target_artist, col("track_name")).alias("own_track"),
    )
    owner_keyed_plays = plays.withColumn("user_id", struct("owner", "user_id"))
    artist_transitions = sequence.find_transitions_for_artist(owner_keyed_plays, artist)
    play_counts, transitions = run_concurrently(
        plays.sparkSession,
        lambda: materialize(
            _partially_count_recordings(annotated_plays, tracks, *group_keys)
        ),
        lambda: materialize(
            artist_transitions.select("user_id.owner", "from_artist", "to_artist")
        ),
    )
    artist_counts = filter_by_artist(play_counts, artist)
    counts_with_year = play_counts.withColumn("period", date_format("month", "yyyy"))
    return union_panels(
        *_build_artist_charts(artist_counts),
        *_build_genre_charts(play_counts, artists),
        _to_panel_rows(
            counts_with_year.select("owner", "period").distinct(),
            "listening_years",
            period="period",
        ),
        _assign_positions(
            _build_track_rankings(artist_counts),
            *_build_neighbour_rankings(transitions, artist),
            _build_year_rankings(counts_with_year),
        ),
    )


def build_top_track_panel(plays: DataFrame) -> DataFrame:
    """Build the panel of each month's most played track, with its artist in ``detail``."""
    top_tracks = charts.top_track_monthly(plays, "owner")
    return _to_panel_rows(
        top_tracks,
        "top_track_monthly",
        period="month",
        item="track_name",
        detail="artist_name",
    )


def build_monthly_panels(events: DataFrame) -> DataFrame:
    """Build the monthly play count and genre share panels, using the events' ``is_metal`` column."""
    monthly = events.groupBy("owner", epoch_to_month()).agg(
        expr("count(*) AS plays"), expr("count_if(is_metal) AS metal_plays")
    )
    chart = fill_missing_months(monthly, counts=["plays"], per=["owner"])
    genre_share = metalness(col("metal_plays"), col("plays"))
    return union_panels(
        _to_panel_rows(chart, "plays_monthly", period="month", amount=col("plays")),
        _to_panel_rows(
            chart, "genre_share_monthly", period="month", amount=genre_share
        ),
    )


def union_panels(*panels: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, panels)


def _partially_count_recordings(
    plays: DataFrame, tracks: DataFrame | None, *group_keys: str
) -> DataFrame:
    """Count plays like :func:`count_recordings`, but non-skewed tracks may keep one row per play.

    A listener plays most tracks only once or twice a month, so aggregating before the duration
    join would shuffle nearly all plays twice. Only skewed tracks are pre-aggregated.
    """
    if tracks is None:
        return count_recordings(plays, None, *group_keys)
    non_skewed, skewed = split_skewed_keys(
        plays.select(*group_keys, "track_mbid", "time_utc"), "track_mbid"
    )
    unaggregated = with_duration(non_skewed, tracks).selectExpr(
        *group_keys, "1L AS plays", "time_utc AS last_utc", "duration"
    )
    return (
        count_recordings(skewed, tracks, *group_keys)
        .drop("track_mbid")
        .unionByName(unaggregated)
    )


def _build_artist_charts(artist_counts: DataFrame) -> list[DataFrame]:
    monthly = artist_counts.groupBy("owner", "month").agg(*listening_time_aggregates())
    chart = fill_missing_months(monthly, counts=["plays"], per=["owner"])
    return [
        _to_panel_rows(
            chart, "artist_plays_monthly", period="month", amount=col("plays")
        ),
        _to_panel_rows(
            chart, "artist_hours_monthly", period="month", amount=_listening_hours()
        ),
    ]


def _build_genre_charts(play_counts: DataFrame, artists: DataFrame) -> list[DataFrame]:
    artist_totals = play_counts.groupBy("owner", "month", "artist_mbid").agg(
        *listening_time_aggregates()
    )
    monthly = (
        with_label(artist_totals, artists)
        .filter("is_metal IS NOT NULL")
        .groupBy("owner", "month", "is_metal")
        .agg(expr("count(*) AS artists"), expr("sum(milliseconds) AS milliseconds"))
    )
    gap_filled = fill_missing_months(
        monthly, counts=["artists"], per=["owner"], series="is_metal"
    )
    amount_by_panel = {
        "artists_by_label_monthly": col("artists"),
        "artist_share_monthly": share_of_month("artists", "owner"),
        "hours_by_label_monthly": _listening_hours(),
        "duration_share_monthly": share_of_month("milliseconds", "owner"),
    }
    # Gap filling leaves the data partitioned by owner, so computing the shares needs no shuffle.
    chart = materialize(
        gap_filled.withColumns(amount_by_panel).drop("artists", "milliseconds")
    )
    return [
        _to_panel_rows(
            chart, panel, period="month", item="string(is_metal)", amount=col(panel)
        )
        for panel in amount_by_panel
    ]


def _build_track_rankings(artist_counts: DataFrame) -> DataFrame:
    by_track = artist_counts.filter("own_track IS NOT NULL").groupBy(
        "owner", "own_track"
    )
    totals = by_track.agg(*listening_time_aggregates(), latest_track_length())
    return _unpivot_plays_and_hours(
        totals, "top_tracks", item="own_track", detail="length"
    )


def _build_year_rankings(counts_with_year: DataFrame) -> DataFrame:
    by_artist = counts_with_year.filter("artist_name IS NOT NULL").groupBy(
        "owner", "period", "artist_name"
    )
    totals = by_artist.agg(*listening_time_aggregates())
    return _unpivot_plays_and_hours(
        totals, "top_artists", period="period", item="artist_name"
    )


def _unpivot_plays_and_hours(
    totals: DataFrame, panel_prefix: str, **column_exprs: str
) -> DataFrame:
    """Unpivot ``totals`` into plays and hours rows. A union would compute the aggregate twice."""
    exploded = totals.withColumn("by_plays", explode(lit([True, False])))
    panel = when(exploded.by_plays, f"{panel_prefix}_by_plays").otherwise(
        f"{panel_prefix}_by_hours"
    )
    amount = when(exploded.by_plays, col("plays")).otherwise(_listening_hours())
    return _to_panel_rows(
        exploded,
        panel,
        amount,
        rank_by="IF(by_plays, plays, milliseconds)",
        **column_exprs,
    )


def _build_neighbour_rankings(transitions: DataFrame, artist: str) -> list[DataFrame]:
    panel_specs = [
        ("previous_artists", "prev_artist", sequence.played_before),
        ("next_artists", "next_artist", sequence.played_after),
    ]
    return [
        _to_panel_rows(
            count_fn(transitions, artist, "owner"),
            panel,
            col("plays"),
            item=item,
            rank_by="plays",
        )
        for panel, item, count_fn in panel_specs
    ]


def _assign_positions(*rankings: DataFrame) -> DataFrame:
    """Replace the measure held in ``position`` with its rank per owner, panel and period."""
    df = union_panels(*rankings).withColumnRenamed("position", "measure")
    group_keys = ("owner", "panel", "period")
    df = df.withColumn("ranking", struct(*group_keys)).drop(*group_keys)
    ranked = with_position_in_group(df, "ranking", [desc_nulls_last("measure"), "item"])
    return ranked.select("ranking.*", "item", "amount", "detail", "position")


def _to_panel_rows(
    df: DataFrame,
    panel: Column | str,
    amount: Column | None = None,
    period: str = "'all'",
    item: str = "''",
    detail: str = "string(NULL)",
    rank_by: str = "bigint(NULL)",
) -> DataFrame:
    return df.select(
        "owner",
        lit(panel).alias("panel"),
        expr(period).alias("period"),
        expr(item).alias("item"),
        lit(amount).cast("double").alias("amount"),
        expr(detail).alias("detail"),
        expr(rank_by).alias("position"),
    )


def _listening_hours() -> Column:
    return hours(col("milliseconds"))
