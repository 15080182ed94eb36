"""Order-dependent operators on a listener's plays: lag/lead, artist transitions and sessionization.

Plays are ordered by time, then artist name, then track name. The data can be heavily skewed
towards one account, so no window here spans all plays of a listener. The first window is
partitioned by listener and time *slice* (one hour by default), and a second window links the
slices using only their boundary rows. Its size depends on the time range, not the play count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from playledger.functions.measures import percent
from playledger.functions.text import equals_ignoring_case
from playledger.operators.joins import look_up
from playledger.operators.plays import filter_valid_timestamps
from playledger.session import materialize

SLICE_SECONDS = 3600


def with_previous_play(
    plays: DataFrame, *columns: str, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the listener's previous play.

    It is null for a listener's first play. ``plays`` must be unique by listener, time and artist.
    """
    values = struct(*columns)
    slice_window = _slice_window("time_utc", "artist_name")
    lagged = _with_time_slice(plays, slice_seconds).withColumns(
        {
            "previous": lag(values).over(slice_window),
            "is_last": lead("time_utc").over(slice_window).isNull(),
        }
    )
    boundaries = lagged.withColumn("is_first", isnull("previous")).filter(
        "is_first OR is_last"
    )
    lagged_boundaries = boundaries.withColumn(
        "previous", lag(values).over(_listener_window("time_utc", "artist_name"))
    )
    output_cols = [*plays.columns, "previous"]
    non_first_rows = lagged.filter("previous IS NOT NULL").select(*output_cols)
    return non_first_rows.union(
        lagged_boundaries.filter("is_first").select(*output_cols)
    )


def artist_steps(plays: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, time_utc, artist_name)`` rows needed to find transitions.

    Plays with the same values in these columns sort together, so deduplicating loses no transition.
    """
    return (
        filter_valid_timestamps(plays)
        .select("user_id", "time_utc", "artist_name")
        .distinct()
    )


def artist_changes(plays: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Return one row per pair of consecutive plays with different, non-null artist names.

    ``time_utc`` comes from the later play. A play with a null artist name breaks the sequence
    rather than being skipped. Duplicate plays do not affect the result.
    """
    return (
        with_previous_play(
            artist_steps(plays), "artist_name", slice_seconds=slice_seconds
        )
        .selectExpr(
            "user_id",
            "time_utc",
            "previous.artist_name AS from_artist",
            "artist_name AS to_artist",
        )
        .filter("from_artist <> to_artist")
    )


def find_transitions_for_artist(
    plays: DataFrame, artist: str, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return the :func:`artist_changes` from or to ``artist`` (case-insensitive).

    ``plays`` must be deduplicated and have valid timestamps. Only matching rows and slice
    boundaries are passed to the second window, so the first window is computed only once.
    """
    slice_window = _slice_window("time_utc", "artist_name")
    involves_artist = equals_ignoring_case("from_artist", artist)
    involves_artist |= equals_ignoring_case("to_artist", artist)
    lagged = _with_time_slice(plays, slice_seconds).select(
        *("user_id", "slice", "time_utc"),
        lag("artist_name").over(slice_window).alias("from_artist"),
        col("artist_name").alias("to_artist"),
        row_number().over(slice_window).alias("place"),
        lead("time_utc").over(slice_window).isNull().alias("is_last"),
    )
    is_boundary = expr("place = 1 OR is_last")
    boundary_window = Window.partitionBy(
        "user_id", when(~is_boundary, col("slice"))
    ).orderBy("slice", "place")
    prev_slice_artist = when(col("place") == 1, lag("to_artist").over(boundary_window))
    return (
        lagged.filter(is_boundary | involves_artist)
        .withColumn("from_artist", prev_slice_artist.otherwise(col("from_artist")))
        .filter(involves_artist & (col("from_artist") != col("to_artist")))
        .select("user_id", "time_utc", "from_artist", "to_artist")
    )


def played_before(changes: DataFrame, artist: str, *per: str) -> DataFrame:
    """Count the transitions to ``artist`` (case-insensitive) by ``prev_artist``."""
    incoming = changes.filter(equals_ignoring_case("to_artist", artist))
    return incoming.groupBy(*per, expr("from_artist prev_artist")).agg(
        expr("count(*) plays")
    )


def played_after(changes: DataFrame, artist: str, *per: str) -> DataFrame:
    """Count the transitions from ``artist`` (case-insensitive) by ``next_artist``."""
    outgoing = changes.filter(equals_ignoring_case("from_artist", artist))
    return outgoing.groupBy(*per, expr("to_artist next_artist")).agg(
        expr("count(*) plays")
    )


def compute_transition_shares(changes: DataFrame) -> DataFrame:
    """Count transitions per artist pair, with percentages of the source and target totals."""
    pair_counts = materialize(
        changes.groupBy("from_artist", "to_artist").agg(expr("count(*) AS changes"))
    )
    shares = pair_counts
    for artist_col, share_col in (
        ("from_artist", "next_pct"),
        ("to_artist", "prev_pct"),
    ):
        totals = pair_counts.groupBy(artist_col).agg(expr("sum(changes) AS total"))
        shares = look_up(shares, totals, artist_col)
        shares = shares.withColumn(
            share_col, percent(col("changes"), col("total"))
        ).drop("total")
    return shares.select("from_artist", "to_artist", "changes", "next_pct", "prev_pct")


def with_neighbours(plays: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add each play's ``position`` in its listener's history, and the previous and next artist."""
    sliced = _with_time_slice(plays.filter("user_id IS NOT NULL"), slice_seconds)
    listener_window = _listener_window("slice")
    slice_summaries = (
        sliced.groupBy("user_id", "slice")
        .agg(
            expr("count(*) AS size"),
            expr("min(struct(time_utc, artist_name)).artist_name AS first_artist"),
            expr("max(struct(time_utc, artist_name)).artist_name AS last_artist"),
        )
        .select(
            "user_id",
            "slice",
            "size",
            (F.sum("size").over(listener_window) - col("size")).alias("earlier"),
            lag("last_artist").over(listener_window).alias("before_slice"),
            lead("first_artist").over(listener_window).alias("after_slice"),
        )
    )
    slice_window = _slice_window("time_utc", "artist_name", "track_name")
    windowed = sliced.select(
        "*",
        row_number().over(slice_window).alias("place"),
        lag("artist_name").over(slice_window).alias("before_play"),
        lead("artist_name").over(slice_window).alias("after_play"),
    )
    # The window already partitioned the plays by the join keys, so they are not shuffled again.
    return windowed.join(slice_summaries, ["user_id", "slice"]).selectExpr(
        *plays.columns,
        "earlier + place AS position",
        "IF(place = 1, before_slice, before_play) AS prev_artist",
        "IF(place = size, after_slice, after_play) AS next_artist",
    )


def sessionize_plays(
    plays: DataFrame, gap_seconds: int, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Aggregate plays into sessions, starting a new one after a gap of more than ``gap_seconds``.

    ``plays`` must have a ``duration`` column.
    """
    slice_window = _slice_window("time_utc", "artist_name")
    plays_with_gaps = _with_time_slice(plays, slice_seconds).withColumns(
        {
            "pause": col("time_utc") - lag("time_utc").over(slice_window),
            "differs": col("artist_name") != lag("artist_name").over(slice_window),
        }
    )
    partial_sessions = (
        _assign_session_ids(plays_with_gaps, gap_seconds, slice_window)
        .groupBy("user_id", "slice", "session")
        .agg(
            expr("min(struct(time_utc, artist_name)) AS opening"),
            expr("max(struct(time_utc, artist_name)) AS closing"),
            expr("count(*) AS plays"),
            expr("sum(duration) AS duration"),
            expr("count_if(continues AND differs) AS changes"),
        )
    )

    listener_window = _listener_window("opening")
    partials_with_gaps = partial_sessions.withColumns(
        {
            "pause": col("opening.time_utc")
            - lag("closing.time_utc").over(listener_window),
            "differs": col("opening.artist_name")
            != lag("closing.artist_name").over(listener_window),
        }
    )
    return (
        _assign_session_ids(partials_with_gaps, gap_seconds, listener_window)
        .groupBy("user_id", "session")
        .agg(
            expr("min(opening.time_utc) AS start_utc"),
            expr("max(closing.time_utc) AS last_utc"),
            expr("sum(plays) AS plays"),
            expr("sum(duration) AS duration"),
            expr("sum(changes) + count_if(continues AND differs) AS artist_changes"),
        )
        .drop("session")
    )


def _assign_session_ids(
    df: DataFrame, gap_seconds: int, window: WindowSpec
) -> DataFrame:
    """Add a ``continues`` flag (``pause`` within ``gap_seconds``) and a running ``session`` id."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn(
        "continues", coalesce(col("pause") <= gap_seconds, lit(False))
    )
    return flagged.withColumn(
        "session", count_if(~col("continues")).over(running_window)
    )


def _with_time_slice(plays: DataFrame, slice_seconds: int) -> DataFrame:
    # Non-nullable, so joins infer no IS NOT NULL filter that would stop two branches sharing a scan.
    return plays.withColumn("slice", expr(f"coalesce(time_utc div {slice_seconds}, 0)"))


def _slice_window(*order_by: str) -> WindowSpec:
    return Window.partitionBy("user_id", "slice").orderBy(*order_by)


def _listener_window(*order_by: str) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(*order_by)
