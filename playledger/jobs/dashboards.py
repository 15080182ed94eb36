"""Jobs that refresh the three dashboards from the ingested play log.

Each job parses one ``feed`` of the log once, optionally filtered to one ``index``. It computes its
panels with the same operators used for the stored history, and overwrites one table per panel in
``output``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger import schemas
from playledger.operators import charts, leaderboards, sequence
from playledger.operators.plays import filter_by_artist
from playledger.operators.ranking import build_leaderboard
from playledger.session import materialize, run_concurrently
from playledger.sources import logs
from playledger.sources.logs import DEFAULT_FEED
from playledger.sources.lookups import read_lookup
from playledger.sources.store import read_parquet
from playledger.sources.table import Table, value_filter
from playledger.sources.versions import Versions

GENRE_CHARTS = ("artists", "artist_pct", "hours", "hours_pct")

_YEAR_RANKINGS_SCHEMA = schemas.columns(
    yr=schemas.INT,
    artist_name=schemas.STRING,
    plays=schemas.LONG,
    hours=schemas.DOUBLE,
    plays_position=schemas.LONG,
    hours_position=schemas.LONG,
)


def genre_dashboard(
    spark: SparkSession,
    log: str,
    lookup: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
) -> DataFrame:
    """Write the four monthly genre charts, with labels from the CSV artist ``lookup``.

    Returns the charts in wide format, with one column per chart.
    """
    artists = read_lookup(spark, lookup, schemas.ARTISTS)
    events = _read_events(spark, log, feed, index, "artist_mbid")
    monthly = materialize(charts.listening_time_by_label(events, artists, None))
    panels = {
        name: partial(monthly.select, "month", "is_metal", name)
        for name in GENRE_CHARTS
    }
    _write_panels(spark, output, panels)
    return monthly.select("month", "is_metal", *GENRE_CHARTS)


def artist_dashboard(
    spark: SparkSession,
    log: str,
    artist: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
) -> DataFrame:
    """Write the six dashboard panels for one ``artist``.

    Returns their union in long format: ``(panel, item, amount, length, position)``.
    """
    events = materialize(
        _read_events(spark, log, feed, index, "artist_name", "track_name")
    )
    artist_plays, transitions = run_concurrently(
        spark,
        lambda: materialize(filter_by_artist(events, artist)),
        lambda: materialize(sequence.find_transitions_for_artist(events, artist)),
    )
    before = sequence.played_before(transitions, artist)
    after = sequence.played_after(transitions, artist)
    panels = {
        "artist_plays_monthly": lambda: charts.plays_monthly(artist_plays),
        "artist_hours_monthly": lambda: charts.hours_monthly(artist_plays, None).drop(
            "plays"
        ),
        "top_tracks_by_plays": lambda: leaderboards.rank_tracks_by_plays(
            artist_plays, None
        ),
        "top_tracks_by_hours": lambda: leaderboards.rank_tracks_by_hours(
            artist_plays, None
        ),
        "previous_artists": lambda: build_leaderboard(before, "plays", "prev_artist"),
        "next_artists": lambda: build_leaderboard(after, "plays", "next_artist"),
    }
    panel_dfs = _write_panels(spark, output, panels)
    return reduce(
        DataFrame.union, (_to_long_format(name, df) for name, df in panel_dfs.items())
    )


def year_dashboard(
    spark: SparkSession,
    log: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
) -> DataFrame:
    """Write yearly artist rankings by plays and by hours, and the ``years`` selector panel.

    Returns the rankings for all years.
    """
    rankings = _year_rankings_table(spark, output)
    events = materialize(_read_events(spark, log, feed, index, "artist_name"))
    rankings.replace(leaderboards.rank_artists_by_year(events, None))
    # Write the selector last so it never lists a year whose rankings have not been written yet.
    _write_panels(
        spark, output, {"years": partial(leaderboards.listening_years, events)}
    )
    return rankings.read()


def read_panel(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the current version of a panel."""
    return spark.read.parquet(*Versions(spark, f"{output}/{name}").current_paths())


def read_year_rankings(spark: SparkSession, output: str, year: int) -> DataFrame:
    """Read one year's rankings, pruning the partitions of all other years."""
    return _year_rankings_table(spark, output).read(value_filter([year]))


def _read_events(
    spark: SparkSession, log: str, feed: str, index: str | None, *columns: str
) -> DataFrame:
    lines = logs.filter_by_feed(read_parquet(spark, log, "log_lines"), feed, index)
    return logs.parse_distinct_events(lines, logs.PLAY_LOG, *columns, "duration")


def _year_rankings_table(spark: SparkSession, output: str) -> Table:
    location = f"{output}/rankings"
    return Table(
        spark, location, _YEAR_RANKINGS_SCHEMA, col("yr"), sort_by=["plays_position"]
    )


def _write_panels(
    spark: SparkSession, output: str, panels: dict[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Compute and write all ``panels`` concurrently, and return them read back from storage."""

    def write_panel(name: str) -> DataFrame:
        df = panels[name]()
        table = Table(spark, f"{output}/{name}", df.schema)
        table.replace(df)
        return table.read()

    return dict(
        zip(
            panels,
            run_concurrently(spark, *(partial(write_panel, name) for name in panels)),
        )
    )


def _to_long_format(name: str, panel: DataFrame) -> DataFrame:
    optional_cols = {"length": "STRING", "position": "BIGINT"}
    item_col, amount_col = (
        column for column in panel.columns if column not in optional_cols
    )
    return panel.selectExpr(
        f"'{name}' AS panel",
        f"{item_col} AS item",
        f"CAST({amount_col} AS DOUBLE) AS amount",
        *(
            (
                column
                if column in panel.columns
                else f"CAST(NULL AS {data_type}) AS {column}"
            )
            for column, data_type in optional_cols.items()
        ),
    )
