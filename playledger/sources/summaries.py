"""Small, incrementally refreshed summary tables that let loads avoid a full history scan.

Each holds a few rows per month and records the history version it was computed from. Reading a
summary first refreshes any months changed since that version, whichever job changed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, grouping, when

from playledger.session import materialize
from playledger.sources.store import Store
from playledger.sources.table import Table, value_filter
from playledger.sources.versions import Step, Version

_HISTORY_WRITER = "history"

_NEWEST = "max(time_utc) AS time_utc"
_COUNT = "count(*) AS plays"

# Each summary's grouping keys (in addition to month) and aggregate expression.
_SUMMARIES = {
    "newest_plays": (["user_id"], _NEWEST),
    "played_artists": (["artist_mbid", "artist_name"], _COUNT),
    "played_tracks": (["track_mbid"], _COUNT),
}


def newest_plays(store: Store) -> DataFrame:
    """Return each user's latest play time per month as ``(month, user_id, time_utc)``."""
    return _refresh_and_read_summary(store, "newest_plays")


def played_artists(store: Store) -> DataFrame:
    """Return play counts as ``(month, artist_mbid, artist_name, plays)``, with MBIDs as stored."""
    return _refresh_and_read_summary(store, "played_artists")


def played_tracks(store: Store) -> DataFrame:
    """Return play counts as ``(month, track_mbid, plays)``, with MBIDs as stored."""
    return _refresh_and_read_summary(store, "played_tracks")


def refresh_watermarks_and_artists(store: Store) -> None:
    """Refresh ``newest_plays`` and ``played_artists`` in a single scan if both are stale.

    ``played_tracks`` is refreshed separately. It is the largest summary, and including it would
    raise peak memory per task.
    """
    version = store.history.versions.current()
    tables = {
        name: _get_summary_table(store, name)
        for name in ("newest_plays", "played_artists")
    }
    stale_month_sets = [
        _find_stale_months(store, table, version) for table in tables.values()
    ]
    if set() in stale_month_sets:
        return
    stale_months = None if None in stale_month_sets else set.union(*stale_month_sets)
    combined_df = materialize(
        _aggregate_summaries(_read_plays(store, stale_months), list(tables))
    )
    for name, table in tables.items():
        refreshed_df = combined_df.filter(col("summary") == name).select(
            *table.schema.names
        )
        _overwrite_summary(table, stale_months, refreshed_df, version)


def _refresh_and_read_summary(store: Store, name: str) -> DataFrame:
    table = _get_summary_table(store, name)
    version = store.history.versions.current()
    stale_months = _find_stale_months(store, table, version)
    if stale_months is None or stale_months:
        _overwrite_summary(
            table,
            stale_months,
            _aggregate_summary(_read_plays(store, stale_months), name),
            version,
        )
    return table.read()


def _overwrite_summary(
    table: Table, months: set[str] | None, refreshed_df: DataFrame, version: Version
) -> None:
    """Overwrite a summary's ``months`` (all if ``None``) with rows computed from ``version``."""
    transaction = Step(_HISTORY_WRITER, version.number)
    if months is None:
        table.replace(refreshed_df, transaction)
    else:
        table.rewrite(
            lambda df: df.filter(~df.month.isin(months)).union(refreshed_df),
            once=transaction,
        )


def _get_summary_table(store: Store, name: str) -> Table:
    return store.table(
        f"summaries/{name}", _aggregate_summary(_read_plays(store, set()), name).schema
    )


def _find_stale_months(store: Store, table: Table, version: Version) -> set[str] | None:
    """Return the months of ``table`` that are stale as of ``version``, or ``None`` if unknown."""
    summarized_version = store.history.versions.at(
        table.versions.current().steps.get(_HISTORY_WRITER, 0)
    )
    return store.history.changed_partitions(summarized_version, version)


def _read_plays(store: Store, months: set[str] | None) -> DataFrame:
    """Read the plays in ``months`` (all if ``None``) and add a ``month`` column."""
    plays = store.history.read(None if months is None else value_filter(months))
    with_month_df = plays.withColumn("month", store.history.month)
    return (
        with_month_df
        if months is None
        else with_month_df.filter(with_month_df.month.isin(months))
    )


def _aggregate_summary(plays: DataFrame, name: str) -> DataFrame:
    keys, agg_expr = _SUMMARIES[name]
    return plays.groupBy("month", *keys).agg(expr(agg_expr))


def _aggregate_summaries(plays: DataFrame, names: list[str]) -> DataFrame:
    """Compute several summaries with grouping sets, labeling each row with its ``summary`` name."""
    keys_by_name = {name: _SUMMARIES[name][0] for name in names}
    grouping_sets = [["month", *keys] for keys in keys_by_name.values()]
    grouped = plays.groupingSets(
        grouping_sets, "month", *(key for keys in keys_by_name.values() for key in keys)
    )
    summary_name = coalesce(
        *(when(grouping(keys[0]) == 0, name) for name, keys in keys_by_name.items())
    )
    return grouped.agg(summary_name.alias("summary"), expr(_NEWEST), expr(_COUNT))
