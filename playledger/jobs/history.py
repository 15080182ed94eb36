"""Jobs that load and repair the play history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from playledger import schemas
from playledger.operators import polls
from playledger.operators.joins import look_up
from playledger.operators.plays import (
    dedupe_plays,
    get_high_water_marks,
    filter_time_range,
    find_new_plays,
    rewind_plays,
)
from playledger.operators.research import fill_artist_ids
from playledger.session import cached, materialize, create_snapshot
from playledger.sources import responses as feeds
from playledger.sources import summaries
from playledger.sources.store import Store, read_parquet
from playledger.sources.table import (
    MonthlyTable,
    Table,
    month_range_filter,
    value_filter,
)
from playledger.sources.versions import Step


def init_history(spark: SparkSession, pages: str, store: str) -> None:
    """Overwrite the history with all distinct plays in ``pages``, with or without a timestamp."""
    with feeds.screened(
        read_parquet(spark, pages, feeds.PAGES_FEED), feeds.PAGES_FEED, store
    ) as parsed:
        Store(spark, store).history.replace(
            feeds.extract_plays(parsed).distinct(), distinct=True
        )


def update_history(
    spark: SparkSession, pages: str, store: str, since: int | None = None
) -> DataFrame:
    """Incrementally load new plays into the history, and return the appended rows.

    Loading resumes from each listener's high-water mark (latest stored timestamp). Pass ``since``
    to load from that time instead, which picks up late-arriving plays.
    """
    tables = Store(spark, store).having("plays")
    new_plays = get_new_plays(
        tables, read_parquet(spark, pages, feeds.PAGES_FEED), since
    )
    previous_version = tables.history.versions.current()
    tables.history.append(new_plays.drop("resume_from"), distinct=True, gathered=True)
    return tables.history.read_appended(previous_version)


def dedupe_history(spark: SparkSession, store: str, all_months: bool = False) -> None:
    """Deduplicate the stored history so that downstream reports can skip their largest shuffle.

    Month partitions known to have no duplicates are skipped. Set ``all_months`` to rewrite those
    too, compacting the small files left by repeated loads.
    """
    history = Store(spark, store).having("plays").history
    history.rewrite(
        dedupe_plays, None if all_months else history.may_repeat(), distinct=True
    )


def rewind_history(spark: SparkSession, store: str, cutoff: int) -> None:
    """Delete all plays at or after ``cutoff`` so that the next load fetches them again.

    Partitions before the cutoff month are not rewritten. Superseded files are retired, so the
    deleted plays are not visible even to readers that scan the whole table directory.
    """
    history = Store(spark, store).having("plays").history
    history.rewrite(
        lambda df: rewind_plays(df, cutoff), month_range_filter(cutoff, None)
    )
    history.versions.retire_unused()


def backfill_artist_ids(spark: SparkSession, responses: str, store: str) -> DataFrame:
    """Backfill missing artist MBIDs from the API responses to name-only requests.

    Returns the history rows with an additional ``filled`` column.
    """
    tables = Store(spark, store).having("plays")
    raw_responses = read_parquet(spark, responses, feeds.ARTISTS_FEED)
    resolved_ids = materialize(
        feeds.resolve_artist_ids(feeds.parse_feed(raw_responses, feeds.ARTISTS_FEED))
    )
    backfilled = fill_artist_ids(tables.history.read(), resolved_ids)
    store_artist_ids(tables, resolved_ids)
    return backfilled


def audit_polls(spark: SparkSession, pages: str, store: str, output: str) -> DataFrame:
    """Check every poll for missing pages, and overwrite the list of listeners to refetch.

    Returns the audited polls. Use :func:`read_refetch_list` to get the times to pass as ``since``.
    """
    watermarks = get_high_water_marks(
        summaries.newest_plays(Store(spark, store).having("plays"))
    )
    with cached(
        feeds.parse_feed(read_parquet(spark, pages, feeds.PAGES_FEED), feeds.PAGES_FEED)
    ) as parsed:
        is_bad = "(reason <> 'entries') IS TRUE AS is_bad"
        page_status = parsed.selectExpr(
            "page_id", "user_id", "fetched_at", "page_no", is_bad
        ).distinct()
        plays = feeds.extract_plays(parsed, "page_id")
        audited = materialize(polls.audit_polls(page_status, plays, watermarks))
    refetch_times = audited.groupBy("user_id").agg(
        expr("min(refetch_from) AS refetch_from")
    )
    _refetch_table(spark, output).replace(refetch_times.dropna())
    return audited


def read_refetch_list(spark: SparkSession, output: str) -> DataFrame:
    """Read the listeners with missing pages and the time from which to refetch their plays."""
    return _refetch_table(spark, output).read()


def get_new_plays(store: Store, pages: DataFrame, since: int | None) -> DataFrame:
    """Return the new plays in ``pages``, with the load's start time as ``resume_from``."""
    with feeds.screened(pages, feeds.PAGES_FEED, store.location) as parsed:
        incoming = filter_time_range(
            feeds.extract_plays(parsed), since, None
        ).distinct()
        if since is None:
            watermarks = get_high_water_marks(summaries.newest_plays(store)).drop(
                "mark"
            )
            incoming = filter_by_watermark(look_up(incoming, watermarks, "user_id"))
        candidates = materialize(incoming)
    if since is not None:
        return exclude_stored_plays(store.history, candidates).withColumn(
            "resume_from", lit(since)
        )
    return exclude_stored_plays(
        store.history, candidates, may_be_stored=expr("time_utc = resume_from")
    )


def filter_by_watermark(plays: DataFrame) -> DataFrame:
    """Keep plays at or after their ``resume_from``, treating null (a new listener) as 0.

    The bound is inclusive because a new play can have the same timestamp as the latest stored one.
    """
    return plays.fillna({"resume_from": 0}).filter("time_utc >= resume_from")


def exclude_stored_plays(
    history: MonthlyTable,
    plays: DataFrame,
    may_be_stored: Column | None = None,
    attached_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the timestamped ``plays`` not yet in ``history``, partitioned for writing by month.

    The history scan is pruned to the months of plays matching ``may_be_stored``, starting at their
    earliest timestamp. ``plays`` is evaluated several times, so materialize it if it is expensive.

    Attached files can contain any month, so they are also scanned unless ``attached_keys`` is
    given. It must contain the keys of all attached rows that could match one of the ``plays``.
    """
    predicate = lit(True) if may_be_stored is None else may_be_stored
    keys = (
        plays.filter(predicate).select("user_id", "time_utc").dropna(subset="time_utc")
    )
    batch = create_snapshot(
        keys, months=collect_set(history.month), start=F.min("time_utc")
    )
    month_filter = value_filter(batch.measures["months"])
    if attached_keys is None:
        stored = history.read(month_filter)
        extra_keys = None
    else:
        stored = history.read_own(month_filter)
        extra_keys = batch.thin(attached_keys, *keys.columns)
    recent_stored = filter_time_range(stored, batch.measures["start"], None)
    return find_new_plays(plays, batch.thin(recent_stored, *keys.columns), extra_keys)


def store_artist_ids(
    store: Store,
    resolved_ids: DataFrame,
    txn: Step | None = None,
    monthly_artists: DataFrame | None = None,
) -> None:
    """Write resolved MBIDs to the history, rewriting only the affected month partitions.

    ``monthly_artists`` lists the artists played in each ``month``; it defaults to the history's
    summary table.
    """
    monthly_artists = (
        summaries.played_artists(store) if monthly_artists is None else monthly_artists
    )
    missing_id = monthly_artists.filter("nullif(artist_mbid, '') IS NULL")
    to_backfill = missing_id.join(resolved_ids, "artist_name", "left_semi")
    if months := to_backfill.agg(collect_set("month")).first()[0]:
        store.history.rewrite(
            lambda df: fill_artist_ids(df, resolved_ids).drop("filled"),
            value_filter(months),
            txn,
        )


def _refetch_table(spark: SparkSession, output: str) -> Table:
    schema = schemas.columns(user_id=schemas.LONG, refetch_from=schemas.LONG)
    return Table(spark, f"{output}/refetch_list", schema)
