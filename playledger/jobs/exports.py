"""Jobs that export text logs and CSV lookups for other tools. Reruns overwrite the previous export.

``store`` may also be a directory of plain ``NAME.parquet`` tables. Files are written directly to
``output`` so that any reader can find them. Logs cover the given ``listeners`` (all by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from playledger.operators.enrich import (
    ENRICHMENT_INPUT_COLUMNS,
    build_artist_profiles,
    enrich_plays,
    with_duration_range_partitioned,
    build_track_profiles,
)
from playledger.operators.plays import (
    PLAY_TEXT_COLUMNS,
    deduplicate_plays,
    filter_by_listeners,
    deduplicate_if_skewed,
)
from playledger.session import materialize, run_concurrently
from playledger.sources.logs import ENRICHED_LOG, PLAY_LOG, write_log
from playledger.sources.lookups import write_lookup
from playledger.sources.quarantine import quarantine_rejects
from playledger.sources.store import read_table, scan_distinct_plays, scan_plays

# Enriched plays matching this condition are excluded from the log.
MISSING_NAME_CONDITION = "artist_name IS NULL OR track_name IS NULL"


def export_play_log(
    spark: SparkSession, store: str, output: str, listeners: list[int] | None = None
) -> None:
    """Export distinct timestamped plays with their durations, sorted by listener, newest first.

    Output is range-partitioned on that sort order, so a high-volume listener spans several files.
    """
    sort_cols = "user_id", desc("time_utc")
    plays = deduplicate_if_skewed(
        filter_by_listeners(scan_plays(spark, store), listeners)
    )
    plays_with_duration = with_duration_range_partitioned(
        plays, read_table(spark, store, "tracks"), *sort_cols
    )
    write_log(
        deduplicate_plays(plays_with_duration, *PLAY_TEXT_COLUMNS, "duration").orderBy(
            *sort_cols
        ),
        PLAY_LOG,
        output,
    )


def export_enriched_log(
    spark: SparkSession,
    store: str,
    output: str,
    after: int = 0,
    listeners: list[int] | None = None,
) -> None:
    """Export plays strictly ``after`` a timestamp with their tags, track details and genre flag."""
    plays = scan_distinct_plays(spark, store, ENRICHMENT_INPUT_COLUMNS, start=after + 1)
    write_enriched_log(filter_by_listeners(plays, listeners), store, output)


def export_lookup(spark: SparkSession, store: str, table: str, output: str) -> None:
    """Export all rows of a metadata ``table``, such as artists or tracks, as CSV."""
    write_lookup(read_table(spark, store, table), output)


def write_enriched_log(plays: DataFrame, store: str, output: str) -> None:
    """Enrich ``plays`` with metadata from ``store`` and write them as a log.

    Plays still missing an artist or track name after enrichment are quarantined under ``output``.
    """
    spark = plays.sparkSession
    artists = read_table(spark, store, "artists")
    tags = read_table(spark, store, "artist_tags")
    profiles = run_concurrently(
        spark,
        lambda: materialize(build_artist_profiles(artists, tags)),
        lambda: materialize(build_track_profiles(read_table(spark, store, "tracks"))),
    )
    valid_plays = enrich_plays(plays, *profiles).filter(
        f"NOT ({MISSING_NAME_CONDITION})"
    )
    # Enrichment never nulls out a name, so only the few plays missing one are enriched twice.
    run_concurrently(
        spark,
        lambda: write_log(valid_plays, ENRICHED_LOG, output),
        lambda: quarantine_missing_names(
            enrich_plays(plays.filter(MISSING_NAME_CONDITION), *profiles), output
        ),
    )


def quarantine_missing_names(enriched_plays: DataFrame, output: str) -> None:
    """Quarantine the ``enriched_plays`` that are missing an artist or track name."""
    rejects = enriched_plays.filter(MISSING_NAME_CONDITION).selectExpr(
        "IF(artist_name IS NULL, 'no_artist_name', 'no_track_name') AS reason",
        "to_json(struct(user_id, time_utc, artist_name, album_name, track_name)) AS body",
        "xxhash64(body) AS document_id",
    )
    quarantine_rejects(output, "plays", rejects)
