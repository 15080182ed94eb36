"""Tests that streaming jobs match the batch result across stops, crashes and restarts."""

import json
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playledger import session
from playledger.jobs.history import rewind_history
from playledger.plans import streams_sql
from playledger.sources import table
from playledger.sources.logs import read_log
from playledger.sources.quarantine import read_quarantine
from playledger.sources.store import Store, table_path, create_shallow_clone
from playledger.sources.versions import Step, Versions
from playledger.streaming import loading, outputs, runtime, totals, transitions
from playledger.streaming.runtime import StreamOptions
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    page,
    play,
    collect_sorted,
    settings,
    count_shuffles_with_column,
    write_tables,
)


def stream_enriched_log(spark, pages, store, options):
    return loading.stream_enriched_log(spark, pages, store, f"{store}/log", options)


# Each case: (job, source table, number of path arguments after the input, output, expected SQL).
STREAM_CASES = [
    (
        loading.stream_plays,
        "play_pages",
        1,
        lambda spark, store: Store(spark, store).history,
        f"FROM plays UNION ALL ({streams_sql.STREAM_PLAYS})",
    ),
    (
        stream_enriched_log,
        "play_pages",
        1,
        lambda spark, store: SimpleNamespace(
            read=lambda: read_log(spark, f"{store}/log")
        ),
        streams_sql.STREAM_ENRICHED_LOG,
    ),
    (
        loading.stream_dedupe,
        "plays",
        1,
        outputs.unique_plays,
        streams_sql.STREAM_DEDUPE,
    ),
    (
        loading.stream_enrich,
        "plays",
        2,
        outputs.enriched_plays,
        streams_sql.STREAM_ENRICH,
    ),
    (
        loading.stream_unresearched_artists,
        "play_pages",
        2,
        outputs.artist_queue,
        streams_sql.STREAM_UNRESEARCHED_ARTISTS,
    ),
    (
        totals.stream_monthly,
        "plays",
        1,
        outputs.monthly_plays,
        streams_sql.STREAM_MONTHLY,
    ),
    (
        totals.stream_track_totals,
        "plays",
        2,
        outputs.track_totals,
        streams_sql.STREAM_TRACK_TOTALS,
    ),
    (
        totals.stream_genre_share,
        "log_lines",
        1,
        outputs.genre_shares,
        streams_sql.STREAM_LOG_GENRE_SHARE,
    ),
    (
        transitions.stream_transitions,
        "plays",
        1,
        outputs.artist_changes,
        streams_sql.STREAM_TRANSITIONS,
    ),
]


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), files_per_batch=1, buckets=4)


def write_input_batch(input_dir, arrow_table):
    pq.write_table(arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "source", "locations", "output", "expected"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_replayed_batch_is_applied_exactly_once(
    spark,
    awkward_dir,
    arrivals,
    options,
    monkeypatch,
    job,
    source,
    locations,
    output,
    expected,
):
    store = create_shallow_clone(
        spark, awkward_dir, "plays", "artists", "artist_tags", "tracks"
    )
    source_table = pq.read_table(table_path(awkward_dir, source))
    shuffled_indices = random.Random(3).sample(
        range(len(source_table)), len(source_table)
    )
    original_publish = Versions.publish

    def publish_then_crash(version_log, base, parts, step=None):
        original_publish(version_log, base, parts, step)
        if step is not None and step.writer.startswith("stream") and step.number == 1:
            raise Stopped

    def run_stream():
        job(spark, str(arrivals), *[store] * locations, options).awaitTermination()

    write_input_batch(arrivals, source_table.take(shuffled_indices[0::3]))
    write_input_batch(arrivals, source_table.take(shuffled_indices[1::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Versions, "publish", publish_then_crash)
        run_stream()
    write_input_batch(arrivals, source_table.take(shuffled_indices[2::3]))
    run_stream()

    result_df = output(spark, store).read().drop("metal_plays")
    assert_same_rows(collect_sorted(result_df), query_duckdb(awkward_dir, expected))
    quarantined_ids = collect_sorted(read_quarantine(spark, store), "document_id")
    assert len(set(quarantined_ids)) == len(quarantined_ids)
    jobs_with_quarantine = (
        loading.stream_plays,
        stream_enriched_log,
        totals.stream_genre_share,
    )
    assert bool(quarantined_ids) == (job in jobs_with_quarantine)


def test_late_play_updates_adjacent_transitions(spark, arrivals, options, tmp_path):
    def process_batch(*plays):
        write_input_batch(arrivals, make_arrow_table("plays", plays))
        query = transitions.stream_transitions(
            spark, str(arrivals), str(tmp_path), options
        )
        query.awaitTermination()
        changes_df = outputs.artist_changes(spark, str(tmp_path)).read()
        return collect_sorted(changes_df, "time_utc", "from_artist", "to_artist")

    last_ts = 10**9
    assert process_batch(play(1, "Z"), play(2, "A"), play(last_ts, "B")) == [
        (2, "Z", "A"),
        (last_ts, "A", "B"),
    ]
    assert process_batch(play(50, "B")) == [(2, "Z", "A"), (50, "A", "B")]
    assert process_batch(play(40, None), play(60, "C")) == [
        (2, "Z", "A"),
        (60, "B", "C"),
        (last_ts, "C", "B"),
    ]


def test_partially_committed_batch_emits_transitions_after_restart(
    spark, arrivals, options, tmp_path, stop_at, monkeypatch
):
    def run_stream():
        transitions.stream_transitions(
            spark, str(arrivals), output_dir, options
        ).awaitTermination()

    monkeypatch.setattr(table, "MERGE_AT", 2)
    output_dir = str(tmp_path)
    year_seconds = 365 * 86_400
    write_input_batch(
        arrivals, make_arrow_table("plays", [play(0, "A"), play(2 * year_seconds, "B")])
    )
    run_stream()
    write_input_batch(
        arrivals,
        make_arrow_table(
            "plays", [play(year_seconds, "B"), play(2 * year_seconds, "B")]
        ),
    )
    stop_at(f"{output_dir}/artist_changes")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    run_stream()
    assert collect_sorted(outputs.artist_changes(spark, output_dir).read()) == [
        (1, year_seconds, "A", "B")
    ]


def test_many_duplicates_are_removed_without_stateful_operators(
    spark, arrivals, options, tmp_path
):
    write_input_batch(
        arrivals,
        make_arrow_table("plays", [play(1, "A")] * 5000 + [play(1), play(2, "A")]),
    )
    write_input_batch(
        arrivals, make_arrow_table("plays", [play(10**9), play(1, "A"), play(0)])
    )
    query = loading.stream_dedupe(spark, str(arrivals), str(tmp_path), options)
    query.awaitTermination()
    assert outputs.unique_plays(spark, str(tmp_path)).read().count() == 5
    assert not query.lastProgress.stateOperators


def test_text_columns_are_shuffled_once_per_batch(
    spark, arrivals, options, tmp_path, written_plans
):
    write_input_batch(
        arrivals,
        make_arrow_table(
            "plays", [play(1, "A", track_mbid=""), play(1, "A"), play(None)]
        ),
    )
    write_input_batch(
        arrivals,
        make_arrow_table(
            "plays", [play(1, "A"), play(1, "B"), play(10**9), play(10**9)]
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loading.stream_dedupe(
            spark, str(arrivals), str(tmp_path), options
        ).awaitTermination()
    stored_df = outputs.unique_plays(spark, str(tmp_path)).read()
    assert collect_sorted(stored_df, "time_utc", "artist_name") == [
        (1, "A"),
        (1, "B"),
        (10**9, None),
    ]
    assert count_shuffles_with_column("album_name", written_plans) == 2


def page_with_track_names(*entries, user_id=1):
    """Build a page like ``page``, adding the track name required to export a play to the log."""
    body = [{**entry, "name": "T"} for entry in json.loads(page(*entries)["body"])]
    return {"user_id": user_id, "body": json.dumps(body)}


def create_store(spark, base_dir, plays):
    data_dir = write_tables(base_dir, plays=plays)
    return create_shallow_clone(
        spark, data_dir, "plays", "artists", "artist_tags", "tracks"
    )


def read_exported_times(spark, store):
    return [
        (user_id, int(line.split()[0]))
        for user_id, line in collect_sorted(read_log(spark, f"{store}/log"))
    ]


def test_batches_reuse_scan_of_attached_plays_and_compute_new_plays_once(
    spark, arrivals, options, tmp_path, written_plans
):
    store = create_store(spark, tmp_path, [play(10, "A", "T")])
    for ts in (11, 12, 13):
        write_input_batch(
            arrivals,
            make_arrow_table(
                "play_pages", [page_with_track_names((10, "A"), (11, "A"), (ts, "A"))]
            ),
        )
    stream_enriched_log(spark, str(arrivals), store, options).awaitTermination()
    assert read_exported_times(spark, store) == [(1, 11), (1, 12), (1, 13)]
    # One scan computes the high-water marks, and one reads the plays at or after them.
    assert sum("/plays.parquet" in plan for plan in written_plans) == 2
    assert sum("rangepartitioning(time_utc" in plan for plan in written_plans) == 3


@pytest.mark.parametrize("broadcast_limit", [session.BROADCAST_LIMIT_BYTES, 0])
def test_attached_plays_with_null_or_empty_fields_are_not_reinserted(
    spark, arrivals, options, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    plays = [
        play(10, "A", "T", artist_mbid=""),
        play(10, None, "T"),
        play(None, "A", user_id=2),
    ]
    store = create_store(spark, tmp_path, plays * 2)
    history = Store(spark, store).history
    base_version = history.versions.current()
    edge_case_page = page_with_track_names(
        (9, "Z"), (10, "A"), (10, None), (10, "B"), (11, "A"), (12, None), (None, "A")
    )
    for pages in (
        [edge_case_page],
        [],
        [edge_case_page, page_with_track_names((5, "A"), user_id=2)],
    ):
        write_input_batch(arrivals, make_arrow_table("play_pages", pages))
    stream_enriched_log(spark, str(arrivals), store, options).awaitTermination()
    appended_rows = collect_sorted(
        history.read_appended(base_version), "user_id", "time_utc", "artist_name"
    )
    assert appended_rows == [(1, 10, "B"), (1, 11, "A"), (1, 12, None), (2, 5, "A")]
    assert read_exported_times(spark, store) == [(1, 11), (2, 5)]


def test_play_removed_by_rewind_between_batches_is_reinserted(
    spark, arrivals, options, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "start", lambda stream, write, options: write)
    store = create_store(spark, tmp_path, [play(10, "A", "T")])
    write_batch = loading.stream_plays(spark, str(arrivals), store, options)
    batch_df = spark.createDataFrame(
        make_arrow_table("play_pages", [page_with_track_names((10, "A"))])
    )
    write_batch(batch_df, Step("test", 0))
    rewind_history(spark, store, 10)
    write_batch(batch_df, Step("test", 1))
    assert collect_sorted(Store(spark, store).history.read(), "time_utc") == [(10,)]


def test_dedupe_reads_only_month_partitions_in_batch(spark, tmp_path, opened):
    def dedupe_batch(batch_id, *timestamps):
        rows = [(1, ts, 0) for ts in timestamps]
        plays_df = spark.createDataFrame(
            rows, "user_id long, time_utc long, fingerprint long"
        )
        with runtime.first_copies(
            plays_df, str(tmp_path), Step("test", batch_id)
        ) as new_df:
            return collect_sorted(new_df, "time_utc")

    assert dedupe_batch(0, 5, 5, 10**9) == [(5,), (10**9,)]
    assert dedupe_batch(1, 5, 6) == [(6,)]
    assert {Path(path).name for path in opened} == {"part=1970-01"}


def test_sink_and_quarantine_parts_are_compacted(spark, arrivals, options, tmp_path):
    store = create_shallow_clone(spark, write_tables(tmp_path), "plays")
    num_batches = table.MERGE_AT + 2
    for batch_id in range(num_batches):
        pages = [
            page((batch_id, "A"), (10**9 + batch_id, "B")),
            {"page_id": 100 + batch_id, "body": "?"},
        ]
        write_input_batch(arrivals, make_arrow_table("play_pages", pages))
    loading.stream_plays(spark, str(arrivals), store, options).awaitTermination()

    history = Store(spark, store).history
    parts_per_month = Counter(
        Path(part).name for part in history.versions.current().parts[1:]
    )
    assert parts_per_month == {"part=1970-01": 3, "part=2001-09": 3}
    assert len(Versions(spark, f"{store}/_quarantine/play_pages").current().parts) == 3
    assert (history.read().count(), read_quarantine(spark, store).count()) == (
        2 * num_batches,
        num_batches,
    )


def test_single_listener_batch_reads_only_its_bucket(
    spark, arrivals, options, tmp_path, opened
):
    def process_batch(*plays):
        write_input_batch(arrivals, make_arrow_table("plays", plays))
        transitions.stream_transitions(
            spark, str(arrivals), output_dir, options
        ).awaitTermination()

    output_dir = str(tmp_path)
    process_batch(
        *(play(ts, "A", user_id=user_id) for user_id in range(20) for ts in (1, 10**9))
    )
    process_batch(play(2, "B", user_id=7))
    assert {Path(path).name for path in opened} == {"part=1970-01-2", "part=2"}
    assert outputs.artist_changes(spark, output_dir).read().count() == 2


def test_starting_stream_leaves_session_conf_unchanged(
    spark, arrivals, options, tmp_path
):
    original_conf = spark.conf.getAll
    totals.stream_monthly(
        spark, str(arrivals), str(tmp_path), options
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
