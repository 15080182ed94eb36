"""Tests for the batch jobs: stored output, idempotency and recovery from interruptions."""

import json
from functools import partial
from pathlib import Path
from zlib import crc32

import pytest

from playledger.functions.calendar import date_to_epoch
from playledger.jobs import (
    dashboards,
    exports,
    genres,
    history,
    indexing,
    metadata,
    panels,
)
from playledger.jobs.sync import sync
from playledger.operators import polls
from playledger.plans import charts
from playledger.session import run_concurrently
from playledger.sources import summaries
from playledger.sources.logs import read_log
from playledger.sources.quarantine import read_quarantine
from playledger.sources.store import (
    Store,
    read_table,
    scan_distinct_plays,
    scan_plays,
    table_path,
    create_shallow_clone,
)
from tests.support import (
    RECEIVED_AT,
    Stopped,
    get_final_plan,
    make_df,
    page,
    play,
    collect_sorted,
    write_table,
    write_tables,
)

SYNCED_TABLES = ("plays", "artists", "artist_tags", "similar_artists", "tracks")


def create_store(spark, base_dir, plays):
    Store(spark, f"{base_dir}/store").history.replace(make_df(spark, "plays", plays))
    return f"{base_dir}/store"


def collect_tables(spark, store, table_names=SYNCED_TABLES):
    return [collect_sorted(read_table(spark, store, name)) for name in table_names]


@pytest.mark.parametrize("job", [history.dedupe_history, genres.build_vocabulary])
def test_missing_store_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="not a store"):
        job(spark, str(tmp_path / "nowhere"))
    assert not (tmp_path / "nowhere").exists()


def test_incremental_load_resumes_from_inclusive_watermark(spark, tmp_path):
    store = create_store(spark, tmp_path, [play(100, "X", artist_mbid="")])
    pages = [
        page((100, "X"), (100, "Y"), (101, "Z"), (99, "W")),
        page((0, "N"), user_id=2),
    ]
    pages_path = write_table(tmp_path, "play_pages", pages)
    load = partial(history.update_history, spark, pages_path, store)
    assert collect_sorted(load(), "artist_name") == [("N",), ("Y",), ("Z",)]
    assert load().isEmpty()
    assert collect_sorted(load(since=99), "artist_name") == [("W",)]
    assert scan_plays(spark, store).count() == 5


def test_rewind_retires_affected_partitions_and_keeps_earlier_ones(
    spark, tmp_path, stop_at
):
    cutoff = date_to_epoch(2014, 2, 10)
    times = [None, date_to_epoch(2014), cutoff - 1, cutoff, date_to_epoch(2014, 5)]
    store = create_store(spark, tmp_path, map(play, times))
    versions = Store(spark, store).history.versions
    january_partition = versions.current().parts[0]

    stop_at(versions.location)
    with pytest.raises(Stopped):
        history.rewind_history(spark, store, cutoff)
    assert scan_plays(spark, store).count() == 5

    history.rewind_history(spark, store, cutoff)
    assert collect_sorted(scan_plays(spark, store), "time_utc") == [
        (time,) for time in times[:3]
    ]
    assert january_partition in versions.current().parts
    all_files_df = spark.read.parquet(versions.location, recursiveFileLookup=True)
    assert collect_sorted(all_files_df) == collect_sorted(scan_plays(spark, store))
    retired = {
        path.name for path in Path(versions.location, "_retired").rglob("part=*")
    }
    assert retired == {"part=2014-02", "part=2014-05"}


def test_deduplicates_only_partitions_that_may_contain_duplicates(spark, tmp_path):
    early = date_to_epoch(2013)
    late = date_to_epoch(2014)
    store = create_store(
        spark, tmp_path, [play(early, "A"), play(late, "A", artist_mbid="a")] * 2
    )
    versions = Store(spark, store).history.versions

    def get_count_and_shuffle_flag():
        plays_df = scan_distinct_plays(spark, store)
        return plays_df.count(), "Exchange" in get_final_plan(plays_df)

    assert get_count_and_shuffle_flag() == (2, True)
    history.dedupe_history(spark, store)
    assert get_count_and_shuffle_flag() == (2, False)
    history.update_history(
        spark, write_table(tmp_path, "play_pages", [page((late, "A"))]), store
    )
    assert get_count_and_shuffle_flag() == (3, False)

    # Backfilling the artist ID makes the newly loaded play a duplicate of the stored one.
    responses = [{"artist_name": "A", "body": '{"mbid": "a"}'}]
    history.backfill_artist_ids(
        spark, write_table(tmp_path, "artist_responses", responses), store
    )
    assert get_count_and_shuffle_flag() == (2, True)
    history.dedupe_history(spark, store)
    assert scan_plays(spark, store).count() == 2

    clean_partition = versions.current().parts[0]
    Store(spark, store).history.append(
        make_df(spark, "plays", [play(late, "A", artist_mbid="a")])
    )
    assert get_count_and_shuffle_flag() == (2, True)
    history.dedupe_history(spark, store)
    assert get_count_and_shuffle_flag() == (2, False)
    assert clean_partition in versions.current().parts
    history.dedupe_history(spark, store, all_months=True)
    assert clean_partition not in versions.current().parts


def test_backfills_artist_ids_only_for_unambiguous_names(spark, tmp_path):
    march = date_to_epoch(2014, 3)
    plays = [
        play(1, "A", artist_mbid=""),
        play(2, "A", artist_mbid="own"),
        play(march, "B"),
    ]
    store = create_store(spark, tmp_path, plays)
    responses = [
        {"artist_name": name, "body": json.dumps({"mbid": mbid})}
        for name, mbid in [("A", "a"), ("A", ""), ("B", "b1"), ("B", "b2")]
    ]
    responses_path = write_table(tmp_path, "artist_responses", responses)
    versions = Store(spark, store).history.versions
    unaffected_partition = versions.current().parts[-1]

    assert (
        history.backfill_artist_ids(spark, responses_path, store)
        .filter("filled")
        .count()
        == 1
    )
    stored_rows = collect_sorted(scan_plays(spark, store), "time_utc", "artist_mbid")
    assert stored_rows == [(1, "a"), (2, "own"), (march, None)]
    assert unaffected_partition in versions.current().parts
    assert (
        history.backfill_artist_ids(spark, responses_path, store)
        .filter("filled")
        .isEmpty()
    )


def test_artist_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, stop_at
):
    table_names = SYNCED_TABLES[1:4]
    store = create_shallow_clone(spark, awkward_dir, *SYNCED_TABLES)
    responses_path = table_path(awkward_dir, "artist_responses")
    refresh = partial(
        metadata.refresh_artists, spark, responses_path, store, RECEIVED_AT
    )
    stop_at(f"{store}/artist_tags")
    with pytest.raises(Stopped):
        refresh()

    added_df = refresh().filter("status = 'added'")
    counts = added_df.selectExpr(
        "count(*)", "sum(tags_added)", "sum(similar_added)"
    ).first()
    after = collect_tables(spark, store, table_names)
    for old, new, count in zip(
        collect_tables(spark, awkward_dir, table_names), after, counts
    ):
        assert count > 0 and new[: len(old)] == old
        assert [row[0] for row in new] == list(range(1, len(old) + count + 1))
        assert all(RECEIVED_AT in row for row in new[len(old) :])
    assert after[0][-1][-1] is False

    quarantined = collect_sorted(read_quarantine(spark, store))
    assert refresh().filter("status = 'added'").isEmpty()
    assert collect_tables(spark, store, table_names) == after
    assert quarantined and collect_sorted(read_quarantine(spark, store)) == quarantined


def test_sync_interrupted_at_any_stage_matches_uninterrupted_run(
    spark, awkward_dir, stop_at
):
    def run_sync(store):
        sync(spark, awkward_dir, store, f"{store}/log", as_of=RECEIVED_AT)
        quarantined = collect_sorted(read_quarantine(spark, store))
        return (
            collect_sorted(read_log(spark, f"{store}/log")),
            collect_tables(spark, store),
            quarantined,
        )

    def run_twice():
        store = create_shallow_clone(spark, awkward_dir, *SYNCED_TABLES)
        return run_sync(store), run_sync(store)

    def interrupt_and_rerun(table_name, commit_number):
        store = create_shallow_clone(spark, awkward_dir, *SYNCED_TABLES)
        stop_at(f"{store}/{table_name}", commit_number)
        with pytest.raises(Stopped):
            run_sync(store)
        return run_sync(store)

    failure_points = [
        ("plays", 1),
        ("artists", 1),
        ("plays", 2),
        ("tracks", 1),
        ("log", 1),
    ]
    (first_run, second_run), *recovered_runs = run_concurrently(
        spark,
        run_twice,
        *(partial(interrupt_and_rerun, *point) for point in failure_points),
    )
    assert first_run[0] and all(result == first_run for result in recovered_runs)
    assert second_run[0] == []
    assert set(second_run[1][0]) == set(first_run[1][0])


def test_incremental_sync_reads_only_affected_partitions(spark, tmp_path, opened):
    months = [date_to_epoch(2014, month) for month in range(1, 7)]
    store = create_store(spark, tmp_path, [play(time, "A", "T") for time in months])
    sync(spark, write_tables(tmp_path / "first"), store, f"{store}/log")
    opened.clear()
    responses = [{"artist_name": "B", "body": '{"name": "B", "mbid": "b"}'}]
    pages = [page((months[-1], "A"), (months[-1] + 5, "B"))]
    landing_dir = write_tables(
        tmp_path / "second", play_pages=pages, artist_responses=responses
    )
    sync(spark, landing_dir, store, f"{store}/log")
    assert {Path(path).name for path in opened if f"{store}/plays" in path} == {
        "part=2014-06"
    }
    assert scan_plays(spark, store).filter("artist_mbid = 'b'").count() == 1


def test_sync_computes_watermarks_and_artists_in_one_scan(
    spark, tmp_path, written_plans
):
    # The page and the responses are synthetic test data.
    entry = {
        "date": {"uts": "9"},
        "artist": {"content": "B"},
        "mbid": "new",
        "album": {},
    }
    tables_dir = write_tables(
        tmp_path,
        plays=[play(1, "A", "T"), play(None, None, track_mbid="old")] * 2,
        play_pages=[{"body": json.dumps(entry)}],
        artist_responses=[
            {"artist_name": n, "body": json.dumps({"name": n})} for n in "ABC"
        ],
        track_responses=[
            {"track_mbid": mbid, "body": "{}"} for mbid in ("old", "new", "unheard")
        ],
    )
    store = create_shallow_clone(spark, tables_dir, *SYNCED_TABLES)
    sync(spark, tables_dir, store, f"{store}/log")
    assert collect_sorted(read_table(spark, store, "artists"), "artist_name") == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted(read_table(spark, store, "tracks"), "track_mbid") == [
        ("new",),
        ("old",),
    ]
    # One scan aggregates both listeners and artists; a second aggregates only tracks.
    scans = [plan for plan in written_plans if "/plays.parquet" in plan]
    shared_scan, track_scan = (
        plan for plan in scans if "partial_count" in plan or "partial_max" in plan
    )
    assert (
        "user_id" in shared_scan
        and "artist_name" in shared_scan
        and "track_mbid" not in shared_scan
    )
    assert "track_mbid" in track_scan and "Expand" not in track_scan
    # At most one more scan checks for plays that are already stored.
    assert len(scans) <= 3
    assert sum("/summaries/newest_plays" in plan for plan in written_plans) == 1
    assert all(
        "InMemory" in plan for plan in written_plans if "_responses.parquet" in plan
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_combined_summary_refresh_matches_separate_refreshes(
    spark, tmp_path, stop_at, stopped
):
    def collect_summaries(store):
        readers = (
            summaries.newest_plays,
            summaries.played_artists,
            summaries.played_tracks,
        )
        return [collect_sorted(reader(store)) for reader in readers]

    edge_cases = [
        play(None),
        play(1, "A", artist_mbid="", track_mbid=""),
        play(2, user_id=None),
    ] * 2
    tables_dir = write_tables(
        tmp_path, plays=[*edge_cases, play(10**9, "B", track_mbid="t"), play(10**15)]
    )
    combined, separate = (
        Store(spark, create_shallow_clone(spark, tables_dir, "plays")) for _ in range(2)
    )
    mutations = [
        lambda store: None,
        lambda store: store.history.compact(),
        lambda store: store.history.append(make_df(spark, "plays", edge_cases)),
        lambda store: history.rewind_history(spark, store.location, 10**8),
        lambda store: store.history.clear(),
    ]
    for mutate in mutations:
        mutate(combined)
        mutate(separate)
        if stopped:
            stop_at(f"{combined.location}/summaries/played_artists")
            with pytest.raises(Stopped):
                summaries.refresh_watermarks_and_artists(combined)
        summaries.refresh_watermarks_and_artists(combined)
        assert collect_summaries(combined) == collect_summaries(separate)


def test_load_after_rewind_resumes_from_earlier_watermark(spark, tmp_path):
    store = create_store(spark, tmp_path, [play(1, "A")])
    pages_path = write_table(tmp_path, "play_pages", [page((10**8, "B"), (10**9, "C"))])
    load = partial(history.update_history, spark, pages_path, store)
    assert (load().count(), load().count()) == (2, 0)
    history.rewind_history(spark, store, 2)
    assert load().count() == 2


def test_standard_reader_sees_only_latest_committed_export(spark, tmp_path, stop_at):
    def export(*artist_names):
        plays = [play(1, name, "T") for name in artist_names] + [play(2)]
        tables_dir = write_tables(
            tmp_path / artist_names[0], plays=plays, artists=plays[:-1]
        )
        exports.export_enriched_log(spark, tables_dir, log_path)
        exports.export_lookup(spark, tables_dir, "artists", lookup_path)

    log_path = f"{tmp_path}/log"
    lookup_path = f"{tmp_path}/lookup"
    export("A", "B", "C")
    stop_at(log_path)
    with pytest.raises(Stopped):
        export("D")
    assert spark.read.text(log_path).count() == 3
    export("E", "F")
    for recursive in False, True:
        reader = spark.read.option("recursiveFileLookup", recursive)
        assert (
            reader.text(log_path).count()
            == reader.csv(lookup_path, header=True).count()
            == 2
        )


def test_export_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", plays=[play(1)])
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("mine")
    for _ in range(2):
        exports.export_play_log(spark, tables_dir, str(tmp_path))
    assert (
        notes_file.read_text() == "mine" and len(list(tmp_path.glob("export-*"))) == 1
    )


def test_page_with_duplicate_json_key_loads_in_default_session(spark, tmp_path):
    body = page((1, "A"), (2, "B"))["body"].replace(
        '"album"', '"extra": 1, "extra": 2, "album"'
    )
    session = spark.newSession()
    store = f"{tmp_path}/store"
    history.init_history(
        session, write_table(tmp_path, "play_pages", [{"body": body}]), store
    )
    assert (
        scan_plays(session, store).count() == 2
        and read_quarantine(session, store).isEmpty()
    )


def test_response_without_tag_is_quarantined_once(spark, tmp_path):
    responses_path = write_table(
        tmp_path, "tag_responses", [{"body": '["rock"]'}, {"body": "?"}]
    )
    for _ in range(2):
        metadata.ingest_similar_tags(spark, responses_path, str(tmp_path))
    quarantined = collect_sorted(
        read_quarantine(spark, str(tmp_path)), "document_id", "reason"
    )
    assert quarantined == [(1, "no_tag"), (2, "invalid")]


def test_manual_tags_persist_across_rebuilds(spark, tmp_path):
    artist_tag_pairs = zip("MMRSSP", ["metal", "rock", "rock", "ska", "pop", "pop"])
    tables_dir = write_tables(
        tmp_path,
        artists=[{"artist_name": name} for name in "MPRS"],
        artist_tags=[
            {"artist_name": name, "tag": tag} for name, tag in artist_tag_pairs
        ],
        tag_overrides=[{"tag": "rock"}],
    )
    manual_tags = [{"tag": tag} for tag in ("rock", "ska", "ska", None)]
    store = create_shallow_clone(spark, tables_dir, "artists", "artist_tags")
    overrides_path = table_path(tables_dir, "tag_overrides")
    rebuild = partial(genres.rebuild_genre, spark, store, "metal", overrides_path)
    expected = [
        ("M", True, 0, 1),
        ("P", False, None, 0),
        ("R", True, 3, 1),
        ("S", True, 3, 1),
    ]
    for additions_path in (
        write_table(tmp_path / "added", "tag_overrides", manual_tags),
        None,
    ):
        assert (
            collect_sorted(
                rebuild(additions_path),
                "artist_name",
                "is_metal",
                "source",
                "hand_tags",
            )
            == expected
        )
        genres.build_vocabulary(spark, store)
    manual_tags_df = read_table(spark, store, "genre_tags").filter("source = 3")
    assert collect_sorted(manual_tags_df, "tag") == [("rock",), ("ska",)]
    assert genres.label_artists(spark, store, "metal").filter("is_metal").count() == 3


def test_poll_with_missing_page_adds_listener_to_refetch_list(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(polls, "_STRETCH_ROWS", 2)
    pages = [
        {**page((200, "A"), (200, "A")), "page_no": 1},
        {**page((400, "A")), "page_no": 1},
        {**page((300, "A")), "page_no": 4},
        {"body": "cut off", "page_no": 1},
        {**page((9, "A"), user_id=2), "page_no": 1},
    ]
    store = create_store(spark, tmp_path, [play(100)])
    output_dir = f"{tmp_path}/output"
    audit_df = history.audit_polls(
        spark, write_table(tmp_path, "play_pages", pages), store, output_dir
    )
    assert collect_sorted(audit_df) == [
        (1, 1, 1, 0, 0, 1, None),
        (2, 1, 2, 0, 2, 2, 200),
        (4, 1, 1, 1, 0, 0, 400),
        (5, 2, 1, 0, 0, 1, None),
    ]
    assert collect_sorted(history.read_refetch_list(spark, output_dir)) == [(1, 200)]


def test_poll_audit_uses_no_broadcast_joins(spark, tmp_path, written_plans):
    pages_path = write_table(
        tmp_path, "play_pages", [page((200, "A"), (300, "B")), page((400, "A"))]
    )
    store = create_store(spark, tmp_path, [play(100)])
    audit_df = history.audit_polls(spark, pages_path, store, f"{tmp_path}/output")
    assert collect_sorted(audit_df, "poll_id", "plays") == [(1, 2), (2, 1)]
    assert any("Join" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def test_rerun_overwrites_panels_only_for_selected_listeners(spark, tmp_path):
    def refresh(year, user_ids):
        plays = [
            play(date_to_epoch(year), "A", "T", user_id=user)
            for user in (1, 2, same_bucket_user)
        ]
        tables_dir = write_tables(tmp_path / str(year), plays=plays)
        return panels.listener_dashboards(
            spark, tables_dir, "a", str(tmp_path), user_ids
        )

    def read_years(user):
        panels_df = panels.read_listener_panels(spark, str(tmp_path), user)
        assert len({Path(file).parent for file in panels_df.inputFiles()}) == 1
        return collect_sorted(panels_df.filter("panel = 'listening_years'"), "period")

    same_bucket_user = next(
        n for n in range(3, 9999) if crc32(b"%d" % n) % 64 == crc32(b"1") % 64
    )
    refresh(2013, None)
    assert collect_sorted(refresh(2014, [1]).select("user_id").distinct()) == [(1,)]
    assert (read_years(1), read_years(2), read_years(same_bucket_user)) == (
        [("2014",)],
        [("2013",)],
        [("2013",)],
    )


def test_index_dashboards_refresh_without_raw_log(spark, awkward_dir, tmp_path):
    log_path = table_path(awkward_dir, "log_lines")
    output_dir = str(tmp_path)
    initial_rows = collect_sorted(
        panels.index_dashboards(spark, log_path, awkward_dir, "Quorvane", output_dir)
    )
    indexed_df = indexing.index_play_log(spark, log_path, output_dir)
    assert indexed_df.count() == indexed_df.select("line_id").distinct().count()
    panels.refresh_index_dashboards(
        spark, awkward_dir, "Quorvane", output_dir, index="main"
    )
    for index in {row[0] for row in initial_rows} | {"main"}:
        stored_rows = collect_sorted(panels.read_index_panels(spark, output_dir, index))
        assert stored_rows and stored_rows == [
            row for row in initial_rows if row[0] == index
        ]


def test_sync_supports_since_and_skip_metadata(spark, tmp_path):
    entry = {
        "date": {"uts": "60"},
        "artist": {"content": "Late"},
        "name": "T",
        "album": {},
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        plays=[play(50, "Early", "T"), play(100, "Stored", "T")],
        play_pages=[{"body": json.dumps(entry)}],
        artist_responses=[{"artist_name": "Late", "body": '{"name": "Late"}'}],
    )
    store = create_shallow_clone(spark, tables_dir, *SYNCED_TABLES)
    sync(spark, tables_dir, store, f"{store}/log", since=50, skip_metadata=True)
    lines = collect_sorted(read_log(spark, f"{store}/log"))
    assert {line.split()[0] for _, line in lines} == {"60", "100"}
    assert read_table(spark, store, "artists").isEmpty()


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        (history.init_history, "play_pages", "plays"),
        (
            partial(metadata.refresh_tracks, as_of=RECEIVED_AT),
            "track_responses",
            "tracks",
        ),
        (
            partial(metadata.ingest_similar_tags, as_of=RECEIVED_AT),
            "tag_responses",
            "similar_tags",
        ),
        (
            partial(metadata.ingest_artist_top_tracks, as_of=RECEIVED_AT),
            "top_track_responses",
            "artist_top_tracks",
        ),
    ],
)
def test_ingestion_jobs_are_idempotent(spark, awkward_dir, job, feed, table):
    store = create_shallow_clone(spark, awkward_dir, "plays", "tracks")

    def run_job():
        job(spark, table_path(awkward_dir, feed), store)
        return collect_sorted(read_table(spark, store, table)), collect_sorted(
            read_quarantine(spark, store)
        )

    first_run = run_job()
    assert all(first_run) and run_job() == first_run


def test_stored_and_fresh_vocabularies_produce_same_labels(spark, awkward_dir):
    store = create_shallow_clone(spark, awkward_dir, "artists", "artist_tags")
    overrides_path = table_path(awkward_dir, "tag_overrides")
    with pytest.raises(ValueError, match="no vocabulary"):
        genres.label_artists(spark, store)

    genres.build_vocabulary(spark, store, "jazz")
    genres.build_vocabulary(spark, store)
    genres.correct_vocabulary(spark, store, overrides_path)
    corrected = collect_tables(spark, store, ["genre_tags"])
    genres.correct_vocabulary(spark, store, overrides_path)
    assert collect_tables(spark, store, ["genre_tags"]) == corrected

    genres.label_artists(spark, store)
    relabelled_df = genres.label_artists(spark, store, "metal", overrides_path)
    assert relabelled_df.filter("NOT was_metal <=> is_metal").isEmpty()
    before_df, after_df = (
        read_table(spark, path, "artists") for path in (awkward_dir, store)
    )
    assert collect_sorted(after_df.drop("is_metal")) == collect_sorted(
        before_df.drop("is_metal")
    )


def test_each_log_line_is_indexed_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    log_path = table_path(awkward_dir, "log_lines")
    output_dir = str(tmp_path)
    assert not indexing.index_play_log(
        spark, log_path, output_dir, index="main"
    ).isEmpty()
    id_dfs = [
        indexing.index_play_log(spark, log_path, output_dir).select("line_id"),
        indexing.index_enriched_log(spark, log_path, output_dir).select("line_id"),
        read_quarantine(spark, output_dir).select("document_id"),
    ]
    source_df = read_table(spark, awkward_dir, "log_lines").filter(
        "source_type = 'listens'"
    )
    assert sorted(row for df in id_dfs for row in collect_sorted(df)) == collect_sorted(
        source_df, "line_id"
    )
    assert set(collect_sorted(read_quarantine(spark, output_dir), "reason")) == {
        ("malformed",),
        ("too_old",),
    }


def test_receive_log_ingests_plain_text_file_for_single_listener(spark, tmp_path):
    (tmp_path / "mine.log").write_text("first\tline\nsecond\n")
    text_path = str(tmp_path / "mine.log")
    log_path = str(tmp_path / "log")
    indexing.receive_log(
        spark,
        text_path,
        log_path,
        user_id=7,
        index="main",
        first_id=10,
        as_of=RECEIVED_AT,
    )
    assert collect_sorted(spark.read.parquet(log_path)) == [
        (10, 7, RECEIVED_AT, "main", "listens", "first\tline"),
        (11, 7, RECEIVED_AT, "main", "listens", "second"),
    ]


def test_read_year_rankings_returns_only_requested_year(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    rankings_df = dashboards.year_dashboard(
        spark, table_path(awkward_dir, "log_lines"), output_dir
    )
    year_df = dashboards.read_year_rankings(spark, output_dir, 2014)
    assert collect_sorted(year_df) == collect_sorted(rankings_df.filter("yr = 2014"))


def test_years_panel_includes_year_without_artist_names(spark, tmp_path):
    fields = 'artist_mbid= artist_name="" track_mbid= track_name="" album_mbid= album_name=""'
    line = f"2014-01-01 00:00:00 time_utc={date_to_epoch(2014)} {fields} duration="
    log_path = write_table(tmp_path, "log_lines", [{"line": line}])
    dashboards.year_dashboard(spark, log_path, str(tmp_path))
    assert collect_sorted(dashboards.read_panel(spark, str(tmp_path), "years")) == [
        (2014,)
    ]


def test_genre_charts_from_log_match_charts_from_tables(spark, sample_dir, tmp_path):
    text_path, log_path, lookup_path, output_dir = (
        f"{tmp_path}/{name}" for name in ("text", "log", "csv", "out")
    )
    exports.export_play_log(spark, sample_dir, text_path)
    exports.export_lookup(spark, sample_dir, "artists", lookup_path)
    indexing.receive_log(spark, text_path, log_path, as_of=RECEIVED_AT)
    dashboards.genre_dashboard(spark, log_path, lookup_path, output_dir)
    for panel, chart in [
        ("artists", charts.artists_by_label_monthly),
        ("hours", charts.hours_by_label_monthly),
    ]:
        panel_df = dashboards.read_panel(spark, output_dir, panel)
        assert collect_sorted(panel_df) == collect_sorted(chart(spark, sample_dir))
