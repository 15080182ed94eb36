"""Tests for the raw JSON, log line and CSV formats. Malformed bodies and lines are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from playledger import schemas
from playledger.jobs import exports
from playledger.plans.logs_sql import EXPORT_PLAY_LOG
from playledger.sources import logs
from playledger.sources import responses as feeds
from playledger.sources.lookups import read_lookup, write_lookup
from playledger.sources.quarantine import read_quarantine
from tests import support
from tests.support import RECEIVED_AT, make_df, play, collect_sorted, write_tables

SPECIAL_CHARS = (
    '\\"nrb,= \t\r\n#$1\0\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}é\U0001f312'
)
TEXT_STRATEGY = st.text(SPECIAL_CHARS, max_size=10) | st.text()
GIVEN_TEXT_BATCH = given(texts=st.lists(TEXT_STRATEGY, min_size=150, max_size=150))
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=["generate"],
    suppress_health_check=list(HealthCheck),
)


def parse_rows(spark, feed, *rows):
    return feeds.parse_feed(make_df(spark, feed, rows), feed)


def test_extracts_timestamped_and_now_playing_entries_from_page(spark):
    base_entry = {
        "artist": {"mbid": "", "content": "A"},
        "album": {"mbid": {}, "content": ""},
    }
    entries = [
        base_entry,
        {**base_entry, "date": {"uts": "100"}, "name": 7},
        {"artist": "A", "album": {}},
    ]
    pages = parse_rows(spark, feeds.PAGES_FEED, {"body": json.dumps(entries)})
    assert collect_sorted(feeds.extract_plays(pages)) == [
        (1, None, None, "A", None, None, None, ""),
        (1, 100, None, "A", None, None, None, ""),
    ]
    assert collect_sorted(pages, "reason", "bad_entries") == [("entries", 1)]


def test_invalid_body_gets_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "empty",
        "  ": "empty",
        '{"name": "A"': "invalid",
        '{"name": "A"} trailing': "invalid",
        "{},{}": "invalid",
        '{"error": null}': "error",
        "503": "shape",
        "null": "shape",
        "[{}]": "shape",
        ' {"name": "error"}\n': None,
    }
    parsed_df = parse_rows(
        spark, feeds.ARTISTS_FEED, *({"body": body} for body in expected_reasons)
    )
    assert [
        row[1] for row in collect_sorted(parsed_df, "response_id", "reason")
    ] == list(expected_reasons.values())


def test_uses_latest_valid_response_and_parses_single_objects_as_arrays(spark):
    payload = {
        "mbid": {},
        "name": "Returned",
        "stats": {"listeners": 5, "playcount": "6000000000"},
        "bio": {"yearformed": "6000000000"},
        "image": {"size": "large", "content": "picture"},
        "tags": {"tag": {"name": "doom"}},
    }
    bodies = ['{"name": "Old"}', json.dumps(payload), '{"error": "41"}']
    responses = parse_rows(
        spark,
        feeds.ARTISTS_FEED,
        *({"artist_name": "Asked", "body": b} for b in bodies),
    )
    latest_df = feeds.get_latest_artist_responses(responses)
    columns = (
        "artist_mbid",
        "artist_name",
        "listeners",
        "playcount",
        "yearformed",
        "image",
    )
    assert collect_sorted(latest_df, *columns) == [
        (None, "Returned", None, 6_000_000_000, None, "picture")
    ]
    assert collect_sorted(feeds.extract_artist_tags(latest_df)) == [
        (2, None, "Asked", "doom")
    ]


def test_play_and_enriched_log_line_formats(spark, tmp_path):
    mbids = {"artist_mbid": "ar-1", "track_mbid": "tr-2"}
    data_dir = write_tables(
        tmp_path / "tables",
        plays=[
            play(1388534400, 'A "B"', "Own", album_name="C\\\n", **mbids),
            play(5, None, "T"),
        ],
        artists=[{**mbids, "is_metal": True}],
        artist_tags=[{**mbids, "tag": tag} for tag in ("b", "a", "a")],
        tracks=[{**mbids, "track_name": "Stored", "duration": 225000}],
    )
    output_dir = str(tmp_path / "log")
    exports.export_play_log(spark, data_dir, output_dir)
    assert collect_sorted(logs.read_log(spark, output_dir))[1] == (
        1,
        r'2014-01-01 00:00:00 time_utc=1388534400 artist_mbid=ar-1 artist_name="A \"B\"" '
        r'track_mbid=tr-2 track_name="Own" album_mbid= album_name="C\\\n" duration=225000',
    )

    exports.export_enriched_log(spark, data_dir, output_dir)
    expected_line = (
        r'1388534400 artist_name="A \"B\"" album_name="C\\\n" tags="a,b" duration=225000 '
        'listeners= track_name="Stored" is_metal=true'
    )
    assert collect_sorted(logs.read_log(spark, output_dir)) == [(1, expected_line)]
    quarantined_rows = collect_sorted(
        read_quarantine(spark, output_dir), "feed", "reason"
    )
    assert quarantined_rows == [("plays", "no_artist_name")]


def test_play_log_is_sorted_by_user_then_newest_first_across_files(
    spark, awkward_dir, tmp_path
):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exports.export_play_log(spark, awkward_dir, str(tmp_path))
    files = sorted(tmp_path.glob("export-*"))
    lines = [line.split() for file in files for line in file.read_bytes().splitlines()]
    sort_keys = [
        (int(fields[0]), -int(fields[3].removeprefix(b"time_utc="))) for fields in lines
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_play_log_export_shuffles_text_columns_once(
    spark, awkward_dir, tmp_path, written_plans
):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exports.export_play_log(spark, awkward_dir, str(tmp_path))
    assert support.count_shuffles_with_column("album_name", written_plans) == 1
    lines = collect_sorted(logs.read_log(spark, str(tmp_path)))
    support.assert_same_rows(lines, support.query_duckdb(awkward_dir, EXPORT_PLAY_LOG))


def test_heavily_duplicated_plays_are_deduplicated_before_sorting(
    spark, tmp_path, written_plans
):
    data_dir = write_tables(
        tmp_path / "tables", plays=[play(1, "A")] * 70_000 + [play(1, "B")]
    )
    exports.export_play_log(spark, data_dir, f"{tmp_path}/log")
    plan_before_sort = written_plans[-1].partition("rangepartitioning")[0]
    assert f"Keys [{len(schemas.PLAYS)}]" in plan_before_sort
    assert logs.read_log(spark, f"{tmp_path}/log").count() == 2


@pytest.mark.parametrize(
    "layout", [logs.PLAY_LOG, logs.ENRICHED_LOG], ids=["play", "enriched"]
)
@HYPOTHESIS_SETTINGS
@GIVEN_TEXT_BATCH
def test_log_line_round_trips_arbitrary_text(spark, layout, texts):
    texts = [*texts, 'a\\"' * 100_000]
    rows = [
        play(1400000000, text, text[::-1], user_id=i) for i, text in enumerate(texts)
    ]
    null_columns = dict.fromkeys(
        ["duration", "tags", "listeners", "is_metal"], lit(None)
    )
    lines = (
        make_df(spark, "plays", rows)
        .withColumns(
            {**null_columns, "line_id": col("user_id"), "received_at": lit(RECEIVED_AT)}
        )
        .select("line_id", "user_id", "received_at", layout.line())
    )
    events = logs.get_accepted_events(logs.parse_log(lines, layout))
    expected = [(i, text or None, text[::-1] or None) for i, text in enumerate(texts)]
    assert collect_sorted(events, "line_id", "artist_name", "track_name") == expected


def test_accepts_line_exactly_at_age_limit(spark):
    cutoff = int(RECEIVED_AT.timestamp()) - 10 * 86_400
    expected = {
        f"{cutoff} x": "accepted",
        f"{cutoff - 1} x": "too_old",
        "2030-01-01 00:00:00 x": "accepted",
        "2015-02-29 00:00:00 x": "undated",
        "2015-02-28 23:59:60 x": "undated",
        "12345678901 x": "undated",
        str(cutoff): "undated",
    }
    result_df = logs.with_event_time(
        make_df(spark, "log_lines", [{"line": line} for line in expected]), 10
    )
    assert dict(collect_sorted(result_df, "line", "verdict")) == expected


@HYPOTHESIS_SETTINGS
@GIVEN_TEXT_BATCH
def test_lookup_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    created_date = datetime(1883, 11, 2, 5, 30, 1, 999_999, tzinfo=timezone.utc)
    rows = [
        {"track_name": text, "created_date": created_date}
        for text in [*texts, "x" * 100_000]
    ]
    lookup_dir = str(tmp_path_factory.mktemp("lookup"))
    write_lookup(make_df(spark, "tracks", rows), lookup_dir)
    loaded_df = read_lookup(spark, lookup_dir, schemas.TRACKS)
    expected = [
        (i + 1, row["track_name"] or None, created_date) for i, row in enumerate(rows)
    ]
    assert collect_sorted(loaded_df, "id", "track_name", "created_date") == expected


def test_read_lookup_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("id,colour\n1,red\n")
    schema = schemas.columns(id=schemas.LONG, tag=schemas.STRING)
    with pytest.raises(Exception, match="header does not conform"):
        read_lookup(spark, str(tmp_path), schema).collect()
