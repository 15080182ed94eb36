"""Tests for the chart and ranking business rules, using hand-computed cases."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playledger.functions.calendar import date_to_epoch
from playledger.functions.measures import format_duration
from playledger.operators import genres, sequence
from playledger.operators.enrich import with_duration
from playledger.operators.plays import deduplicate_plays
from playledger.operators.suggestions import (
    rank_unheard_artists,
    suggest_similar_artists,
)
from playledger.plans import charts, history, metadata, rankings
from playledger.plans.genres_sql import TAG_COOCCURRENCE
from playledger.plans.history_sql import PLAYS_WITH_ARTIST
from playledger.plans.listeners_sql import (
    LISTENING_SESSIONS,
    PLAY_NEIGHBOURS,
    SIMILAR_ARTIST_SUGGESTIONS,
)
from playledger.plans.streams_sql import STREAM_TRANSITIONS
from playledger.sources.store import read_table
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    play,
    collect_sorted,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date_to_epoch(2014, month) for month in (1, 2, 3))

LABELS = [
    {"artist_mbid": "yes", "is_metal": True},
    {"artist_mbid": "no", "is_metal": False},
]


def test_format_duration(spark):
    expected = {
        225_999: "3:45",
        185_000: "3:05",
        3_600_000: "60:00",
        59_999: "0:59",
        -1: None,
    }
    tracks_df = make_df(
        spark, "tracks", [{"duration": value} for value in [*expected, None]]
    )
    formatted_df = tracks_df.select("duration", format_duration(col("duration")))
    assert dict(collect_sorted(formatted_df)) == {**expected, None: None}


def test_empty_month_has_zero_plays_and_null_hours(spark, tmp_path):
    names = {
        JANUARY: "Band 1",
        MARCH: "BAND 1",
        FEBRUARY: "Band 10",
        date_to_epoch(2014, 9): "Band 1 ",
    }
    tables_dir = write_tables(
        tmp_path,
        plays=[play(time, name, track_mbid="t") for time, name in names.items()] * 2,
        tracks=[{"track_mbid": "t", "duration": value} for value in (1, 1_800_000)],
    )
    months = ["2014-01", "2014-02", "2014-03"]
    plays_df = charts.artist_plays_monthly(spark, tables_dir, "band 1")
    assert collect_sorted(plays_df) == list(zip(months, [1, 0, 1]))
    hours_df = charts.artist_hours_monthly(spark, tables_dir, "band 1")
    assert collect_sorted(hours_df) == list(zip(months, [0.5, None, 0.5]))


def test_monthly_label_charts_count_distinct_artists_and_total_plays(spark, tmp_path):
    plays = [play(JANUARY + second, artist_mbid="yes") for second in range(3)]
    tables_dir = write_tables(tmp_path, plays=plays, artists=LABELS)
    assert collect_sorted(charts.artists_by_label_monthly(spark, tables_dir)) == [
        ("2014-01", True, 1)
    ]
    assert collect_sorted(charts.plays_by_label_monthly(spark, tables_dir)) == [
        ("2014-01", True, 3)
    ]


def test_genre_share_includes_unlabelled_plays_and_is_null_instead_of_zero(
    spark, tmp_path
):
    plays = [
        play(JANUARY, artist_mbid=mbid) for mbid in ("yes", "no", "forgotten", None)
    ]
    cleared_label_rows = [
        {"artist_mbid": "forgotten", "is_metal": label} for label in (True, None)
    ]
    tables_dir = write_tables(
        tmp_path,
        plays=[*plays, play(FEBRUARY, artist_mbid="no")],
        artists=LABELS + cleared_label_rows,
    )
    shares = collect_sorted(charts.genre_share_monthly(spark, tables_dir))
    assert shares == [("2014-01", 25.0), ("2014-02", None)]


def test_year_includes_last_second_and_ties_break_by_name(spark, tmp_path):
    year_end = date_to_epoch(2015)
    plays = [
        play(year_end - 1, "b", "b"),
        play(year_end - 2, "a", "a"),
        play(year_end, "c", "c"),
    ]
    tables_dir = write_tables(tmp_path, plays=plays)
    ranked_df = rankings.top_artists_by_plays(spark, tables_dir, 2014)
    assert collect_sorted(ranked_df, "position", "artist_name") == [(1, "a"), (2, "b")]
    assert collect_sorted(
        charts.top_track_monthly(spark, tables_dir), "track_name"
    ) == [("a",), ("c",)]


def test_top_tracks_use_latest_non_null_duration(spark, tmp_path):
    durations = {"first": 3000, "second": 2000, "third": None}
    tables_dir = write_tables(
        tmp_path,
        plays=[
            play(time, "A", "T", track_mbid=mbid) for time, mbid in enumerate(durations)
        ],
        tracks=[
            {"track_mbid": mbid, "duration": value} for mbid, value in durations.items()
        ],
    )
    assert collect_sorted(rankings.top_tracks_by_plays(spark, tables_dir, "A")) == [
        (1, "T", 3, "0:02")
    ]


def test_previous_and_next_artists_are_ordered_by_time_per_listener(spark, tmp_path):
    plays = [play(time, artist) for time, artist in enumerate("ATTB")] + [
        play(9, "T", user_id=2)
    ]
    tables_dir = write_tables(tmp_path, plays=plays)
    assert collect_sorted(rankings.previous_artists(spark, tables_dir, "T")) == [
        (1, "A", 1)
    ]
    assert collect_sorted(rankings.next_artists(spark, tables_dir, "T")) == [
        (1, "B", 1)
    ]


def test_artists_are_matched_by_mbid_or_name(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        plays=[
            play(1, "B", artist_mbid="ar-1"),
            play(2, "A"),
            play(None, "C", artist_mbid=""),
        ],
        artists=[{"artist_mbid": "ar-1", "artist_name": "A"}, {"artist_mbid": ""}],
    )
    assert collect_sorted(metadata.unresearched_artists(spark, tables_dir)) == [
        (None, "C")
    ]


def test_preview_fills_limit_despite_many_duplicates(spark, tmp_path):
    tables_dir = write_tables(tmp_path, plays=[play(9)] * 100 + [play(2), play(1)])
    assert collect_sorted(
        history.preview_with_artist(spark, tables_dir, 2), "time_utc"
    ) == [(2,), (9,)]


def test_preview_returns_distinct_plays_joined_to_artists(spark, any_tables):
    preview_rows = collect_sorted(history.preview_with_artist(spark, any_tables))
    all_rows = set(query_duckdb(any_tables, PLAYS_WITH_ARTIST))
    assert set(preview_rows) <= all_rows and len(set(preview_rows)) == len(
        preview_rows
    ) == min(100, len(all_rows))


def test_vocabulary_expands_two_hops_and_overrides_skip_keyword_tags(spark):
    tag_groups = [("Doom Metal", "metal", "rock"), ("rock", "pop"), ("pop", "dance")]
    rows = [
        {"artist_name": str(i), "tag": tag}
        for i, tags in enumerate(tag_groups)
        for tag in tags
    ]
    rows += [
        {"artist_mbid": "", "artist_name": tag, "tag": tag} for tag in ("metal", "jazz")
    ]
    vocabulary_df = genres.expand_vocabulary(
        make_df(spark, "artist_tags", rows), "metal"
    )
    overrides_df = make_df(spark, "tag_overrides", [{"tag": "metal"}, {"tag": "rock"}])
    assert ("metal", 1, True) in collect_sorted(vocabulary_df)
    assert collect_sorted(
        genres.apply_vocabulary_overrides(vocabulary_df, overrides_df, "metal")
    ) == [
        ("Doom Metal", 0, True),
        ("metal", 0, True),
        ("pop", 2, False),
        ("rock", 1, False),
    ]


def test_tag_pairs_do_not_depend_on_block_size(spark, sample_dir):
    pairs_df = genres.build_tag_pairs(
        read_table(spark, sample_dir, "artist_tags"), block_size=3
    )
    assert_same_rows(
        collect_sorted(pairs_df), query_duckdb(sample_dir, TAG_COOCCURRENCE)
    )


@pytest.mark.parametrize("hubs", [3, 70])
def test_suggestions_are_exact_with_any_number_of_hubs(spark, tmp_path, hubs):
    rng = random.Random(2)
    names = [f"artist {i:03}" for i in range(300)]
    degrees = {name: 200 if i < hubs else 2 for i, name in enumerate(names[:100])}
    edges = [
        {"artist_name": source, "similar_artist_name": target}
        for source, degree in degrees.items()
        for target in rng.sample(names, degree)
    ]
    plays = [
        play(time, rng.choice(names[: 10 * user]), user_id=user)
        for user in range(1, 31)
        for time in range(rng.choice([2, 20, 400]))
    ]
    tables_dir = write_tables(tmp_path, plays=plays, similar_artists=edges)
    input_dfs = (
        read_table(spark, tables_dir, name) for name in ("plays", "similar_artists")
    )
    suggestions_df = suggest_similar_artists(*input_dfs, 10)
    assert_same_rows(
        collect_sorted(suggestions_df),
        query_duckdb(tables_dir, SIMILAR_ARTIST_SUGGESTIONS),
    )


def test_low_weight_edges_can_accumulate_into_top_k(spark):
    rng = random.Random(4)
    edges = [
        (f"a{a}", f"t{t}", rng.randint(2, 9))
        for a in range(30)
        for t in range(a, 900, 17)
    ]
    edges += [(f"a{artist}", "everyone's last", 1) for artist in range(30)]
    user_artists = [
        (user, f"a{artist}", 1 + artist % 2)
        for user in range(31)
        for artist in range(user)
    ]
    expected = []
    for user in range(31):
        scores = Counter()
        weights = {row[1]: row[2] for row in user_artists if row[0] == user}
        for artist, target, strength in edges:
            scores[target] += weights.get(artist, 0) * strength
        top_k = sorted((+scores).items(), key=lambda item: (-item[1], item[0]))[:2]
        expected += [(user, rank, *item) for rank, item in enumerate(top_k, start=1)]
    ranked_df = rank_unheard_artists(
        spark.createDataFrame(
            user_artists, "user_id long, artist_name string, weight long"
        ),
        spark.createDataFrame(
            edges, "artist_name string, target string, strength long"
        ),
        limit=2,
    )
    assert (
        collect_sorted(ranked_df) == expected and expected[-2][2] == "everyone's last"
    )


@pytest.mark.parametrize("seconds", [1, 1000, 10**10])
def test_sequences_do_not_depend_on_time_bucket_size(spark, awkward_dir, seconds):
    raw_plays_df = read_table(spark, awkward_dir, "plays")
    plays_df = deduplicate_plays(
        raw_plays_df, "artist_name", "track_name", "track_mbid"
    )
    with_duration_df = with_duration(plays_df, read_table(spark, awkward_dir, "tracks"))
    neighbours_df = sequence.with_neighbours(plays_df, seconds).select(
        "user_id",
        "position",
        "time_utc",
        "artist_name",
        "track_name",
        "prev_artist",
        "next_artist",
    )
    for result_df, expected_sql in [
        (neighbours_df, PLAY_NEIGHBOURS),
        (
            sequence.sessionize_plays(with_duration_df, 1800, seconds),
            LISTENING_SESSIONS,
        ),
        (sequence.artist_changes(raw_plays_df, seconds), STREAM_TRANSITIONS),
    ]:
        assert_same_rows(
            collect_sorted(result_df), query_duckdb(awkward_dir, expected_sql)
        )
