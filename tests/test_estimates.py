"""Tests that compare approximate queries with exact results."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from playledger.jobs import models
from playledger.operators import sketches
from playledger.operators.similarity import find_similar_listeners
from playledger.plans import estimates
from playledger.plans.inputs_sql import PLAY_FACTS
from tests.support import assert_same_rows, query_duckdb, make_df, play, collect_sorted

DISTINCT_COUNTS_SQL = (
    "count(DISTINCT user_id), count(DISTINCT artist_mbid), count(DISTINCT track_mbid)"
)


def expected_similar_pairs(artist_sets):
    artist_sets = sorted(
        (user, set(artists)) for user, artists in artist_sets if len(set(artists)) >= 10
    )
    pairs = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in combinations(artist_sets, 2)
    ]
    return [pair for pair in pairs if pair[3] >= 0.5]


def make_plays_df(spark, artist_sets):
    rows = [
        play(1, str(artist), user_id=user)
        for user, artists in artist_sets
        for artist in artists
    ]
    return make_df(spark, "plays", rows)


def test_artist_listeners(spark, any_tables):
    exact_sql = f"""SELECT (yr, artist_name), count(DISTINCT user_id) FROM {PLAY_FACTS}
                WHERE artist_name IS NOT NULL GROUP BY ALL"""
    rows = collect_sorted(estimates.approx_artist_listeners(spark, any_tables))
    expected = dict(query_duckdb(any_tables, exact_sql))
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, rel=0.05)


def test_period_reach(spark, any_tables):
    periods_sql = (
        f"(SELECT *, unnest([month, yr::VARCHAR, 'all']) AS period FROM {PLAY_FACTS})"
    )
    expected = sorted(
        query_duckdb(
            any_tables,
            f"SELECT period, {DISTINCT_COUNTS_SQL} FROM {periods_sql} GROUP BY ALL",
        )
    )
    rows = collect_sorted(estimates.approx_period_reach(spark, any_tables))
    assert [row[0] for row in rows] == [row[0] for row in expected]
    assert [row[1:] for row in rows] == [
        pytest.approx(row[1:], rel=0.05) for row in expected
    ]


def test_estimates_range_reach_from_stored_sketches(spark, sample_dir, tmp_path):
    models.summarise_reach(spark, sample_dir, str(tmp_path))
    (estimate,) = collect_sorted(
        models.range_reach(spark, str(tmp_path), "2012-11", "2014-02")
    )
    exact_sql = f"SELECT {DISTINCT_COUNTS_SQL} FROM {PLAY_FACTS} WHERE month BETWEEN '2012-11' AND '2014-02'"
    assert estimate == pytest.approx(query_duckdb(sample_dir, exact_sql)[0], rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    plays = spark.range(300_000).selectExpr(
        "id AS user_id",
        "0L AS time_utc",
        "'' AS artist_mbid",
        "CAST(id % 70000 AS STRING) AS track_mbid",
        "'' AS album_mbid",
    )
    sketches_df = sketches.build_reach_sketches(plays)
    assert all(len(sketch) < 17_000 for sketch in sketches_df.first()[1:])
    (estimate,) = collect_sorted(
        sketches.estimate_reach_between(sketches_df, "1970-01", "1970-01")
    )
    assert estimate == pytest.approx((300_000, 0, 70_000), rel=0.05)


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    track_name_expr = "CASE WHEN id < 100 THEN 'heavy' WHEN id < 199 THEN 'nearly' ELSE string(id) END"
    plays = spark.range(50_000).selectExpr(
        "0L AS time_utc", "'a' AS artist_name", f"{track_name_expr} AS track_name"
    )
    assert collect_sorted(sketches.find_heavy_hitter_tracks(plays, 0.002)) == [
        ("1970-01", "a", "heavy", 100)
    ]


def test_duration_quantiles(spark, any_tables):
    durations_sql = f"""SELECT (yr, is_metal), list(duration ORDER BY duration) FROM {PLAY_FACTS}
                 WHERE is_metal IS NOT NULL AND duration > 0 GROUP BY ALL"""
    expected = dict(query_duckdb(any_tables, durations_sql))
    rows = collect_sorted(estimates.approx_duration_quantiles(spark, any_tables))
    assert [row[:2] for row in rows] == sorted(expected)
    for year, is_metal, play_count, *quantiles in rows:
        durations = expected[year, is_metal]
        assert play_count == len(durations)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations, quantile) + 1
            max_rank = bisect_right(durations, quantile)
            tolerance = 0.005 * play_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * play_count
                <= max_rank + tolerance
            )


def test_similar_listeners(spark, any_tables):
    artist_sets_sql = f"SELECT user_id, list(artist_name) FROM {PLAY_FACTS} WHERE artist_name IS NOT NULL"
    expected = expected_similar_pairs(
        query_duckdb(any_tables, f"{artist_sets_sql} GROUP BY user_id")
    )
    assert_same_rows(
        collect_sorted(estimates.approx_similar_listeners(spark, any_tables)), expected
    )


@pytest.fixture(scope="module")
def overlapping_sets():
    rng = random.Random(5)
    artist_sets = [
        (user, rng.sample(range(30), rng.randint(9, 21))) for user in range(70)
    ]
    return [
        *artist_sets,
        (100, range(100, 110)),
        (101, range(100, 120)),
        (102, range(100, 121)),
    ]


def test_finds_all_pairs_at_or_above_jaccard_threshold(spark, overlapping_sets):
    actual = collect_sorted(
        find_similar_listeners(make_plays_df(spark, overlapping_sets))
    )
    assert_same_rows(actual, expected_similar_pairs(overlapping_sets))
    assert (100, 101, 10, 0.5) in actual


def test_finds_all_pairs_when_many_users_have_identical_sets(spark):
    artist_sets = [
        (user, range(12) if user < 300 else range(4, 16)) for user in range(401)
    ]
    actual = collect_sorted(find_similar_listeners(make_plays_df(spark, artist_sets)))
    assert (
        actual == expected_similar_pairs(artist_sets) and len(actual) == 401 * 400 // 2
    )
