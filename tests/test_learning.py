"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from playledger.jobs import models
from playledger.learning import labels
from playledger.learning import segments as segmenting
from playledger.learning.durations import estimate_durations
from playledger.learning.families import cluster_tags
from playledger.learning.features import sparse_vector
from playledger.plans import learning
from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    MBID_TAGS,
    LATEST_ARTISTS,
    LATEST_TRACKS,
)
from playledger.plans.learning import JANUARY_2014, JULY_2014
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_sorted,
    write_tables,
)

EARLY_CUTOFF = datetime(2013, 1, 1, tzinfo=timezone.utc)
LATE_CUTOFF = datetime(2015, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["sample", "large"])
def samples(request):
    return request.getfixturevalue(f"{request.param}_dir")


def run_and_check_labels(spark, tables_dir):
    rows = collect_sorted(learning.learn_metal_label(spark, tables_dir))
    expected_sql = f"""
        SELECT artist_mbid, CASE WHEN is_metal IS NULL THEN 'unlabelled'
                                 WHEN epoch(created_date) < {JANUARY_2014} THEN 'train'
                                 ELSE 'test' END, is_metal
        FROM {LATEST_ARTISTS}"""
    assert_same_rows([row[:3] for row in rows], query_duckdb(tables_dir, expected_sql))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    return rows


def test_every_artist_gets_a_score(spark, odd_tables):
    run_and_check_labels(spark, odd_tables)


def test_label_model_has_high_auc_on_held_out_artists(spark, samples):
    held_out = [row for row in run_and_check_labels(spark, samples) if row[1] == "test"]
    positive_scores = np.array([[row[3]] for row in held_out if row[2]])
    negative_scores = np.array([row[3] for row in held_out if not row[2]])
    assert (
        np.mean(
            (positive_scores > negative_scores)
            + 0.5 * (positive_scores == negative_scores)
        )
        >= 0.8
    )


def test_saved_model_scores_new_artists_without_label_leakage(spark, tmp_path):
    groups = [
        ("doom", True, EARLY_CUTOFF),
        ("pop", False, EARLY_CUTOFF),
        ("secret", True, LATE_CUTOFF),
    ]
    rows = [
        {
            "artist_mbid": f"{tag}-{i}",
            "tag": tag,
            "is_metal": label,
            "created_date": created_date,
        }
        for tag, label, created_date in groups
        for i in range(10)
    ]
    model_path = str(tmp_path / "model")
    training_dir = write_tables(tmp_path / "before", artists=rows, artist_tags=rows)
    models.train_label_model(spark, training_dir, model_path, JANUARY_2014)

    new_rows = [
        {"artist_mbid": tag, "tag": tag} for tag in ("doom", "pop", "secret", "unseen")
    ]
    scoring_dir = write_tables(
        tmp_path / "after", artists=new_rows, artist_tags=new_rows
    )
    scores = dict(
        collect_sorted(
            models.score_artists(spark, scoring_dir, model_path), "artist_mbid", "score"
        )
    )
    assert scores["doom"] > 0.8 and scores["pop"] < 0.2
    assert scores["secret"] == scores["unseen"] == pytest.approx(0.5, abs=0.01)


def test_label_model_converges_quickly_with_many_rare_tags(spark):
    num_artists = 20_000
    num_features = 10_000
    rng = np.random.default_rng(7)
    tag_indices = [
        np.unique((num_features ** rng.random(4)).astype(int))
        for _ in range(num_artists)
    ]
    is_metal = np.array(
        [(indices[0] % 2 == 0) != (rng.random() < 0.1) for indices in tag_indices]
    )
    rows = zip(
        is_metal.tolist(),
        ([(index, 1.0) for index in indices.tolist()] for indices in tag_indices),
    )
    schema = "label boolean, entries array<struct<slot: int, weight: double>>"
    training_df = spark.createDataFrame(rows, schema).select(
        "label", sparse_vector("entries", num_features)
    )

    model = labels.fit_label_model(training_df, num_features)
    assert model.summary.totalIterations <= 35
    weights = model.coefficients.toArray()
    margins = (
        np.array([weights[indices].sum() for indices in tag_indices]) + model.intercept
    )
    errors = np.repeat(
        1 / (1 + np.exp(-margins)) - is_metal, list(map(len, tag_indices))
    )
    gradient = (
        np.bincount(np.concatenate(tag_indices), errors, num_features)
        / (num_artists + 2)
        + 0.003 * weights
    )
    assert np.linalg.norm(gradient) < 1e-4


def run_and_check_durations(spark, tables_dir):
    rows = collect_sorted(learning.learn_track_durations(spark, tables_dir))
    expected_sql = f"""
        SELECT track_mbid, CASE WHEN (duration > 0) IS NOT TRUE THEN 'missing'
                                WHEN epoch(created_date) < {JULY_2014} THEN 'train'
                                ELSE 'test' END, CASE WHEN duration > 0 THEN duration END
        FROM {LATEST_TRACKS}"""
    assert_same_rows([row[:3] for row in rows], query_duckdb(tables_dir, expected_sql))
    assert all(0 < row[3] < np.inf for row in rows)
    return rows


def test_every_track_gets_an_estimate(spark, odd_tables):
    run_and_check_durations(spark, odd_tables)


def test_estimates_beat_median_baseline_on_held_out_tracks(spark, samples):
    rows = run_and_check_durations(spark, samples)
    baseline = np.median([row[2] for row in rows if row[1] == "train"])
    durations, estimates = np.array([row[2:] for row in rows if row[1] == "test"]).T
    assert np.median(abs(durations - estimates)) <= 0.9 * np.median(
        abs(durations - baseline)
    )


def test_held_out_durations_do_not_leak_into_estimates(spark):
    tracks = [
        {
            "track_mbid": "a",
            "artist_name": "A",
            "duration": 100_000,
            "created_date": EARLY_CUTOFF,
        },
        {
            "track_mbid": "b",
            "artist_name": "A",
            "duration": 900_000,
            "created_date": LATE_CUTOFF,
        },
        {"track_mbid": "c", "artist_name": "B", "duration": 900_000},
    ]
    estimates = collect_sorted(
        estimate_durations(make_df(spark, "tracks", tracks), JULY_2014), "estimate"
    )
    assert estimates == [pytest.approx((100_000,))] * 3


def get_played_artists_by_user(tables_dir, comparison_op):
    sql = f"""SELECT user_id, list(DISTINCT artist_name) FROM plays
                WHERE artist_name IS NOT NULL AND time_utc {comparison_op} {JULY_2014} GROUP BY ALL"""
    return {user: set(artists) for user, artists in query_duckdb(tables_dir, sql)}


def run_and_check_recommendations(spark, tables_dir):
    played_by_user = get_played_artists_by_user(tables_dir, "<")
    all_artists = set().union(*played_by_user.values())
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted(
        learning.learn_artist_recommendations(spark, tables_dir)
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() == {
        user for user in played_by_user if played_by_user[user] != all_artists
    }
    for user, entries in recommendations.items():
        positions, artists, scores = zip(*entries)
        candidates = all_artists - played_by_user[user]
        assert positions == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(artists) & candidates) == len(artists)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: {entry[1] for entry in entries}
        for user, entries in recommendations.items()
    }


def test_recommends_up_to_ten_unplayed_artists_per_listener(spark, odd_tables):
    run_and_check_recommendations(spark, odd_tables)


def test_recommendations_beat_popularity_baseline_on_held_out_plays(spark, large_dir):
    train = get_played_artists_by_user(large_dir, "<")
    held_out = get_played_artists_by_user(large_dir, ">=")
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        user: [name for name in ranking if name not in train[user]][:10]
        for user in train
    }

    def count_hits(recommendations):
        return sum(
            len(held_out.get(user, set()) & set(artists))
            for user, artists in recommendations.items()
        )

    assert count_hits(
        run_and_check_recommendations(spark, large_dir)
    ) > 1.2 * count_hits(baseline)


def run_and_check_segments(spark, tables_dir):
    rows = collect_sorted(learning.learn_listener_segments(spark, tables_dir))
    expected_sql = f"""SELECT user_id, count(*) FROM {DISTINCT_PLAYS}
                 SEMI JOIN {MBID_TAGS} USING (artist_mbid) GROUP BY ALL"""
    assert_same_rows([row[:2] for row in rows], query_duckdb(tables_dir, expected_sql))
    assert all(0 <= row[2] <= 7 for row in rows)
    return np.array([row[2] for row in rows])


def test_every_listener_with_a_tagged_play_gets_a_segment(spark, odd_tables):
    run_and_check_segments(spark, odd_tables)


def test_segments_are_compact_in_full_tag_space(spark, samples):
    segments = run_and_check_segments(spark, samples)
    counts_sql = f"""
        SELECT dense_rank() OVER (ORDER BY user_id), dense_rank() OVER (ORDER BY tag), count(*)
        FROM {DISTINCT_PLAYS} JOIN {MBID_TAGS} USING (artist_mbid) GROUP BY user_id, tag"""
    users, tags, play_counts = np.array(query_duckdb(samples, counts_sql)).T
    profiles = np.zeros((users.max(), tags.max()))
    profiles[users - 1, tags - 1] = play_counts
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

    centroids = [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    distances = np.array(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[segments, np.arange(len(segments))]
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_reads_profiles_once_and_is_block_size_invariant(
    spark, written_plans, monkeypatch
):
    weights = np.random.default_rng(5).random((60, 12)) ** 4
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    rows = [
        (user, 1, f"t{tag}", float(weight))
        for (user, tag), weight in np.ndenumerate(weights)
    ]
    schema = "user_id long, tagged_plays long, tag string, weight double"
    profiles_df = spark.createDataFrame(rows, schema)

    single_block_rows = collect_sorted(segmenting.segment_listeners(profiles_df, 3))
    assert sum("weight#" in plan for plan in written_plans) == 1
    assignments = np.array([segment for *_, segment in single_block_rows])
    centroids = np.array(
        [weights[assignments == segment].mean(axis=0) for segment in range(3)]
    )
    assert list(
        ((weights[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ) == list(assignments)

    monkeypatch.setattr(segmenting, "_LARGE_BLOCK", len(rows) // 3)
    monkeypatch.setattr(segmenting, "_CHECKPOINT_PASSES", 2)
    assert (
        collect_sorted(segmenting.segment_listeners(profiles_df, 3))
        == single_block_rows
    )


def run_and_check_tag_families(spark, tables_dir):
    rows = collect_sorted(learning.learn_tag_families(spark, tables_dir))
    expected = query_duckdb(
        tables_dir, f"SELECT tag, count(*) FROM {MBID_TAGS} GROUP BY tag"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    first_tag_by_family = {family: tag for tag, _, family in reversed(rows)}
    assert all(family == tag for family, tag in first_tag_by_family.items())
    return {tag: family for tag, _, family in rows}


def test_every_tag_gets_a_family(spark, odd_tables):
    run_and_check_tag_families(spark, odd_tables)


def modularity(spark, tables_dir):
    family_by_tag = run_and_check_tag_families(spark, tables_dir)
    edges_sql = f"""SELECT a.tag, b.tag, count(*) FROM {MBID_TAGS} a JOIN {MBID_TAGS} b
                USING (artist_mbid) WHERE a.tag <> b.tag GROUP BY ALL"""
    internal_weight, volumes = 0, Counter()
    for src, dst, weight in query_duckdb(tables_dir, edges_sql):
        volumes[family_by_tag[src]] += weight
        internal_weight += weight * (family_by_tag[src] == family_by_tag[dst])
    total_weight = volumes.total()
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_tag_families_have_high_modularity(spark, samples):
    assert modularity(spark, samples) >= 0.5


@pytest.mark.parametrize("ring", [300, 10], ids=["one long ring", "thirty rings"])
def test_tag_families_have_high_modularity_on_sparse_graphs(spark, tmp_path, ring):
    rows = [
        {
            "artist_mbid": str(tag),
            "tag": f"t{tag // ring * ring + (tag + step) % ring:03}",
        }
        for tag in range(300)
        for step in (0, 1)
    ]
    assert modularity(spark, write_tables(tmp_path, artist_tags=rows)) >= 0.85


def test_isolated_pair_merges_and_isolated_tag_stays_singleton(spark):
    tags_by_artist = {"1": "abc", "2": "abc", "3": "xy", "4": "z"}
    rows = [
        {"artist_mbid": mbid, "tag": tag}
        for mbid, tags in tags_by_artist.items()
        for tag in tags
    ]
    families = collect_sorted(
        cluster_tags(make_df(spark, "artist_tags", rows)), "tag", "family"
    )
    assert families == list(zip("abcxyz", "aaaxxz"))
