"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from playledger import session
from playledger.jobs.history import dedupe_history
from playledger.operators import enrich
from playledger.operators.joins import split_skewed_keys, anti_join
from playledger.operators.plays import filter_by_listeners
from playledger.operators.ranking import build_leaderboard, with_position_in_group
from playledger.operators.sequence import artist_changes, find_transitions_for_artist
from playledger.plans import (
    charts,
    graphs,
    history,
    listeners,
    metadata,
    rankings,
    streams,
)
from playledger.plans.inputs import load_distinct_plays
from playledger.plans.listeners_sql import LISTENER_DASHBOARDS
from playledger.sources import logs
from playledger.sources.store import read_table, create_shallow_clone
from playledger.streaming.runtime import StaticJoinSide
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_final_plan,
    play,
    collect_sorted,
    settings,
    count_shuffles_with_column,
    write_tables,
)

# Make small inputs behave like large ones by disabling auto-broadcast and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def changes_of_artist(spark, data_dir):
    return artist_changes(read_table(spark, data_dir, "plays"))


@pytest.mark.parametrize(
    "query",
    [
        charts.plays_by_label_monthly,
        charts.duration_share_monthly,
        charts.artist_months,
        charts.listener_label_chart,
        charts.metadata_coverage_monthly,
        rankings.year_charts,
        listeners.play_neighbours,
        listeners.listening_sessions,
        listeners.listener_year_review,
        history.enrich_plays,
        changes_of_artist,
    ],
)
def test_report_scans_plays_once_without_python_udfs_or_cross_joins(
    spark, awkward_dir, query
):
    plan = get_final_plan(query(spark, awkward_dir))
    assert plan.count("/plays.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_year_filter_is_pushed_down_and_dedupe_shuffles_on_fingerprint(
    spark, awkward_dir
):
    plan = get_final_plan(load_distinct_plays(spark, awkward_dir, year=2014))
    assert "GreaterThanOrEqual(time_utc,1388534400)" in plan
    assert re.search(
        r"hashpartitioning\(user_id#\w+, time_utc#\w+, fingerprint#\w+, \d+\)", plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(rankings.year_charts(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_json_bodies_and_log_lines_are_parsed_once(spark, awkward_dir):
    assert (
        get_final_plan(metadata.ingest_artist_tags(spark, awkward_dir)).count(
            "parseJson"
        )
        == 1
    )
    parsed_df = logs.parse_log(
        read_table(spark, awkward_dir, "log_lines"), logs.PLAY_LOG
    )
    assert (
        get_final_plan(logs.get_accepted_events(parsed_df).where("duration > 0")).count(
            "regexp_replace"
        )
        == 1
    )


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
@pytest.mark.parametrize(
    "join",
    [
        enrich.with_label,
        lambda df, artists_df: anti_join(df, artists_df, "artist_mbid"),
    ],
    ids=["lookup", "anti join"],
)
def test_hot_key_triggers_skew_join(spark, as_if_large, join, hot_key):
    key_expr = f"IF(id % 3 = 0, {hot_key}, string(id % 5000)) AS artist_mbid"
    df = spark.range(30_000).selectExpr("md5(string(id)) AS payload", key_expr)
    # Leave some artists unmatched, or the anti join would be empty and optimized out of the plan.
    artists_df = spark.range(4000).selectExpr(
        "id", "string(id) AS artist_mbid", "id > 9 AS is_metal"
    )
    joined_df = join(df, artists_df)
    assert "skew=true" in get_final_plan(joined_df)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("artist_mbid", "payload").count()
    )


def test_positions_are_exact_across_many_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 1, id % 7) plays", "id div 2500 g"
    )
    expected = sorted(collect_sorted(df), key=lambda row: (-row[1], row[0]))

    ranked_df = build_leaderboard(df, "plays", "id")
    assert ranked_df.select(spark_partition_id()).distinct().count() > 20
    assert [
        row[1:] for row in collect_sorted(ranked_df, "position", *df.columns)
    ] == expected
    assert collect_sorted(ranked_df, "position") == [
        (index + 1,) for index in range(3000)
    ]

    group_ranked_df = with_position_in_group(df, "g", [desc("plays"), "id"])
    assert collect_sorted(group_ranked_df, "g", "position", "id") == [
        (group, index + 1, row[0])
        for group in (0, 1)
        for index, row in enumerate(row for row in expected if row[2] == group)
    ]


def test_small_groups_are_ranked_with_one_shuffle(spark, as_if_large, written_plans):
    df = spark.range(6000).selectExpr("id", "id % 3000 AS g")
    plan = get_final_plan(with_position_in_group(df, "g", ["id"]))
    assert (
        count_shuffles_with_column("id", written_plans) + plan.count("Exchange ") == 1
    )


@pytest.mark.parametrize("nulls", [2, 2000])
def test_large_group_spans_partitions_and_null_group_is_unranked(
    spark, as_if_large, nulls
):
    group_expr = (
        f"CASE WHEN id < {nulls} THEN NULL WHEN id < 5000 THEN 0 ELSE id div 2 END AS g"
    )
    ranked_df = with_position_in_group(
        spark.range(9000).selectExpr("id", group_expr), "g", ["id"]
    )
    expected_positions = [None] * nulls + list(range(1, 5001 - nulls)) + [1, 2] * 2000
    assert collect_sorted(ranked_df, "id", "position") == list(
        enumerate(expected_positions)
    )
    partition_sizes = Counter(
        collect_sorted(ranked_df.where("position > 0"), spark_partition_id())
    )
    assert max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_split_skewed_keys_isolates_hot_key(spark, as_if_large, hot_key):
    df = spark.range(10_000).selectExpr("id", f"IF(id % 5 = 0, {hot_key}, id) AS key")
    unskewed_df, skewed_df = split_skewed_keys(df, "key")
    assert collect_sorted(unskewed_df.union(skewed_df)) == collect_sorted(df)
    assert unskewed_df.where("id % 5 = 0").isEmpty() and skewed_df.count() < 2100


def test_dashboards_shuffle_rare_tracks_once_and_aggregate_each_ranking_once(
    spark, tmp_path, written_plans
):
    plays = [
        play(n, "Quorvane", f"T{n}", user_id=n % 500, track_mbid=f"t{n}")
        for n in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, plays=plays, tracks=[{"track_mbid": "t0", "duration": 1000}]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        listeners.listener_dashboards(spark, data_dir)
    # One shuffle for the duration lookup, and one to aggregate both track rankings.
    assert count_shuffles_with_column("own_track", written_plans) == 2
    assert count_shuffles_with_column("is_metal", written_plans[-1:]) == 0


def test_dashboards_match_duckdb_for_hot_rare_missing_and_duplicate_tracks(
    spark, tmp_path
):
    def make_play(n):
        return play(
            None if n % 97 == 0 else 20_000 * n,
            ["Quorvane", "quorvane", None, f"A{n % 200}", f"A{n % 300}"][n % 5],
            None if n % 13 == 0 else f"T{n % 11}",
            user_id=1 if n % 3 == 0 else n % 40,
            artist_mbid=["metal", "other", "unknown", None][n % 4],
            track_mbid=["t0", "t0", None, "", f"t{n}", f"t{n}", f"t{n % 500}"][n % 7],
        )

    data_dir = write_tables(
        tmp_path,
        plays=[make_play(n % 3000) for n in range(3200)],
        tracks=[
            {"track_mbid": f"t{n % 2000}", "duration": n % 9 * n or None}
            for n in range(2200)
        ],
        artists=[
            {"artist_mbid": mbid, "is_metal": mbid == "metal"}
            for mbid in ("metal", "other")
        ],
    )
    dashboards_df = listeners.listener_dashboards(spark, data_dir)
    assert_same_rows(
        collect_sorted(dashboards_df), query_duckdb(data_dir, LISTENER_DASHBOARDS)
    )


def test_snapshot_is_broadcast_only_below_size_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 10_000)
    for width, should_broadcast in [(1, True), (1000, False)]:
        snapshot = session.create_snapshot(
            spark.range(20).selectExpr("id", f"repeat('x', {width}) AS text")
        )
        assert snapshot.count == 20
        assert (
            "Broadcast"
            in get_final_plan(spark.range(50).join(snapshot.for_join(), "id"))
        ) == should_broadcast


def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_dir, monkeypatch
):
    queries = [
        history.update_history,
        history.preview_with_artist,
        graphs.genre_tag_distances,
        graphs.spread_metal_label,
        streams.stream_plays,
        streams.stream_enrich,
        streams.stream_track_totals,
        streams.stream_unresearched_artists,
    ]

    def run_queries():
        tasks = (
            partial(lambda query: collect_sorted(query(spark, awkward_dir)), q)
            for q in queries
        )
        return session.run_concurrently(spark, *tasks)

    expected = run_queries()
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_queries() == expected


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_stream_static_join_salts_hot_key(spark, as_if_large, monkeypatch, hot_key):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 0)
    key_expr = f"IF(id % 3 = 0, {hot_key}, string(id % 5000)) AS artist_mbid"
    batch_df = spark.range(30_000).selectExpr("id", key_expr)
    static_side = StaticJoinSide(
        spark.range(4000).selectExpr("string(id) artist_mbid", "1 n"), "artist_mbid"
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        rows = (
            static_side.joined_to(batch_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert (
        len(rows) == 30_000 and max(Counter(row.task for row in rows).values()) < 4000
    )
    assert all((row.n == 1) == (int(row.artist_mbid or 4000) < 4000) for row in rows)


def test_transitions_on_deduplicated_store_need_one_large_shuffle(
    spark, as_if_large, awkward_dir
):
    store = create_shallow_clone(spark, awkward_dir, "plays")
    dedupe_history(spark, store)
    plan = get_final_plan(
        find_transitions_for_artist(
            load_distinct_plays(spark, store, "artist_name"), "Quorvane"
        )
    )
    assert [plan.count(node) for node in ("Exchange hash", "Window [", "FileScan")] == [
        2,
        2,
        1,
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(charts.plays_by_label_monthly, 6), (charts.hours_by_label_monthly, 10)],
)
def test_label_join_adds_no_extra_shuffle(
    spark, as_if_large, awkward_dir, query, shuffles
):
    assert (
        len(re.findall(r"\bExchange ", get_final_plan(query(spark, awkward_dir))))
        == shuffles
    )


def test_listener_filter_is_pushed_down(spark, awkward_dir):
    plan = get_final_plan(
        filter_by_listeners(load_distinct_plays(spark, awkward_dir), [1, 2])
    )
    assert re.search(r"PushedFilters: \[.*In\(user_id, \[1,2\]\)", plan)


def test_cluster_on_local_filesystem_requires_checkpoint_dir(spark):
    def get_checkpoint_dir_for(master):
        real_attrs = {
            key: getattr(spark.sparkContext, key)
            for key in ("_jvm", "_jsc", "applicationId")
        }
        checkpoint_stubs = {
            "getCheckpointDir": lambda: None,
            "setCheckpointDir": lambda path: None,
        }
        context = SimpleNamespace(master=master, **real_attrs, **checkpoint_stubs)
        return session.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=context)
        )

    assert get_checkpoint_dir_for("local[2]").endswith(spark.sparkContext.applicationId)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir_for("yarn")
