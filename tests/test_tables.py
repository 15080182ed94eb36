"""Tests for schemas, versioned tables and the store."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from playledger import schemas
from playledger.functions.calendar import date_to_epoch
from playledger.jobs.setup import create_store
from playledger.plans import charts, history, rankings
from playledger.sources.store import Store, read_table, scan_plays, create_shallow_clone
from playledger.sources.table import KeyedTable, Table
from playledger.sources.versions import Step, Versions
from tests.support import make_df, play, collect_sorted

ID_SCHEMA = schemas.columns(id=schemas.LONG)
NOON = datetime(2015, 3, 8, 12, 0, 0, 5, tzinfo=timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), ID_SCHEMA)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    defaulted_df = schemas.conform_to_schema(
        spark.sql("SELECT 1 AS id"), schemas.ARTISTS, NOON
    )
    assert defaulted_df.dtypes == schemas.create_empty_df(spark, schemas.ARTISTS).dtypes
    assert collect_sorted(defaulted_df, "is_metal", "created_date", "image") == [
        (False, NOON, None)
    ]
    assert collect_sorted(
        schemas.conform_to_schema(spark.range(1), schemas.GENRE_TAGS), "active"
    ) == [(True,)]

    nulls_df = spark.sql(
        "SELECT 1 AS id, CAST(NULL AS BOOLEAN) AS is_metal, NULL AS created_date"
    )
    conformed_df = schemas.conform_to_schema(nulls_df, schemas.ARTISTS)
    assert collect_sorted(conformed_df, "is_metal", "created_date") == [(None, None)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("'1' AS id", "id is string"),
        ("1 AS id, 1990L AS yearformed", "yearformed is bigint, not int"),
        ("1 AS id, 2 AS colour", "unknown column colour"),
        ("'A' AS artist_name", "missing column id"),
    ],
)
def test_schema_mismatch_raises_schema_error(spark, columns, complaint):
    with pytest.raises(schemas.SchemaError, match=complaint):
        schemas.conform_to_schema(spark.sql(f"SELECT {columns}"), schemas.ARTISTS)


def test_reads_are_snapshot_isolated(spark, table):
    assert collect_sorted(table.read()) == []
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.rewrite(lambda df: df.selectExpr("id + 10 AS id"))
    assert collect_sorted(snapshot_df) == [(0,), (1,)]
    assert collect_sorted(table.read()) == [(10,), (11,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('on purpose')) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_per_writer_transaction(spark, table):
    for writer, txn_number in [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("b", 0)]:
        table.append(spark.range(1), Step(writer, txn_number))
    assert table.read().count() == 3


def test_second_of_two_conflicting_commits_fails(spark, tmp_path):
    version_log = Versions(spark, str(tmp_path))
    base_version = version_log.current()
    version_log.publish(base_version, ["data/first"])
    with pytest.raises(FileExistsError):
        version_log.publish(base_version, ["data/second"])
    assert version_log.current().parts == ["data/first"]


def test_current_returns_latest_version(spark, tmp_path):
    version_log = Versions(spark, str(tmp_path))
    for version_number in range(1, 20):
        version_log.publish(version_log.current(), [])
        assert version_log.current().number == version_number


def test_incremental_read_returns_appended_rows_and_fails_after_rewrite(spark, table):
    table.append(spark.range(1))
    base_version = table.versions.current()
    table.append(spark.range(5, 6))
    assert collect_sorted(table.read_appended(base_version)) == [(5,)]
    table.compact()
    with pytest.raises(ValueError, match="rewritten"):
        table.read_appended(base_version)


def test_upserts_replace_and_delete_by_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playledger.sources.table.MERGE_AT", 2)
    schema = schemas.columns(key=schemas.STRING, value=schemas.INT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=2)
    expected = {}
    for key, value in [
        ("a", 1),
        ("b", 2),
        ("a", None),
        ("b", 3),
        ("a", 4),
        ("b", None),
    ]:
        rows = [(key, value, value is None)]
        table.upsert(
            spark.createDataFrame(rows, "key string, value int, deleted boolean")
        )
        expected[key] = value
        assert dict(collect_sorted(table.read())) == {
            k: v for k, v in expected.items() if v
        }


def test_time_range_scan_prunes_month_partitions(spark, tmp_path):
    timestamps = [
        None,
        date_to_epoch(2014) - 1,
        date_to_epoch(2014),
        date_to_epoch(2015) - 1,
        date_to_epoch(2015),
    ]
    Store(spark, str(tmp_path)).history.replace(
        make_df(spark, "plays", map(play, timestamps))
    )
    year_df = scan_plays(spark, str(tmp_path), date_to_epoch(2014), date_to_epoch(2015))
    assert collect_sorted(year_df, "time_utc") == [(timestamps[2],), (timestamps[3],)]
    scanned_partitions = {Path(file).parent.name for file in year_df.inputFiles()}
    assert scanned_partitions == {"part=2014-01", "part=2014-12"}
    assert scan_plays(spark, str(tmp_path)).count() == 5


def test_extreme_timestamps_are_stored_and_readable_by_range(spark, tmp_path):
    timestamps = [-(2**63), -1, 2**62, 2**63 - 1]
    plays_table = Store(spark, str(tmp_path)).history
    plays_table.replace(make_df(spark, "plays", map(play, timestamps)))
    assert collect_sorted(plays_table.read_range(end=0), "time_utc") == [
        (timestamps[0],),
        (-1,),
    ]
    assert collect_sorted(plays_table.read_range(start=2**62 + 1), "time_utc") == [
        (timestamps[3],)
    ]


def test_reports_exclude_out_of_range_timestamps(spark, tmp_path):
    timestamps = [date_to_epoch(2014) * scale for scale in (1, 1000, 10**6, -(10**6))]
    Store(spark, str(tmp_path)).history.replace(
        make_df(spark, "plays", map(play, timestamps))
    )
    assert collect_sorted(rankings.listening_years(spark, str(tmp_path))) == [(2014,)]
    assert collect_sorted(charts.plays_monthly(spark, str(tmp_path))) == [
        ("2014-01", 1)
    ]


def test_latest_plays_reads_only_most_recent_partitions(spark, tmp_path, opened):
    timestamps = [None, *(date_to_epoch(2014, month) for month in range(1, 13))]
    Store(spark, str(tmp_path)).history.replace(
        make_df(spark, "plays", map(play, timestamps))
    )
    latest_df = history.latest_plays(spark, str(tmp_path), 2)
    assert collect_sorted(latest_df, "position", "time_utc") == [
        (1, timestamps[-1]),
        (2, timestamps[-2]),
    ]
    assert {Path(path).name for path in opened} == {"part=2014-11", "part=2014-12"}
    assert history.latest_plays(spark, str(tmp_path)).count() == 13


def test_create_store_is_idempotent(spark, awkward_dir, tmp_path):
    store = str(tmp_path)
    for _ in range(2):
        create_store(spark, store, awkward_dir)
    for table_name in ("plays", "artists"):
        source_rows = collect_sorted(read_table(spark, awkward_dir, table_name))
        assert collect_sorted(read_table(spark, store, table_name)) == source_rows
    paths = Store(spark, store).table("genre_tags").versions.current_paths()
    assert spark.read.parquet(*paths).schema == schemas.GENRE_TAGS
    build_chart = charts.plays_by_label_monthly
    assert collect_sorted(build_chart(spark, store)) == collect_sorted(
        build_chart(spark, awkward_dir)
    )


def test_create_store_writes_nothing_on_missing_input_or_schema_mismatch(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        create_store(spark, f"{tmp_path}/store", str(tmp_path))
    make_df(spark, "plays", [play(1)]).write.parquet(f"{tmp_path}/plays.parquet")
    spark.sql("SELECT 1 AS id, '3:45' AS duration").write.parquet(
        f"{tmp_path}/tracks.parquet"
    )
    with pytest.raises(schemas.SchemaError, match="tracks: column duration is string"):
        create_store(spark, f"{tmp_path}/store", str(tmp_path))
    assert not (tmp_path / "store").exists()


def test_rewriting_shallow_clone_leaves_source_unchanged(spark, tmp_path):
    source_dir = str(tmp_path)
    Store(spark, source_dir).history.replace(
        make_df(spark, "plays", [play(1), play(date_to_epoch(2014))])
    )
    clone_dir = create_shallow_clone(spark, source_dir, "plays")
    Store(spark, clone_dir).history.rewrite(lambda df: df.filter("time_utc = 1"))
    assert scan_plays(spark, clone_dir).count() == 1
    assert scan_plays(spark, source_dir).count() == 2
