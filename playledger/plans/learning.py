"""Machine learning queries. Rows at or after ``train_before`` are held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.calendar import date_to_epoch
from playledger.jobs.models import train_label_model
from playledger.learning.durations import estimate_durations
from playledger.learning.families import cluster_tags
from playledger.learning.recommendations import recommend_artists
from playledger.learning.segments import segment_listeners, build_taste_profiles
from playledger.plans.inputs import load_distinct_plays
from playledger.session import new_scratch_path
from playledger.sources.store import read_table, scan_plays

JANUARY_2014 = date_to_epoch(2014, 1)
JULY_2014 = date_to_epoch(2014, 7)


def learn_metal_label(
    spark: SparkSession, data_dir: str, train_before: int = JANUARY_2014
) -> DataFrame:
    """Predict each artist's genre probability with a model trained on labelled artists' tags."""
    return train_label_model(spark, data_dir, new_scratch_path(spark), train_before)


def learn_track_durations(
    spark: SparkSession, data_dir: str, train_before: int = JULY_2014
) -> DataFrame:
    """Estimate the duration of every track so that missing durations can be imputed."""
    return estimate_durations(read_table(spark, data_dir, "tracks"), train_before)


def learn_artist_recommendations(
    spark: SparkSession, data_dir: str, train_before: int = JULY_2014, limit: int = 10
) -> DataFrame:
    """Recommend the unheard artists that each listener is most likely to play next."""
    return recommend_artists(scan_plays(spark, data_dir, end=train_before), limit)


def learn_listener_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster listeners into taste segments based on the tags of the artists they play."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    profiles = build_taste_profiles(plays, read_table(spark, data_dir, "artist_tags"))
    return segment_listeners(profiles, segments)


def learn_tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related tags to discover genre vocabularies without a seed keyword."""
    return cluster_tags(read_table(spark, data_dir, "artist_tags"))
