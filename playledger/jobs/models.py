"""Jobs that precompute and persist summaries and models for reuse.

``store`` may also be a directory of plain ``NAME.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from playledger import schemas
from playledger.learning import labels
from playledger.operators import sketches
from playledger.session import materialize
from playledger.sources.store import read_table, scan_plays
from playledger.sources.table import Table

_SKETCH_TYPE = BinaryType()
_REACH_SCHEMA = schemas.columns(
    month=schemas.STRING,
    listeners=_SKETCH_TYPE,
    artists=_SKETCH_TYPE,
    tracks=_SKETCH_TYPE,
)


def summarise_reach(spark: SparkSession, store: str, summaries: str) -> None:
    """Write monthly distinct-count sketches of listeners, artists and tracks."""
    Table(spark, summaries, _REACH_SCHEMA).replace(
        sketches.build_reach_sketches(scan_plays(spark, store))
    )


def period_reach(spark: SparkSession, summaries: str) -> DataFrame:
    """Estimate monthly, yearly and all-time reach from the stored sketches."""
    return sketches.estimate_reach_by_period(
        Table(spark, summaries, _REACH_SCHEMA).read()
    )


def range_reach(
    spark: SparkSession, summaries: str, first: str, last: str
) -> DataFrame:
    """Estimate reach over the months ``first`` to ``last`` from the stored sketches."""
    return sketches.estimate_reach_between(
        Table(spark, summaries, _REACH_SCHEMA).read(), first, last
    )


def train_label_model(
    spark: SparkSession, store: str, model: str, train_before: int
) -> DataFrame:
    """Train the genre classifier on artists created before ``train_before`` and save it to ``model``.

    Returns all artists with their role and score. Labelled artists created later form the test set.
    """
    stored_df = read_table(spark, store, "artists")
    artists_df = materialize(labels.split_labelled_artists(stored_df, train_before))
    artist_tags_df = read_table(spark, store, "artist_tags")
    examples_df = artists_df.filter("role = 'train'")
    vocabulary_df = labels.build_tag_vocabulary(examples_df, artist_tags_df)
    num_features = vocabulary_df.count() + 1
    training_df = materialize(
        labels.with_tag_features(
            examples_df, artist_tags_df, vocabulary_df, num_features
        )
    )
    labels.save_model(
        labels.fit_label_model(training_df, num_features), vocabulary_df, model
    )
    # Score with the reloaded model to avoid shipping the training summary to the executors.
    return _score_artists(artists_df, artist_tags_df, model)


def score_artists(spark: SparkSession, store: str, model: str) -> DataFrame:
    """Score every artist mbid with a saved ``model``, including those added since training."""
    artists_df = read_table(spark, store, "artists").filter("artist_mbid <> ''")
    mbids_df = artists_df.select("artist_mbid").distinct()
    return _score_artists(mbids_df, read_table(spark, store, "artist_tags"), model)


def _score_artists(
    artists_df: DataFrame, artist_tags_df: DataFrame, model: str
) -> DataFrame:
    classifier, vocabulary_df = labels.load_model(artists_df.sparkSession, model)
    features_df = labels.with_tag_features(
        artists_df, artist_tags_df, vocabulary_df, classifier.numFeatures
    )
    return labels.score(classifier, features_df)
