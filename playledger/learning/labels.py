"""Binary genre classifier trained on the tags of manually labelled artists."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
)

from playledger.learning.features import role, sparse_vector
from playledger.operators.enrich import get_latest_records, get_tags_by_mbid
from playledger.operators.joins import look_up
from playledger.operators.ranking import with_row_number
from playledger.session import materialize
from playledger.sources.versions import Versions

# Effectively disables the iteration limit, so training stops at the convergence tolerance.
_MAX_INT = 2**31 - 1

_REG_PARAM = 0.003

# Sample weight of a variance padding row (real examples have 1), and the maximum tags per row.
_BALLAST_WEIGHT, _BALLAST_SLOTS = 1e-18, 1024

_EMPTY_TAGS_SQL = "CAST(array() AS ARRAY<STRUCT<slot: INT, weight: DOUBLE>>)"


def split_labelled_artists(artists_df: DataFrame, train_before: int) -> DataFrame:
    """Return each artist mbid with its ``label`` and ``role`` (train, test or unlabelled)."""
    latest_df = get_latest_records(
        artists_df, "artist_mbid", "is_metal", "created_date"
    )
    return latest_df.select(
        "artist_mbid",
        role("is_metal", "unlabelled", train_before),
        expr("is_metal AS label"),
    )


def build_tag_vocabulary(
    examples_df: DataFrame, artist_tags_df: DataFrame
) -> DataFrame:
    """Return ``(tag, slot)``, mapping each tag of the training examples to a 1-based feature index.

    Index 0 is reserved so that the model has at least one feature even when there are no tags.
    """
    tags_df = look_up(
        get_tags_by_mbid(artist_tags_df), examples_df, "artist_mbid", "left_semi"
    ).select("tag")
    return with_row_number(tags_df.distinct().orderBy("tag"), "slot")


def with_tag_features(
    df: DataFrame,
    artist_tags_df: DataFrame,
    vocabulary_df: DataFrame,
    num_features: int,
) -> DataFrame:
    """Add ``features``, a multi-hot encoding of each artist's in-vocabulary tags."""
    tag_entries_df = (
        look_up(get_tags_by_mbid(artist_tags_df), vocabulary_df, "tag", "inner")
        .groupBy("artist_mbid")
        .agg(
            expr(
                "sort_array(collect_list(struct(int(slot) AS slot, 1D AS weight))) AS entries"
            )
        )
    )
    features = sparse_vector(f"coalesce(entries, {_EMPTY_TAGS_SQL})", num_features)
    return df.join(tag_entries_df, "artist_mbid", "left").select(*df.columns, features)


def fit_label_model(
    examples_df: DataFrame, num_features: int
) -> LogisticRegressionModel:
    """Fit a logistic regression to rows with ``features`` and a boolean ``label``.

    Features are not standardised, so regularisation keeps rare tags from dominating. One tagless
    example per class acts as a prior, which keeps the model defined when a class is absent.
    """
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        expr("CAST(id AS DOUBLE) AS label"),
        sparse_vector(_EMPTY_TAGS_SQL, num_features),
    )
    training_df = examples_df.selectExpr(
        "CAST(label AS DOUBLE) AS label", "features"
    ).union(prior_df)
    estimator = LogisticRegression(
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_MAX_INT,
        tol=1e-4,
        weightCol="weight",
    )
    return estimator.fit(
        training_df.withColumn("weight", lit(1.0)).union(
            _build_variance_padding(examples_df, num_features)
        )
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score`` (the positive-class probability) and ``predicted``."""
    passthrough_columns = [name for name in df.columns if name != "features"]
    scored_df = model.transform(df).select(
        *passthrough_columns, vector_to_array("probability")[1].alias("score")
    )
    return scored_df.withColumn("predicted", col("score") >= 0.5)


def save_model(
    model: LogisticRegressionModel, vocabulary_df: DataFrame, location: str
) -> None:
    """Atomically publish ``model`` and its vocabulary as the current version at ``location``."""

    def write_artifacts(path: str) -> None:
        model.save(f"{path}/weights")
        vocabulary_df.write.parquet(f"{path}/vocabulary")

    Versions(vocabulary_df.sparkSession, location).replace(write_artifacts)


def load_model(
    spark: SparkSession, location: str
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Load the current model and its vocabulary from ``location``."""
    (path,) = Versions(spark, location).current_paths()
    return LogisticRegressionModel.load(f"{path}/weights"), spark.read.parquet(
        f"{path}/vocabulary"
    )


def _build_variance_padding(examples_df: DataFrame, num_features: int) -> DataFrame:
    """Build negligible-weight rows that raise the variance of rare tags to ``_REG_PARAM``.

    Spark's solver scales each feature by its standard deviation even with standardisation off.
    The effective penalty on a rare tag therefore grows with the training set, and the solver needs
    more iterations, each of which collects one value per tag to the driver. With a variance floor
    it converges to the same optimum in a number of iterations that does not grow with the data.
    """
    min_count = _REG_PARAM * examples_df.count()
    active_slots_df = examples_df.select(
        explode(unwrap_udt("features")["indices"]).alias("slot")
    )
    rare_slots_df = (
        active_slots_df.groupBy("slot").count().filter(col("count") < min_count)
    )
    entry = struct(
        "slot", sqrt((min_count - col("count")) / _BALLAST_WEIGHT).alias("weight")
    )
    padding_df = rare_slots_df.groupBy(expr(f"slot div {_BALLAST_SLOTS}")).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    label = lit(0.0).alias("label")
    weight = lit(_BALLAST_WEIGHT).alias("weight")
    return materialize(
        padding_df.select(label, sparse_vector("entries", num_features), weight)
    )
