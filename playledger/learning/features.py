"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, isnull, unix_seconds, when

from playledger import schemas


def sparse_vector(entries_sql: str, size: int) -> Column:
    """Build a sparse ``features`` vector from an array of ``(slot, weight)`` sorted by slot.

    Spark has no built-in expression for constructing a sparse vector. Parsing one from JSON keeps
    the work in the JVM, whereas a UDF would serialize every row to Python.
    """
    vector_json = expr(
        f"""to_json(named_struct('vector', named_struct(
            'type', 0, 'size', {size}, 'indices', {entries_sql}.slot, 'values', {entries_sql}.weight)))"""
    )
    return from_json(vector_json, schemas.columns(vector=VectorUDT()))["vector"].alias(
        "features"
    )


def role(target_column: str, unlabelled_role: str, train_before: int) -> Column:
    """Assign a time-based train/test split, so that a model is evaluated on later rows.

    Rows created before ``train_before`` (epoch seconds) are ``train`` and the rest are ``test``.
    Rows with a null target get ``unlabelled_role`` instead.
    """
    return (
        when(isnull(target_column), unlabelled_role)
        .when(unix_seconds("created_date") < train_before, "train")
        .otherwise("test")
        .alias("role")
    )
