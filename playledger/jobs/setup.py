"""Store initialisation and table maintenance."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.session import run_concurrently
from playledger.sources.folders import Folder
from playledger.sources.store import Store, table_path
from playledger.sources.versions import Versions


def create_store(
    spark: SparkSession,
    store: str,
    source: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Create the eight typed tables of a store from a directory of ``NAME.parquet`` tables.

    Rows are loaded unchanged, and tables missing from ``source`` are created empty. All inputs
    are validated against their schemas before anything is written.
    """
    target = Store(spark, store, as_of)
    input_dfs = {
        name: schemas.create_empty_df(spark, schema)
        for name, schema in schemas.STORED_TABLES.items()
    }
    if source is not None:
        source_tables = [
            name
            for name in input_dfs
            if Folder(spark, table_path(source, name)).exists()
        ]
        if not source_tables:
            raise FileNotFoundError(f"{source} holds none of the tables of a store.")
        validated_dfs = run_concurrently(
            spark,
            *(partial(_read_validated, target, source, name) for name in source_tables),
        )
        input_dfs.update(zip(source_tables, validated_dfs))
    run_concurrently(
        spark,
        *(partial(target.table(name).replace, input_dfs[name]) for name in input_dfs),
    )


def retire_superseded(spark: SparkSession, table: str) -> None:
    """Move files that the table at this path no longer references to its ``_retired`` directory.

    Run this only while no job is writing to the table or reading an earlier version. Nothing is
    deleted.
    """
    version_log = Versions(spark, table)
    if not version_log.current().number:
        raise FileNotFoundError(f"{table} is not a table.")
    version_log.retire_unused()


def _read_validated(target: Store, source: str, name: str) -> DataFrame:
    path = table_path(source, name)
    try:
        return schemas.conform_to_schema(
            target.spark.read.parquet(path), schemas.STORED_TABLES[name], target.as_of
        )
    except schemas.SchemaError as error:
        raise schemas.SchemaError(
            f"{path} does not fit table {name}: {error}"
        ) from None
