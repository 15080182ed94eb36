"""Jobs that maintain a store's genre vocabulary and artist genre flags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.operators import genres
from playledger.operators.genres import DEFAULT_KEYWORD
from playledger.operators.ranking import with_position
from playledger.session import materialize
from playledger.sources.store import Store, read_parquet


def build_vocabulary(
    spark: SparkSession,
    store: str,
    keyword: str = DEFAULT_KEYWORD,
    as_of: datetime | None = None,
) -> None:
    """Overwrite ``genre_tags`` with the vocabulary built by two-hop expansion from ``keyword``.

    Manually added tags are preserved.
    """
    tables = Store(spark, store, as_of).having("artist_tags")
    expanded = genres.expand_vocabulary(tables.table("artist_tags").read(), keyword)
    _write_vocabulary(tables, expanded, _read_tags(spark, None))


def rebuild_genre(
    spark: SparkSession,
    store: str,
    keyword: str = DEFAULT_KEYWORD,
    overrides: str | None = None,
    added: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the vocabulary, apply ``overrides``, add the tags at ``added``, and relabel artists.

    Manual tags from previous runs are preserved. Returns each artist's flag and its label sources.
    """
    tables = Store(spark, store, as_of).having("artist_tags")
    artists = tables.table("artists")
    artist_tags = tables.table("artist_tags").read()
    expanded = genres.expand_vocabulary(artist_tags, keyword)
    corrected = genres.apply_vocabulary_overrides(
        expanded, _read_tags(spark, overrides), keyword
    )
    vocabulary = _write_vocabulary(tables, corrected, _read_tags(spark, added))
    artists.replace(
        genres.label_artists(artists.read(), artist_tags, vocabulary).drop("was_metal")
    )
    flags = artists.read().select("id", "artist_mbid", "artist_name", "is_metal")
    return genres.with_label_sources(flags, artist_tags, vocabulary)


def correct_vocabulary(
    spark: SparkSession, store: str, overrides: str, keyword: str = DEFAULT_KEYWORD
) -> None:
    """Apply the manually curated list of misclassified tags at ``overrides`` to ``genre_tags``."""
    override_tags = _read_tags(spark, overrides)
    vocabulary = Store(spark, store).having("genre_tags").table("genre_tags")
    vocabulary.rewrite(
        lambda df: genres.apply_vocabulary_overrides(df, override_tags, keyword)
    )


def label_artists(
    spark: SparkSession,
    store: str,
    keyword: str | None = None,
    overrides: str | None = None,
) -> DataFrame:
    """Set every artist's ``is_metal`` from a vocabulary, and return the old and new flags.

    If ``keyword`` is given, the vocabulary is recomputed and ``overrides`` are applied. Otherwise
    the stored ``genre_tags`` table is used. Manually added tags are included in both cases.
    """
    tables = Store(spark, store).having("artist_tags")
    artists = tables.table("artists")
    artist_tags = tables.table("artist_tags").read()
    if keyword is not None:
        expanded = genres.build_first_hop_vocabulary(
            genres.get_artist_key_tags(artist_tags), keyword
        )
        corrected = genres.apply_vocabulary_overrides(
            expanded, _read_tags(spark, overrides), keyword
        )
        vocabulary = materialize(
            corrected.union(genres.build_manual_vocabulary(_read_manual_tags(tables)))
        )
    else:
        vocabulary = tables.table("genre_tags").read()
        if vocabulary.isEmpty():
            raise ValueError(
                "The store has no vocabulary yet. Build one, or give a keyword."
            )
    labelled = materialize(
        genres.label_artists(artists.read(), artist_tags, vocabulary)
    )
    artists.replace(labelled.drop("was_metal"))
    return labelled.select("id", "artist_mbid", "artist_name", "was_metal", "is_metal")


def _read_manual_tags(tables: Store) -> DataFrame:
    return (
        tables.table("genre_tags")
        .read()
        .filter(f"source = {genres.BY_HAND}")
        .select("tag")
    )


def _write_vocabulary(
    tables: Store, expanded: DataFrame, added: DataFrame
) -> DataFrame:
    vocabulary = expanded.union(
        genres.build_manual_vocabulary(added.union(_read_manual_tags(tables)))
    )
    table = tables.table("genre_tags")
    table.replace(with_position(vocabulary, ["source", "tag"], "id"))
    return table.read()


def _read_tags(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return schemas.create_empty_df(spark, schemas.TABLES["tag_overrides"])
    return read_parquet(spark, path, "tag_overrides")
