"""Build genre vocabularies by expanding a seed keyword through tag co-occurrence.

Two different tags *co-occur* if their rows share an *artist key*: an mbid or a name, stored in the
``holder`` column. Enumerating pairs is quadratic in an artist's tag count, so only
:func:`build_tag_pairs` does it, as the pairs are its output. Everything else joins from tags to
artist keys and back to tags.

A vocabulary has the schema ``(tag, source, active)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playledger.functions.text import contains_ignoring_case
from playledger.operators.joins import look_up, with_match_flag
from playledger.session import materialize

DEFAULT_KEYWORD = "metal"

# Values of the ``source`` column, which records how a tag entered the vocabulary.
KEYWORD = 0
FIRST_HOP = 1
SECOND_HOP = 2
BY_HAND = 3

_ARTIST_KEYS_SQL = (
    "array_compact(array('mbid:' || nullif(artist_mbid, ''), 'name:' || artist_name))"
)


def get_artist_key_tags(artist_tags: DataFrame) -> DataFrame:
    """Return distinct ``(holder, tag)`` rows, so matching by mbid or name is a single equi-join.

    A row with neither gets a null ``holder``: its tag is kept, but co-occurs with no other tag.
    """
    valid_tags = artist_tags.filter("tag IS NOT NULL")
    return valid_tags.selectExpr(
        f"explode_outer({_ARTIST_KEYS_SQL}) AS holder", "tag"
    ).distinct()


def build_tag_pairs(artist_tags: DataFrame, block_size: int = 256) -> DataFrame:
    """Return all ordered pairs ``(tag_a, tag_b)`` of co-occurring tags.

    To limit skew, each artist key's tags are hashed into blocks of about ``block_size``. Every
    pair of blocks has its own join key, so the self-join is spread across tasks in bounded chunks.
    """
    key_tags = materialize(get_artist_key_tags(artist_tags))
    block_counts = key_tags.groupBy("holder").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    tag_blocks = look_up(key_tags, block_counts, "holder", "inner")
    tag_blocks = tag_blocks.withColumn("block", expr("pmod(xxhash64(tag), blocks)"))
    left = tag_blocks.selectExpr(
        "holder",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "tag AS one",
    )
    right = tag_blocks.selectExpr(
        "holder", "explode(sequence(0L, block)) AS low", "block AS high", "tag AS other"
    )
    return (
        left.join(right.hint("merge"), ["holder", "low", "high"])
        .filter("low < high OR one < other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
        .selectExpr("stack(2, one, other, other, one) AS (tag_a, tag_b)")
    )


def build_first_hop_vocabulary(key_tags: DataFrame, keyword: str) -> DataFrame:
    """Return the keyword tags and the tags that co-occur with them, all marked active.

    ``key_tags`` is the output of :func:`get_artist_key_tags`. A keyword tag that co-occurs with
    another keyword tag is listed under both sources.
    """
    flagged = key_tags.withColumn("is_seed", _has_keyword(keyword))
    seeds = flagged.filter("is_seed")
    seed_counts = seeds.groupBy("holder").agg(expr("count(*) AS seeds"))
    cooccurring = look_up(flagged, seed_counts, "holder", "inner").filter(
        "seeds > CAST(is_seed AS INT)"
    )
    return (
        _to_vocabulary_rows(seeds, KEYWORD, True)
        .union(_to_vocabulary_rows(cooccurring, FIRST_HOP, True))
        .distinct()
    )


def expand_vocabulary(artist_tags: DataFrame, keyword: str) -> DataFrame:
    """Return the first-hop vocabulary plus its co-occurring tags as inactive second-hop rows."""
    key_tags = materialize(get_artist_key_tags(artist_tags))
    first_hop = materialize(build_first_hop_vocabulary(key_tags, keyword))
    flagged = with_match_flag(key_tags, first_hop, "tag", "is_near")
    candidates = with_match_flag(
        flagged.filter("NOT is_near"), flagged.filter("is_near"), "holder", "paired"
    )
    return first_hop.union(
        _to_vocabulary_rows(candidates.filter("paired"), SECOND_HOP, False).distinct()
    )


def apply_vocabulary_overrides(
    vocabulary: DataFrame, overrides: DataFrame, keyword: str
) -> DataFrame:
    """Deactivate overridden first-hop tags and drop keyword tags from the first hop.

    Rows from other sources are unchanged, so an override cannot deactivate a keyword tag.
    """
    is_first_hop = col("source").eqNullSafe(FIRST_HOP)
    return (
        with_match_flag(vocabulary, overrides, "tag", "overridden")
        .withColumn("active", col("active") & ~(is_first_hop & col("overridden")))
        .filter(~(is_first_hop & _has_keyword(keyword)))
        .select(*vocabulary.columns)
    )


def label_artists(
    artists: DataFrame, artist_tags: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Set ``is_metal`` to whether the artist has an active tag, matching by mbid or name.

    The previous value is kept as ``was_metal``.
    """
    active_tags = with_match_flag(
        artist_tags, vocabulary.filter("active"), "tag", "active"
    ).filter("active")
    labelled = with_match_flag(
        artists, active_tags.filter("artist_mbid <> ''"), "artist_mbid", "by_mbid"
    )
    labelled = with_match_flag(labelled, active_tags, "artist_name", "by_name")
    return labelled.withColumns(
        {"was_metal": col("is_metal"), "is_metal": expr("by_mbid OR by_name")}
    ).select(*artists.columns, "was_metal")


def build_manual_vocabulary(tags: DataFrame) -> DataFrame:
    """Return an active vocabulary row per distinct non-null tag, without adding related tags."""
    return _to_vocabulary_rows(tags.filter("tag IS NOT NULL"), BY_HAND, True).distinct()


def with_label_sources(
    artists: DataFrame, artist_tags: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add each artist's lowest active tag ``source`` and its manual tag count, ``hand_tags``."""
    active_tags = vocabulary.filter("active").groupBy("tag")
    active_tags = active_tags.agg(
        expr("min(source) AS source"), expr(f"any(source = {BY_HAND}) by_hand")
    )
    key_tags = look_up(get_artist_key_tags(artist_tags), active_tags, "tag", "inner")
    artist_keys = artists.selectExpr("id", f"explode({_ARTIST_KEYS_SQL}) AS holder")
    label_sources = (
        look_up(artist_keys, key_tags, "holder", "inner")
        .groupBy("id")
        .agg(
            expr("min(source) AS source"),
            expr("count(DISTINCT IF(by_hand, tag, NULL)) AS hand_tags"),
        )
    )
    return artists.join(label_sources, "id", "left").fillna({"hand_tags": 0})


def label_from_keyword(
    artists: DataFrame, artist_tags: DataFrame, overrides: DataFrame, keyword: str
) -> DataFrame:
    """Build a vocabulary from ``keyword``, apply ``overrides`` and run :func:`label_artists`.

    Second-hop tags are never active, so they are not computed.
    """
    vocabulary = build_first_hop_vocabulary(get_artist_key_tags(artist_tags), keyword)
    final_vocabulary = materialize(
        apply_vocabulary_overrides(vocabulary, overrides, keyword)
    )
    return label_artists(artists, artist_tags, final_vocabulary)


def build_vocabulary_from_links(
    artist_tags: DataFrame, links: DataFrame, keyword: str
) -> DataFrame:
    """Build a vocabulary from the service's tag similarity, keeping each tag's lowest ``source``.

    Source 0 is a keyword tag, 1 is linked from a keyword tag, and 2 links to a keyword tag.
    """
    seeds = (
        artist_tags.filter(_has_keyword(keyword)).selectExpr("tag AS seed").distinct()
    )
    bidirectional_links = links.selectExpr(
        "stack(2, tag_a, tag_b, 1, tag_b, tag_a, 2) AS (seed, tag, source)"
    )
    return (
        look_up(bidirectional_links, seeds, "seed", "inner")
        .select("tag", "source")
        .union(seeds.selectExpr("seed AS tag", f"{KEYWORD} AS source"))
        .groupBy("tag")
        .agg(expr("min(source) AS source"))
    )


def build_review_sheet(
    artist_tags: DataFrame, overrides: DataFrame, plays: DataFrame, keyword: str
) -> DataFrame:
    """Return statistics for each first-hop tag to help a reviewer keep or exclude it.

    ``keyword_artists`` counts the tag's ``artists`` that also have a keyword tag.
    ``plays_at_stake`` sums the plays of the remaining artists, which count toward the genre only
    through first-hop tags.
    """
    candidates = build_first_hop_vocabulary(get_artist_key_tags(artist_tags), keyword)
    candidates = candidates.filter(~_has_keyword(keyword)).select("tag")
    play_counts = plays.groupBy("artist_name").agg(expr("count(*) AS plays"))
    tags_by_name = artist_tags.select("artist_name", "tag").dropna().distinct()
    tags_by_name = with_match_flag(
        tags_by_name, artist_tags.filter(_has_keyword(keyword)), "artist_name", "sure"
    )
    tag_stats = (
        look_up(tags_by_name, play_counts, "artist_name")
        .groupBy("tag")
        .agg(
            expr("count(*) AS artists"),
            expr("count_if(sure) AS keyword_artists"),
            expr("sum(IF(sure, 0, plays)) AS plays_at_stake"),
        )
    )
    review_sheet = look_up(candidates, tag_stats, "tag").fillna(0)
    return with_match_flag(review_sheet, overrides, "tag", "overridden")


def _has_keyword(keyword: str) -> Column:
    return contains_ignoring_case("tag", keyword)


def _to_vocabulary_rows(df: DataFrame, source: int, active: bool) -> DataFrame:
    return df.selectExpr("tag", f"{source} AS source", f"{active} AS active")
