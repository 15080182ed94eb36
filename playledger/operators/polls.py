"""Detecting polls with missing or bad pages.

A poll fetches a listener's pages starting from page 1. If one is lost while a newer one arrives,
the high-water mark advances past its plays, and incremental loads never request them again.

Spark estimates the size of anything derived from pages by their compressed file size, so millions
of plays look like a few megabytes. Every join here has a sort-merge hint to prevent a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from playledger.operators.joins import look_up
from playledger.operators.ranking import with_position
from playledger.session import materialize

_STRETCH_ROWS = 1 << 16


def audit_polls(
    pages: DataFrame, plays: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Count the ``pages``, ``bad_pages``, ``missing_pages`` and ``plays`` of each poll.

    ``pages`` must be deduplicated and have an ``is_bad`` flag, ``plays`` reference them by
    ``page_id``, and ``high_water_marks`` come from the stored history. A new poll starts whenever
    the page number does not increase. For a poll with bad or missing pages, ``refetch_from`` is
    the latest timestamp known before that poll, or 0 if there is none.
    """
    ordered_pages = with_position(pages, ["user_id", "fetched_at", "page_id"])
    previous_pages = ordered_pages.selectExpr(
        "user_id", "position + 1 AS position", "page_no AS page_before"
    )
    poll_start = expr("IF(page_no > page_before, NULL, struct(position, page_id))")
    pages_with_previous = ordered_pages.join(
        previous_pages.hint("merge"), ["user_id", "position"], "left"
    )
    pages_with_poll = materialize(
        _with_running_max(pages_with_previous.withColumn("poll", poll_start), "poll")
    )

    play_stats = (
        plays.filter("time_utc IS NOT NULL")
        .distinct()
        .join(pages_with_poll.select("page_id", "poll").hint("merge"), "page_id")
        .drop("page_id")
        .distinct()
        .groupBy("poll")
        .agg(expr("count(*) AS plays"), expr("max(time_utc) AS newest"))
    )
    page_stats = pages_with_poll.groupBy("poll", "user_id").agg(
        expr("count(*) AS pages"),
        expr("count_if(is_bad) AS bad_pages"),
        expr("greatest(max(page_no), 0) - count_if(page_no > 0) AS missing_pages"),
    )
    polls = page_stats.join(play_stats.hint("merge"), "poll", "left").select(
        "*", "poll.position"
    )
    polls_with_prior_max = _with_running_max(
        materialize(polls), "newest", including_own=False
    )
    return look_up(
        polls_with_prior_max, high_water_marks.hint("merge"), "user_id"
    ).selectExpr(
        *("poll.page_id AS poll_id", "user_id", "pages", "bad_pages", "missing_pages"),
        "coalesce(plays, 0) AS plays",
        "IF(bad_pages + missing_pages > 0, coalesce(greatest(mark, newest), 0), NULL) refetch_from",
    )


def _with_running_max(
    df: DataFrame, column: str, including_own: bool = True
) -> DataFrame:
    """Replace ``column`` with its running maximum per listener, ordered by ``position``.

    Rows are processed in chunks, so that no single task has to hold all of a listener's rows.
    """
    chunk_keys = ["user_id", "stretch"]
    chunked = df.withColumn("stretch", expr(f"position div {_STRETCH_ROWS}"))
    listener_window = Window.partitionBy("user_id").orderBy("stretch")
    prior_chunks_max = F.max(column).over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_maxima = chunked.groupBy(*chunk_keys).agg(F.max(column).alias(column))
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("position")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, 0 if including_own else -1
    )
    return (
        chunked.join(
            chunk_maxima.select(*chunk_keys, prior_chunks_max.alias("carry")).hint(
                "merge"
            ),
            chunk_keys,
        )
        .withColumn(column, greatest("carry", F.max(column).over(running_window)))
        .select(*df.columns)
    )
