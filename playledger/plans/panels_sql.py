"""DuckDB SQL for dashboard panels per ``owner``, built from plays with month, label and duration."""

from playledger.plans.charts_sql import METALNESS
from playledger.plans.inputs_sql import (
    HOURS,
    IS_DEFAULT_ARTIST,
    PLAY_ORDER,
    month_spine_sql,
)

_LATEST_DURATION = "first(duration ORDER BY time_utc DESC, duration DESC) FILTER (duration IS NOT NULL)"
_FORMATTED_DURATION = f"""CASE WHEN {_LATEST_DURATION} >= 0
                   THEN printf('%d:%02d', {_LATEST_DURATION} // 60000, {_LATEST_DURATION} // 1000 % 60) END"""
_ARTIST_COUNT = "count(DISTINCT artist_mbid)"


def _chart_sql(panel: str, relation: str, agg_expr: str, item_expr: str = "''") -> str:
    return f"""
        SELECT owner, '{panel}', month, item, ({agg_expr})::DOUBLE, NULL, NULL
        FROM (SELECT chart AS owner, month FROM {month_spine_sql(relation, "owner")})
        JOIN (SELECT DISTINCT owner, {item_expr} AS item FROM {relation}) USING (owner)
        LEFT JOIN (SELECT *, {item_expr} AS item FROM {relation}) USING (owner, month, item)
        GROUP BY owner, month, item"""


def _monthly_share_sql(agg_expr: str) -> str:
    return f"100 * {agg_expr} / nullif(sum({agg_expr}) OVER (PARTITION BY owner, month), 0)"


def _ranking_sql(
    panel: str,
    relation: str,
    item_expr: str,
    period_expr: str = "'all'",
    detail: str = "NULL",
) -> str:
    sort_expr, agg_expr = (
        ("sum(duration)", HOURS) if panel.endswith("hours") else ("count(*)",) * 2
    )
    return f"""
        SELECT owner, '{panel}', period, {item_expr}, ({agg_expr})::DOUBLE, {detail},
               row_number() OVER (PARTITION BY owner, period
                                  ORDER BY {sort_expr} DESC NULLS LAST, {item_expr})
        FROM (SELECT *, {period_expr} AS period FROM {relation})
        WHERE {item_expr} IS NOT NULL GROUP BY owner, period, {item_expr}"""


def all_panels_sql(owner_alias: str, plays: str, events: str | None = None) -> str:
    """Union all panels. If given, ``events`` feeds the monthly top tracks and two extra panels."""
    label_expr = "is_metal::VARCHAR"
    panel_queries = [
        _chart_sql("artist_plays_monthly", "own", "count(time_utc)"),
        _chart_sql("artist_hours_monthly", "own", HOURS),
        _ranking_sql(
            "top_tracks_by_plays", "own", "track_name", detail=_FORMATTED_DURATION
        ),
        _ranking_sql(
            "top_tracks_by_hours", "own", "track_name", detail=_FORMATTED_DURATION
        ),
        _ranking_sql("previous_artists", "own WHERE earlier <> artist_name", "earlier"),
        _ranking_sql("next_artists", "own WHERE later <> artist_name", "later"),
        _chart_sql("artists_by_label_monthly", "labelled", _ARTIST_COUNT, label_expr),
        _chart_sql(
            "artist_share_monthly",
            "labelled",
            _monthly_share_sql(_ARTIST_COUNT),
            label_expr,
        ),
        _chart_sql("hours_by_label_monthly", "labelled", HOURS, label_expr),
        _chart_sql(
            "duration_share_monthly",
            "labelled",
            _monthly_share_sql("sum(duration)"),
            label_expr,
        ),
        "SELECT DISTINCT owner, 'listening_years', left(month, 4), '', NULL, NULL, NULL FROM facts",
        _ranking_sql("top_artists_by_plays", "facts", "artist_name", "left(month, 4)"),
        _ranking_sql("top_artists_by_hours", "facts", "artist_name", "left(month, 4)"),
        f"""SELECT owner, 'top_track_monthly', month, track_name, NULL, artist_name, NULL
            FROM {events or "facts"} WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
            GROUP BY owner, month, track_name, artist_name
            QUALIFY 1 = row_number() OVER (PARTITION BY owner, month
                                           ORDER BY count(*) DESC, track_name, artist_name)""",
    ]
    if events:
        panel_queries.append(_chart_sql("plays_monthly", events, "count(time_utc)"))
        panel_queries.append(
            _chart_sql(
                "genre_share_monthly", events, METALNESS.removesuffix("AS metalness")
            )
        )
    return f"""
        WITH facts AS {plays},
        labelled AS (FROM facts WHERE is_metal IS NOT NULL),
        own AS (
            SELECT *, lag(artist_name) OVER w AS earlier, lead(artist_name) OVER w AS later
            FROM facts WINDOW w AS (PARTITION BY owner, user_id ORDER BY {PLAY_ORDER})
            QUALIFY {IS_DEFAULT_ARTIST})
        FROM ({" UNION ALL ".join(f"({query})" for query in panel_queries)})
             AS panels({owner_alias}, panel, period, item, amount, detail, position)"""
