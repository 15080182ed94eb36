"""DuckDB reference SQL for the heavy hitters query, whose result is exact."""

from playledger.plans.inputs_sql import MONTH

APPROX_HEAVY_TRACKS = f"""
    SELECT {MONTH} AS month, artist_name, track_name, count(*) AS plays FROM plays
    WHERE time_utc IS NOT NULL AND artist_name IS NOT NULL AND track_name IS NOT NULL
    GROUP BY month, artist_name, track_name
    QUALIFY 500 * count(*) >= sum(count(*)) OVER (PARTITION BY month)"""
