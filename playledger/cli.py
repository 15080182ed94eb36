"""Command-line interface: ``playledger job|stream|query NAME --option value``.

Each command wraps a function. Its options are generated from the function's parameters, and its
help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import (
    dashboards,
    exports,
    genres,
    history,
    indexing,
    metadata,
    models,
    panels,
    setup,
    sync,
)
from playledger.plans.catalog import all_queries
from playledger.session import build_session
from playledger.sources.quarantine import read_quarantine
from playledger.streaming import loading, totals, transitions
from playledger.streaming.runtime import StreamOptions

JOBS = (
    setup.create_store,
    setup.retire_superseded,
    history.init_history,
    history.update_history,
    history.dedupe_history,
    history.rewind_history,
    history.backfill_artist_ids,
    history.audit_polls,
    history.read_refetch_list,
    metadata.refresh_artists,
    metadata.refresh_tracks,
    metadata.ingest_artists,
    metadata.ingest_similar_tags,
    metadata.ingest_artist_top_tracks,
    metadata.build_albums,
    metadata.validate_feeds,
    sync.sync,
    genres.build_vocabulary,
    genres.correct_vocabulary,
    genres.label_artists,
    genres.rebuild_genre,
    exports.export_play_log,
    exports.export_enriched_log,
    exports.export_lookup,
    indexing.receive_log,
    indexing.index_play_log,
    indexing.index_enriched_log,
    indexing.accept_lines,
    indexing.search_lines,
    dashboards.genre_dashboard,
    dashboards.artist_dashboard,
    dashboards.year_dashboard,
    panels.listener_dashboards,
    panels.index_dashboards,
    panels.refresh_index_dashboards,
    panels.read_listener_panels,
    panels.read_index_panels,
    models.summarise_reach,
    models.period_reach,
    models.range_reach,
    models.train_label_model,
    models.score_artists,
    read_quarantine,
)

STREAMS = (
    loading.stream_plays,
    loading.stream_enriched_log,
    loading.stream_dedupe,
    loading.stream_enrich,
    loading.stream_unresearched_artists,
    totals.stream_monthly,
    totals.stream_track_totals,
    totals.stream_genre_share,
    transitions.stream_transitions,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a new session unless ``spark`` is provided."""
    kwargs = vars(build_parser().parse_args(argv))
    function = kwargs.pop("function")
    save_to = kwargs.pop("save_to", None)
    spark = spark or build_session(f"playledger {function.__name__}")
    if function in STREAMS:
        options = {
            field.name: kwargs.pop(field.name) for field in fields(StreamOptions)
        }
        function(spark, options=StreamOptions(**options), **kwargs).awaitTermination()
        return
    result = function(spark, **kwargs)
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playledger", description="Listening-history analytics."
    )
    groups = parser.add_subparsers(required=True)
    for name, summary, functions in (
        ("job", "run a batch job on a store", JOBS),
        ("stream", "keep a table current as files arrive", STREAMS),
        ("query", "answer a question without changing any table", all_queries()),
    ):
        group = groups.add_parser(name, help=summary)
        subparsers = group.add_subparsers(required=True, metavar="NAME")
        for function in functions:
            _add_subcommand(subparsers, function)
    return parser


def _add_subcommand(subparsers: Any, function: Callable[..., Any]) -> None:
    docstring = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        function.__name__, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    _add_options(parser, function)
    if typing.get_type_hints(function)["return"] is DataFrame:
        parser.add_argument(
            "--save-to", help="write the whole result to this new Parquet folder"
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        option = f"--{name.replace('_', '-')}"
        if param_type is StreamOptions:
            _add_options(parser, StreamOptions)
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        elif param_type == list[int]:
            parser.add_argument(option, type=int, nargs="+")
        elif param_type is not SparkSession:
            # Always require --artist: its default is only an example, not a useful fallback.
            required = parameter.default is parameter.empty or name == "artist"
            parser.add_argument(
                option,
                type=_instant if param_type is datetime else param_type,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
