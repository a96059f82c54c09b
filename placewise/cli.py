"""Command-line interface. Each subcommand maps to a function, with options generated from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs import (
    cities,
    deliveries,
    friend_updates,
    landing,
    marts,
    quality,
    refresh,
    restatement,
    retention,
    rezone,
)
from placewise.queries.catalog import QUERIES
from placewise.session import build_session
from placewise.sources.events import read_events
from placewise.sources.tables import Table
from placewise.streaming.announcements import FriendAnnouncements
from placewise.streaming.counts import DailyClosing, HourlyZoneActivity
from placewise.streaming.layer import LiveGeoEvents
from placewise.streaming.messages import MessageReactions, UniqueMessages
from placewise.streaming.positions import CityChanges, LastLocations
from placewise.streaming.sessions import UserSessions

_BASIC_STREAMS = {
    "unique-messages": UniqueMessages,
    "user-sessions": UserSessions,
    "message-reactions": MessageReactions,
}
_ZONE_STREAMS = {
    "geo-events": LiveGeoEvents,
    "zone-activity": HourlyZoneActivity,
    "late-events": DailyClosing,
    "last-location": LastLocations,
}
_STREAMS_WITH_HISTORY = {
    "city-changes": CityChanges,
    "friend-recommendations": FriendAnnouncements,
}
_STREAMS = _BASIC_STREAMS | _ZONE_STREAMS | _STREAMS_WITH_HISTORY


def query(
    spark: SparkSession, name: str, folder: str, output_path: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of source tables, optionally saving the result."""
    result = QUERIES[name](spark, folder)
    return (
        result
        if output_path is None
        else Table(spark, output_path, result.schema).replace(result)
    )


def stream(
    spark: SparkSession,
    name: str,
    source_path: str,
    output_path: str,
    cities_path: str | None = None,
    timezones_path: str | None = None,
    history_path: str | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run a streaming job on a trigger interval or, if none is given, until all available data is processed."""
    if name in _BASIC_STREAMS:
        job = _STREAMS[name](spark, output_path)
    elif cities_path is None:
        raise ValueError(f"the {name} stream needs the city file")
    else:
        job = _STREAMS[name](
            spark, output_path, cities.load_zones(spark, cities_path, timezones_path)
        )
    if name in _STREAMS_WITH_HISTORY and history_path is not None:
        job.load_history(read_events(spark, history_path))
    job.start(source_path, interval, max_files).awaitTermination()
    return job.result()


COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    refresh.refresh_marts,
    marts.publish_geo_events,
    marts.publish_user_mart,
    marts.publish_zone_mart,
    marts.publish_friend_recommendations,
    marts.publish_user_snapshots,
    marts.publish_sender_sketches,
    deliveries.merge_geo_events,
    deliveries.upsert_user_mart,
    deliveries.update_zone_mart,
    friend_updates.update_friend_mart,
    cities.publish_cities,
    cities.merge_city_revision,
    rezone.rezone_geo_events,
    restatement.restate_marts,
    retention.erase_dormant_users,
    quality.validate_events,
    quality.reconcile_geo_events,
    landing.land_events,
    landing.sample_events,
    landing.sample_users,
    query,
    stream,
)
_NAME_CHOICES = {query: QUERIES, stream: _STREAMS}


def parse_command_line(
    argv: Sequence[str] | None = None,
) -> tuple[Callable[..., DataFrame], dict]:
    """Parse the command line and return the selected function and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="placewise", description="Geo-analytics over social network events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.name == "name":
                subparser.add_argument(
                    "name",
                    choices=list(_NAME_CHOICES[function]),
                    metavar="NAME",
                    help="%(choices)s",
                )
            else:
                _add_option(subparser, parameter)
    options = vars(parser.parse_args(argv))
    return options.pop("function"), options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    function, options = parse_command_line(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placewise").setLevel(logging.INFO)
    function(build_session(f"placewise {function.__name__}"), **options).show(
        truncate=False
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter, e.g. ``--events`` for ``events_path`` or ``--radius-km`` for ``radius_km``."""
    flag = "--" + parameter.name.removesuffix("_path").replace("_", "-")
    param_type = parameter.annotation
    type_args = typing.get_args(parameter.annotation)
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(param_type) is typing.Literal:
        kwargs = {"choices": type_args}
    else:
        param_type = type_args[0] if type_args else param_type
        kwargs = {
            "type": (
                param_type.fromisoformat
                if param_type in (date, datetime)
                else param_type
            )
        }
    if parameter.default is parameter.empty:
        parser.add_argument(flag, dest=parameter.name, required=True, **kwargs)
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, dest=parameter.name, **kwargs)
