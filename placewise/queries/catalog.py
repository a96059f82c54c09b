"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placewise.queries import (
    friends,
    lake,
    marts,
    network,
    predictions,
    stages,
    streams,
    users,
    zones,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        marts,
        lake,
        users,
        zones,
        friends,
        network,
        streams,
        predictions,
        stages,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
