"""Tests for the command-line interface."""

import pytest

from placewise import cli
from placewise.queries.source import Source
from tests.comparison import assert_meets_specification


def run_command(spark, *arguments):
    handler, options = cli.parse_command_line([str(argument) for argument in arguments])
    return handler(spark, **options)


def test_query_command_writes_parquet_output(spark, odd_source, tmp_path):
    run_command(
        spark,
        "query",
        "user_channel_sets",
        "--folder",
        odd_source,
        "--output",
        tmp_path / "sets",
    )
    assert_meets_specification(
        spark.read.parquet(str(tmp_path / "sets")), odd_source, "user_channel_sets"
    )


def test_stream_command_with_history(spark, odd_source, tmp_path):
    source = Source(spark, odd_source)
    command = [
        "stream",
        "city-changes",
        "--source",
        source.deliveries_path,
        "--output",
        tmp_path / "job",
    ]
    with pytest.raises(ValueError, match="needs the city file"):
        run_command(spark, *command)
    city_changes_df = run_command(
        spark, *command, "--cities", source.city_file, "--history", source.events_path
    )
    assert_meets_specification(city_changes_df, odd_source, "stream_city_changes")


@pytest.mark.parametrize(
    "line",
    [
        "",
        "query unknown --folder data",
        "refresh-marts --events a --cities b --output c",
        "publish-user-mart --events a --cities b --output c --fallback unknown",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse_command_line(line.split())
