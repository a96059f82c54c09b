"""City CSV I/O and the city time zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays

from placewise.sources import schemas

# The city CSV is semicolon-delimited, with a header row and double-quoted fields where needed.
_CITY_CSV_OPTIONS = {"sep": ";", "header": "true", "escape": '"'}

# IANA time zone of each Australian city, used when no time zone table is provided.
AUSTRALIAN_TIMEZONES = {
    "Adelaide": "Australia/Adelaide",
    "Ballarat": "Australia/Sydney",
    "Bendigo": "Australia/Sydney",
    "Brisbane": "Australia/Brisbane",
    "Cairns": "Australia/Brisbane",
    "Canberra": "Australia/Sydney",
    "Geelong": "Australia/Sydney",
    "Gold Coast": "Australia/Brisbane",
    "Hobart": "Australia/Sydney",
    "Ipswich": "Australia/Brisbane",
    "Launceston": "Australia/Sydney",
    "Mackay": "Australia/Brisbane",
    "Maitland": "Australia/Sydney",
    "Melbourne": "Australia/Sydney",
    "Newcastle": "Australia/Sydney",
    "Perth": "Australia/Perth",
    "Rockhampton": "Australia/Brisbane",
    "Sydney": "Australia/Sydney",
    "Toowoomba": "Australia/Brisbane",
    "Townsville": "Australia/Brisbane",
    "Wollongong": "Australia/Sydney",
}


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id;city;lat;lng``. The coordinates stay text, as they use a decimal comma."""
    cities_df = (
        spark.read.schema(schemas.CITY_LIST)
        .options(**_CITY_CSV_OPTIONS)
        .csv(path, multiLine=True)
    )
    return cities_df.fillna({"city": ""})


def write_city_file(cities_df: DataFrame, path: str) -> str:
    """Write a city list to a new path in the city CSV format, preserving leading and trailing whitespace."""
    writer = cities_df.toDF(*schemas.CITY_LIST.names).write.options(**_CITY_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def read_timezones(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a Parquet table of ``city`` and ``timezone``, defaulting to the Australian cities if no path is given."""
    if path is not None:
        return spark.read.schema(schemas.CITY_TIMEZONES).parquet(path)
    timezone_map = map_from_arrays(
        lit(list(AUSTRALIAN_TIMEZONES)), lit(list(AUSTRALIAN_TIMEZONES.values()))
    )
    return spark.tvf.explode(timezone_map).toDF(*schemas.CITY_TIMEZONES.names)
