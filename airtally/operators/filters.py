"""Row filters for the reports. They test raw columns to allow Parquet predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import all_present
from airtally.sources.layouts import CLOCKS

# Default year and country for the reports.
DEFAULT_YEAR = "1994"
DEFAULT_COUNTRY = "United States"


def filter_by_year(flights: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Keep flights whose date contains ``year``. A substring match handles every source format."""
    return flights.filter(F.col("flight_date").contains(year))


def drop_cancelled(flights: DataFrame) -> DataFrame:
    """Drop cancelled flights, identified by a missing actual departure time."""
    return flights.filter(all_present("actual_dep"))


def drop_missing_times(flights: DataFrame) -> DataFrame:
    """Keep flights with all four time fields populated, whether or not they can be parsed."""
    return flights.filter(all_present(*CLOCKS))


def drop_invalid_routes(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin and destination are both present and differ."""
    endpoints_differ = F.col("origin") != F.col("destination")
    return flights.filter(all_present("origin", "destination") & endpoints_differ)


def of_country(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Keep airline or report rows that match ``country`` exactly."""
    return df.filter(F.col("country") == country)
