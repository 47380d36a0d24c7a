"""On-time performance per carrier."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    wrap_clock_difference,
    arrival_difference,
    departure_difference,
    mean_minutes,
    to_minutes,
    total_delay,
)
from airtally.functions.dates import (
    flight_year,
    month_label,
    month_number,
    year_of_month,
)
from airtally.functions.text import all_present, any_missing, or_empty
from airtally.operators.aggregates import (
    avg_delay_minutes,
    aggregate_delays,
    exact_percentiles,
)
from airtally.operators.filters import (
    DEFAULT_YEAR,
    DEFAULT_COUNTRY,
    filter_by_year,
    of_country,
)
from airtally.operators.joins import deduplicate_airlines
from airtally.operators.parsing import (
    filter_valid_times,
    filter_valid_dates,
    filter_known_delay,
    with_delay,
)
from airtally.operators.ranking import top_per_group


def corrected_delay() -> Column:
    """Return a flight's delay in seconds, corrected for midnight rollover."""
    departure = departure_difference()
    arrival = arrival_difference()
    return total_delay(wrap_clock_difference(departure), wrap_clock_difference(arrival))


def carrier_scorecard(
    flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return yearly flights, cancellations, diversions and punctuality for a country's carriers."""
    yearly_totals = (
        with_delay(filter_valid_dates(flights))
        .groupBy(or_empty("carrier_code"), flight_year())
        .agg(
            F.count("*").alias("flights"),
            F.count_if(any_missing("actual_dep")).alias("cancelled"),
            F.count_if(all_present("actual_dep") & any_missing("actual_arr")).alias(
                "diverted"
            ),
            F.count("delay_s").alias("timed_flights"),
            F.count_if(F.col("delay_s") == 0).alias("punctual_flights"),
            F.sum("delay_s").alias("delay_s"),
        )
    )
    return yearly_totals.join(
        deduplicate_airlines(of_country(airlines, country)), "carrier_code"
    ).select(
        "carrier_code",
        "flight_year",
        "airline_name",
        "flights",
        "cancelled",
        "diverted",
        "timed_flights",
        "punctual_flights",
        avg_delay_minutes(),
    )


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Return monthly mean delay per carrier with prior-month, prior-year and year-to-date means."""
    month = F.col("month")
    monthly_totals = aggregate_delays(
        filter_known_delay(filter_valid_dates(flights)),
        or_empty("carrier_code"),
        month_number().alias("month"),
    )
    carrier_window = Window.partitionBy("carrier_code").orderBy(month)
    ytd_window = Window.partitionBy("carrier_code", year_of_month(month)).orderBy(month)

    def mean_delay_over(window: WindowSpec) -> Column:
        return mean_minutes(
            F.sum("delay_s").over(window), F.sum("flights").over(window)
        )

    return monthly_totals.select(
        "carrier_code",
        month_label(month).alias("flight_month"),
        "flights",
        avg_delay_minutes(),
        mean_delay_over(carrier_window.rangeBetween(-1, -1)).alias(
            "previous_month_minutes"
        ),
        mean_delay_over(carrier_window.rangeBetween(-12, -12)).alias(
            "previous_year_minutes"
        ),
        mean_delay_over(ytd_window).alias("year_to_date_minutes"),
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum delay per carrier and year."""
    delays = filter_known_delay(filter_valid_dates(flights)).select(
        or_empty("carrier_code"), flight_year(), "delay_s"
    )
    keys = ["carrier_code", "flight_year"]
    return exact_percentiles(delays, keys, "delay_s", [50, 90, 99, 100]).select(
        *keys,
        F.col("observations").alias("flights"),
        *(
            to_minutes(F.col(name)).alias(f"{name}_minutes")
            for name in ("p50", "p90", "p99")
        ),
        to_minutes(F.col("p100")).alias("max_minutes"),
    )


def most_delayed_flights(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` flights by ``corrected_delay`` for each carrier and year."""
    keys = ["carrier_code", "flight_year"]
    flight_cols = ["flight_id", "flight_day", "origin", "destination"]
    delays = filter_valid_times(filter_valid_dates(flights)).select(
        or_empty("carrier_code"),
        flight_year(),
        "flight_id",
        "flight_day",
        or_empty("origin"),
        or_empty("destination"),
        to_minutes(corrected_delay()).alias("delay_minutes"),
    )
    top_delays = top_per_group(delays, keys, [F.desc("delay_minutes"), *flight_cols], k)
    return top_delays.select(*keys, "place", *flight_cols, "delay_minutes")


def compare_midnight_correction(
    flights: DataFrame,
    airlines: DataFrame,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Compare the delay report's mean per carrier with the mean of ``corrected_delay``."""
    departure = departure_difference()
    arrival = arrival_difference()
    has_rollover = (wrap_clock_difference(departure) != departure) | (
        wrap_clock_difference(arrival) != arrival
    )
    count = F.count("*")
    mean_delays = (
        filter_known_delay(filter_by_year(flights, year))
        .groupBy(or_empty("carrier_code"))
        .agg(
            count.alias("flights"),
            F.count_if(has_rollover).alias("shifted_flights"),
            mean_minutes(F.sum("delay_s"), count).alias("plain_avg_minutes"),
            mean_minutes(F.sum(corrected_delay()), count).alias(
                "corrected_avg_minutes"
            ),
        )
    )
    carrier_codes = of_country(airlines, country).select(or_empty("carrier_code"))
    return mean_delays.join(carrier_codes, "carrier_code", "left_semi")
