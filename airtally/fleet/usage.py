"""Fleet utilisation by aircraft, model and carrier.

Every job pre-aggregates flights by tail number. This keeps registry joins at fleet size and
limits window partitions to a tail's days or months, even for a placeholder such as ``UNKNOWN``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import HOUR, elapsed_seconds, mean_minutes
from airtally.functions.dates import flight_year, month_label, month_number
from airtally.functions.text import all_present
from airtally.operators.aggregates import (
    aggregate_delays,
    count_by_carrier_and_tail,
    sum_columns,
    usage_by_airline_name,
)
from airtally.operators.filters import DEFAULT_COUNTRY, of_country
from airtally.operators.parsing import (
    filter_valid_times,
    filter_valid_dates,
    nulls_as_empty,
    filter_known_delay,
)
from airtally.operators.ranking import keep_max_per_group, top_per_group, argmax

UNKNOWN_AGE = -1
MAX_AGE = 99


def models_by_total_flights(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
) -> DataFrame:
    """Return each airline's top ``k`` models by total flights across its aircraft of that model.

    Unlike in the aircraft report, flights on a shared tail number are attributed to the airline
    that flew them, and duplicate listings count once.
    """
    usage = usage_by_airline_name(
        count_by_carrier_and_tail(flights), of_country(airlines, country)
    )
    models = aircrafts.filter(all_present("tail_number", "model")).select(
        "tail_number", "model"
    )
    totals = (
        usage.join(models.distinct(), "tail_number")
        .groupBy("airline_name", "model")
        .agg(*sum_columns("flights"), F.count("*").alias("aircraft"))
    )
    share = F.col("flights") / F.sum("flights").over(Window.partitionBy("airline_name"))
    top_models = top_per_group(
        totals.withColumn("share", share),
        ["airline_name"],
        [F.desc("flights"), "model"],
        k,
    )
    return top_models.select(
        "airline_name", "place", "model", "flights", "aircraft", "share"
    )


def delay_by_model_and_age(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Compute mean delay by model and age in the flight year; invalid ages are ``UNKNOWN_AGE``."""
    listings = aircrafts.filter(all_present("tail_number")).select(
        "tail_number", "model", "build_year"
    )
    registry = keep_max_per_group(
        nulls_as_empty(listings), ["tail_number"], ["model", "build_year"]
    )
    build_year = F.when(
        F.col("build_year").rlike(r"^\d{4}\z"), F.col("build_year").try_cast("int")
    )
    age = F.col("flight_year") - build_year
    age_years = (
        F.when(age.between(0, MAX_AGE), age).otherwise(UNKNOWN_AGE).alias("age_years")
    )
    return (
        aggregate_delays(
            filter_known_delay(filter_valid_dates(flights)),
            "tail_number",
            flight_year(),
        )
        .join(registry, "tail_number")
        .groupBy("model", age_years)
        .agg(
            *sum_columns("flights"),
            F.count_distinct("tail_number").alias("aircraft"),
            mean_minutes(F.sum("delay_s"), F.sum("flights")).alias("avg_delay_minutes"),
        )
    )


def monthly_utilisation(flights: DataFrame) -> DataFrame:
    """Compute flights, flying days, block hours and cumulative block hours per tail and month."""
    valid_flights = filter_valid_times(
        filter_valid_dates(flights.filter(all_present("tail_number"))),
        ["actual_dep", "actual_arr"],
    )
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("flight_day")
    )
    monthly = valid_flights.groupBy("tail_number", month_number().alias("month")).agg(
        F.count("*").alias("flights"),
        F.bit_count(F.bit_or(day_bit)).alias("flying_days"),
        F.sum(elapsed_seconds("actual_dep_s", "actual_arr_s")).alias("block_s"),
    )
    cumulative_window = Window.partitionBy("tail_number").orderBy("month")
    return monthly.select(
        "tail_number",
        month_label(F.col("month")).alias("flight_month"),
        "flights",
        "flying_days",
        (F.col("block_s") / HOUR).alias("block_hours"),
        (F.sum("block_s").over(cumulative_window) / HOUR).alias("total_block_hours"),
    )


def operator_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tail's operating carrier; ``valid_to`` is exclusive.

    Each day is assigned to the carrier with the most flights on that tail. Idle days do not end
    a period, and the latest period has a null ``valid_to``.
    """
    daily_operators = (
        filter_valid_dates(flights.filter(all_present("tail_number", "carrier_code")))
        .groupBy("tail_number", "flight_day", "carrier_code")
        .count()
        .repartition("tail_number")
        .groupBy("tail_number", "flight_day")
        .agg(argmax("carrier_code", "count").alias("carrier_code"))
    )
    tail_window = Window.partitionBy("tail_number").orderBy("flight_day")
    carrier_changed = ~F.col("carrier_code").eqNullSafe(
        F.lag("carrier_code").over(tail_window)
    )
    periods = (
        daily_operators.withColumn(
            "handover", F.when(carrier_changed, F.col("flight_day"))
        )
        .withColumn("valid_from", F.max("handover").over(tail_window))
        .groupBy("tail_number", "valid_from", "carrier_code")
        .agg(F.count("*").alias("flying_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("tail_number").orderBy("valid_from")
    )
    return periods.select(
        "tail_number",
        "valid_from",
        valid_to.alias("valid_to"),
        "carrier_code",
        "flying_days",
    )
