"""Forecast each airport's monthly departures for a year.

Monthly counts for a single airport are noisy, so seasonality and growth are estimated across the
whole network. The network forecast is then allocated to airports by their share of departures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import month_label, month_number, year_of_month
from airtally.functions.text import all_present
from airtally.operators.filters import drop_cancelled
from airtally.operators.parsing import filter_valid_dates
from airtally.workspace import materialize

FORECAST_YEAR = 1995

# Cap on the year-over-year growth factor, since larger changes are unlikely to recur.
_MAX_GROWTH = 1.25


def forecast_departures(flights: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return forecast and actual monthly departures for every origin seen before ``year``."""
    monthly_counts = materialize(
        filter_valid_dates(drop_cancelled(flights.filter(all_present("origin"))))
        .groupBy("origin", month_number().alias("month"))
        .agg(F.count("*").alias("departures"))
    )
    history = monthly_counts.filter(year_of_month(F.col("month")) < year)
    last_year = history.agg(F.max(year_of_month(F.col("month")))).first()[0] or year - 1
    network_forecast = _forecast_network_totals(history, last_year)
    forecasts = _shares(history, last_year).select(
        "origin",
        "share",
        F.posexplode(F.lit(network_forecast)).alias("index", "network"),
    )
    return (
        forecasts.withColumn("month", year * 12 + F.col("index"))
        .join(monthly_counts, ["origin", "month"], "left")
        .select(
            "origin",
            month_label(F.col("month")).alias("flight_month"),
            F.coalesce("departures", F.lit(0)).alias("departures"),
            (F.col("share") * F.col("network")).alias("forecast"),
        )
    )


def _sum_departures_in_year(year: int) -> Column:
    return F.sum(
        F.when(year_of_month(F.col("month")) == year, F.col("departures")).otherwise(0)
    )


def _forecast_network_totals(history: DataFrame, last_year: int) -> list[float]:
    """Forecast 12 monthly totals as a growth-adjusted, volume-weighted mean of the last 2 years."""
    totals = history.groupBy(F.col("month") % 12).agg(
        _sum_departures_in_year(last_year), _sum_departures_in_year(last_year - 1)
    )
    by_month = {
        month: (last, prior) for month, last, prior in totals.collect() if last or prior
    }
    paired = [(last, prior) for last, prior in by_month.values() if last and prior]
    growth = (
        sum(last for last, _ in paired) / sum(prior for _, prior in paired)
        if paired
        else 1.0
    )
    growth = min(max(growth, 1 / _MAX_GROWTH), _MAX_GROWTH)
    forecasts = {
        month: growth * (last * last + growth * prior * prior) / (last + prior)
        for month, (last, prior) in by_month.items()
    }
    mean_forecast = sum(forecasts.values()) / len(forecasts) if forecasts else 0.0
    return [forecasts.get(month, mean_forecast) for month in range(12)]


def _shares(history: DataFrame, last_year: int) -> DataFrame:
    """Estimate each origin's share of departures by blending its all-time and last-year shares.

    The last year gets more weight the more its deviation from the expected count exceeds Poisson
    noise.
    """
    counts = [
        F.sum("departures").alias("ever"),
        _sum_departures_in_year(last_year).alias("recent"),
    ]
    all_time_total, last_year_total = (
        total or 1 for total in history.agg(*counts).first()
    )
    expected = F.col("ever") / all_time_total * last_year_total
    residual = F.col("recent") - expected
    weight = residual**2 / (residual**2 + 2 * expected)
    share = (expected + weight * residual) / last_year_total
    return history.groupBy("origin").agg(*counts).select("origin", share.alias("share"))
