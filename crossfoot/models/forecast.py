"""Forecast the daily birthday count for each account."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    lit,
    month,
    regr_slope,
    try_divide,
    when,
)

from crossfoot.sources.scratch import checkpoint

# Prior weights, in days, that shrink sparse account and month estimates toward the global mean.
_PRIOR_ACCOUNT_DAYS = 2
_PRIOR_MONTH_DAYS = 20


def forecast_counts(daily_df: DataFrame, start_date: date | None) -> DataFrame:
    """Forecast daily counts from ``start_date`` onward, training only on earlier days.

    The baseline is the account's level times a monthly seasonal factor. Birthdays recur, so a
    fitted fraction of the account's mean residual on the same date in prior years is added.

    Args:
        daily_df: One row per ``account_id`` and ``day`` with its ``total``. Read multiple times.
            Future days may have a null total.
        start_date: The first day to forecast.
    """
    is_past = col("day") < lit(start_date)
    daily_df = daily_df.withColumns(
        {"seen": when(is_past, col("total")), "month": month("day")}
    )
    (global_mean,) = daily_df.agg(coalesce(avg("seen"), lit(0.0))).first()

    month_days = count("seen") + _PRIOR_MONTH_DAYS
    month_mean = (F.sum("seen") + _PRIOR_MONTH_DAYS * global_mean) / month_days
    seasonal_factor = coalesce(try_divide(month_mean, lit(global_mean)), lit(1.0))
    seasonality_df = daily_df.groupBy("month").agg(
        greatest(seasonal_factor, lit(0.0)).alias("season")
    )

    # These window partitions hold at most one row per calendar day.
    account_window = Window.partitionBy("account_id")
    prior_years_window = (
        Window.partitionBy("account_id", "month", dayofmonth("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed_total = coalesce(F.sum("seen").over(account_window), lit(0))
    exposure = F.sum(when(is_past, col("season")).otherwise(0)).over(account_window)
    level = (observed_total + _PRIOR_ACCOUNT_DAYS * global_mean) / (
        exposure + _PRIOR_ACCOUNT_DAYS
    )
    fitted_df = checkpoint(
        daily_df.join(broadcast(seasonality_df), "month")
        .withColumn("usual", level * col("season"))
        .withColumn("surplus", col("seen") - col("usual"))
        .withColumn("echo", avg("surplus").over(prior_years_window))
    )

    (slope,) = fitted_df.agg(regr_slope("surplus", "echo")).first()
    residual_weight = min(max(slope or 0.0, 0.0), 1.0)
    forecast = col("usual") + residual_weight * coalesce("echo", lit(0.0))
    return fitted_df.filter(~is_past).select(
        "account_id",
        "day",
        col("total").alias("actual"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )
