"""Birthday greeting metrics: wish boxes on stored pages, posted greetings and count log trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from crossfoot.functions.html import count_elements

# Matches the HTML text box used to post a birthday greeting to one friend.
WISH_BOX_SELECTOR = {
    "tag": "textarea",
    "attribute": "title",
    "phrase": "Write a birthday wish on",
}

ACCOUNT_DAY_KEY = ["account_id", "day"]

_GRAINS = ("day", "month", "year")


def count_wish_boxes(pages: DataFrame) -> DataFrame:
    """Return each page with its ``wish_boxes`` count."""
    box_count = count_elements(col("html"), **WISH_BOX_SELECTOR).alias("wish_boxes")
    return pages.select("page_id", "account_id", "fetched_at", box_count)


def filter_delivered_posts(posts: DataFrame) -> DataFrame:
    """Filter to delivered posts and add a ``day`` column. Duplicate deliveries are not removed."""
    delivered_df = posts.filter(
        (col("outcome") == "posted") & col("posted_at").isNotNull()
    )
    return delivered_df.withColumn("day", to_date("posted_at"))


def count_greetings(posts: DataFrame) -> DataFrame:
    """Count distinct delivered posts and distinct friends greeted per account and day."""
    return (
        filter_delivered_posts(posts)
        .select("post_id", *ACCOUNT_DAY_KEY, "friend_id")
        .distinct()
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("greetings"), count_distinct("friend_id").alias("friends")
        )
    )


def find_shortfalls(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the account-days whose greeting count differs from the maximum wish boxes per page."""
    offered_df = (
        count_wish_boxes(pages)
        .groupBy("account_id", to_date("fetched_at").alias("day"))
        .agg(count("*").alias("pages"), F.max("wish_boxes").alias("offered"))
    )
    return (
        offered_df.join(count_greetings(posts).drop("friends"), ACCOUNT_DAY_KEY, "full")
        .fillna(0, ["pages", "offered", "greetings"])
        .withColumn("shortfall", col("offered") - col("greetings"))
        .filter(col("shortfall") != 0)
    )


def compute_daily_totals(count_log: DataFrame) -> DataFrame:
    """Aggregate the count log per account and day into a ``total`` and a number of ``runs``."""
    return count_log.groupBy("account_id", to_date("bday").alias("day")).agg(
        F.sum("tcount").alias("total"), count("*").alias("runs")
    )


def compute_totals_by_period(count_log: DataFrame) -> DataFrame:
    """Roll up the count log across all accounts by day, month and year."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            (col("day") if grain == "day" else trunc("day", grain)).alias(
                "period_start"
            ),
        )
        for grain in _GRAINS
    ]
    return (
        compute_daily_totals(count_log)
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("total").alias("total"),
            F.sum("runs").alias("runs"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def compute_moving_trend(count_log: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per account with 7-day mean, YTD and prior-year values.

    The log is aggregated first, so the windows process one row per day regardless of log volume.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    year_window = Window.partitionBy("account_id", year("day")).orderBy("day")
    fill_until = coalesce(date_sub(lead("day").over(account_window), 1), "day")
    series_df = (
        compute_daily_totals(count_log)
        .withColumn("until", fill_until)
        .select(
            "account_id",
            "total",
            posexplode(sequence("day", "until")).alias("gap", "day"),
        )
        .selectExpr(
            "account_id", "day", "gap = 0 AS logged", "IF(gap = 0, total, 0) AS total"
        )
    )
    spans_leap_day = datediff("day", add_months("day", -12)) == 366
    return series_df.withColumns(
        {
            "mean_7d": avg("total").over(account_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum("total").over(year_window),
            "year_ago": when(
                spans_leap_day, lag("total", 366).over(account_window)
            ).otherwise(lag("total", 365).over(account_window)),
        }
    )
