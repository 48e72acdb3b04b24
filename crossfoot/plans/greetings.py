"""Jobs that count birthdays and greetings, maintain the count history and compute trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from crossfoot.operators import greetings
from crossfoot.operators.greetings import ACCOUNT_DAY_KEY
from crossfoot.sources.scratch import materialize
from crossfoot.sources.store import Store
from crossfoot.sources.tables import read_table

COUNT_LOG = "count_log"
COUNTED_PAGES = "counted_pages"
DAILY_HISTORY = "daily_history"


def page_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wish boxes on each stored page. Each box represents one friend's birthday."""
    return greetings.count_wish_boxes(read_table(spark, data_dir, "birthday_pages"))


def daily_greeting_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful posts and their recipients per account and day."""
    return greetings.count_greetings(read_table(spark, data_dir, "greeting_posts"))


def missed_greetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which an account's post count differs from its page's birthday count.

    A positive ``shortfall`` usually means that the greeting run was interrupted.
    """
    pages = read_table(spark, data_dir, "birthday_pages")
    return greetings.find_shortfalls(
        pages, read_table(spark, data_dir, "greeting_posts")
    )


def count_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count log's daily, monthly and yearly totals to one table for charting."""
    trend = greetings.compute_totals_by_period(read_table(spark, data_dir, "count_log"))
    return Store(spark, output_dir).publish("count_trend", trend)


def count_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics per account for every day from its first to its last logged day.

    Each row has a weekly moving average, the year-to-date total and the count one year earlier.
    """
    return greetings.compute_moving_trend(read_table(spark, data_dir, "count_log"))


def append_count_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the fetch time and count of each new page with birthdays to the stored count log.

    Processed page IDs are committed in the same transaction, so no page is counted twice.
    """
    pages = read_table(spark, data_dir, "birthday_pages")
    store = Store(spark, output_dir)
    with store.change() as txn:
        if txn.has(COUNT_LOG):
            # Anti-join on the IDs alone to avoid shuffling the page contents.
            new_ids = pages.select("page_id").join(
                txn.read(COUNTED_PAGES), "page_id", "left_anti"
            )
            pages = pages.join(materialize(new_ids), "page_id", "left_semi")
        else:
            txn.append(COUNT_LOG, read_table(spark, data_dir, "count_log"))
            txn.declare(COUNTED_PAGES, pages.select("page_id").schema)
        page_counts = materialize(greetings.count_wish_boxes(pages))
        if not page_counts.isEmpty():
            log_rows = page_counts.selectExpr(
                "account_id", "fetched_at AS bday", "wish_boxes AS tcount"
            )
            txn.append(COUNT_LOG, log_rows.filter(col("tcount") > 0))
            txn.append(COUNTED_PAGES, page_counts.select("page_id"))
    return store.read(COUNT_LOG)


def upsert_count_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute daily counts from the posts and upsert them into the daily history.

    ``origin`` records whether a row was kept, replaced or inserted relative to the initial count
    log. Only partitions containing a recomputed day are rewritten. The history is partitioned by day
    from the log's last month onward, and by month for earlier days, which are rarely recomputed.
    """
    store = Store(spark, output_dir)
    if not store.has(DAILY_HISTORY):
        daily_totals = greetings.compute_daily_totals(
            read_table(spark, data_dir, "count_log")
        )
        history = daily_totals.selectExpr(
            *ACCOUNT_DAY_KEY, "total AS tcount", "'kept' AS origin"
        )
        (last_month,) = history.agg(trunc(F.max("day"), "month")).first()
        partition_sql = (
            f"IF(day >= DATE '{last_month or date.min}', day, trunc(day, 'month'))"
        )
        with store.change() as txn:
            txn.replace(DAILY_HISTORY, history, partition_sql)
    new_counts = materialize(daily_greeting_count(spark, data_dir))
    upsert_keys = new_counts.select(*ACCOUNT_DAY_KEY)
    origin = when(col("origin").isin("kept", "replaced"), "replaced").otherwise(
        "inserted"
    )
    with store.change() as txn:
        updates = new_counts.join(
            txn.lookup(DAILY_HISTORY, upsert_keys), ACCOUNT_DAY_KEY, "left"
        ).select(
            *ACCOUNT_DAY_KEY, col("greetings").alias("tcount"), origin.alias("origin")
        )
        txn.upsert(DAILY_HISTORY, upsert_keys, updates)
    return store.read(DAILY_HISTORY)
