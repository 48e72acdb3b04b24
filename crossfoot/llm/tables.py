"""Read the corpus tables and define the train/test split for documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from crossfoot.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all of ``<data_dir>/<name>.parquet``, raising if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Null IDs are always held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(True))
