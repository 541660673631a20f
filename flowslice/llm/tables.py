"""Corpus tables in a data directory, each stored as a ``<name>.parquet`` file or directory.

==============  ==============================================
``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, toxic (0 or 1), for some documents
``benchmark``   item_id, text
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
==============  ==============================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its file splits to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores) if estimated_bytes < cores * BYTES_PER_CORE else df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` modulo ``folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
