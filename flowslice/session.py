"""SparkSession defaults and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PACKAGE_DIR = Path(__file__).resolve().parent

# Recommended performance and cleanup settings. They do not affect results.
SETTINGS = {
    # Joins on user or cell rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # The rows compress well, so even 1 MB of a micro-batch takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming jobs build the same plans for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def get_session(app_name: str = "flowslice") -> SparkSession:
    """Return a session with `SETTINGS`. Master, memory and partitions come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable by workers in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    if _is_local(spark) and PACKAGE_DIR.is_dir():
        if not any(
            Path(file_path).name == PACKAGE_DIR.name for file_path in sc.listFiles
        ):
            sc.addFile(str(PACKAGE_DIR), recursive=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must provide it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flowslice-")
    if urlsplit(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/flowslice-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for iterative jobs and large data.

    Parquet is compact and has accurate size statistics, whereas a `materialize` checkpoint
    inherits its plan's size estimate. Joins multiply estimates, so after a dozen iterations
    planning time is dominated by arithmetic on numbers with millions of digits.
    """
    path = new_scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by_key(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Checkpoint ``rows`` so that windows over ``key_cols`` need neither a shuffle nor a sort."""
    # A checkpoint only preserves the plan's partitioning when AQE is disabled.
    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return materialize(rows.repartition(*key_cols).sortWithinPartitions(*key_cols))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
