"""Output datasets with staged commits, so that an interrupted job can be safely rerun.

Every change is written in full under ``<folder>/_work/<name>/staging`` and then renamed into
``<folder>/<name>``, which any Parquet or CSV reader can open. Nothing is ever deleted: replaced
data is kept under ``<folder>/_work/<name>/replaced`` for rollback. Concurrent writes to the same
dataset are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowslice.sources.paths import StoragePath

Writer = Callable[[str], None]

BATCH = "batch"
_READY_MARKER = "_READY"


class StoredFiles:
    """A named folder of files in any format."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.name = spark, name
        self.path = StoragePath(spark, folder) / name
        self._work = StoragePath(spark, folder) / "_work" / name

    def replace_with(self, writer: Writer) -> None:
        """Overwrite the dataset with the output of ``writer``, which receives a staging path."""
        commit_id = self._stage(writer)
        self._swap(self._staged(commit_id), self.path, self._replaced(commit_id))

    def add_batch(self, batch_id: int | str, writer: Writer) -> None:
        """Atomically add a batch subfolder, unless the batch already exists."""
        if not self.batch_path(batch_id).exists():
            self._staged(self._stage(writer)).move_to(self.batch_path(batch_id))

    def batches(self) -> list[str]:
        return [name.removeprefix(f"{BATCH}=") for name in self.path.children()]

    def batch_path(self, batch_id: int | str) -> StoragePath:
        return self.path / f"{BATCH}={batch_id}"

    def _stage(self, writer: Writer) -> str:
        commit_id = uuid.uuid4().hex
        writer(str(self._staged(commit_id)))
        return commit_id

    def _staged(self, commit_id: str) -> StoragePath:
        return self._work / "staging" / commit_id

    def _replaced(self, commit_id: str) -> StoragePath:
        return self._work / "replaced" / commit_id

    @staticmethod
    def _swap(source: StoragePath, target: StoragePath, backup: StoragePath) -> None:
        if target.exists():
            target.move_to(backup)
        source.move_to(target)


class StoredTable(StoredFiles):
    """A Parquet table that supports full overwrites or batch appends."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: str):
        super().__init__(spark, folder, name)
        self.schema = schema
        self.columns = [field.split()[0] for field in schema.split(", ")]

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        return self._read([self.path] if self.path.exists() else [])

    def read_batches(self, batch_ids: Iterable[int | str]) -> DataFrame:
        return self._read([self.batch_path(batch_id) for batch_id in batch_ids])

    def read_stream(self) -> DataFrame:
        """Stream an append-only table. An appended batch is never split across micro-batches."""
        self.path.make_folder()
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(str(self.path), recursiveFileLookup=True)

    def replace(self, df: DataFrame) -> None:
        self.replace_with(self._writer(df))

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append ``df`` exactly once, even if the batch is retried."""
        self.add_batch(batch_id, self._writer(df))

    def _read(self, paths: list[StoragePath]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*map(str, paths))
            .select(*self.columns)
        )

    def _writer(self, df: DataFrame) -> Writer:
        return df.select(*self.columns).write.parquet


class PartitionedTable(StoredTable):
    """A Parquet table partitioned by its last column, a date or a number.

    A multi-partition commit writes a ready marker before renaming any partition. If the writer is
    interrupted, `recover` completes the commit; merge jobs call it before reading.
    """

    def replace(self, df: DataFrame) -> None:
        self.recover()
        super().replace(df)

    def replace_partitions(
        self,
        df: DataFrame | None,
        partition_values: Iterable,
        labels: Iterable[str] = (),
    ) -> None:
        """Overwrite only the partitions listed in ``partition_values`` or present in ``df``.

        ``df`` may be derived from the table itself; None truncates the partitions without a
        Spark job. ``labels`` are recorded with the commit and can be checked with `has_applied`.
        """
        commit_id = self._stage(
            (lambda _folder: None) if df is None else self._writer(df)
        )
        for value in partition_values:
            (self._staged(commit_id) / f"{self.columns[-1]}={value}").make_folder()
        (self._staged(commit_id) / _READY_MARKER).write_text(json.dumps(list(labels)))
        self._complete(commit_id)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.columns[-1]).distinct().collect()
        )

    def read_partitions(self, partition_values: list) -> DataFrame:
        df = self.read()
        return df.filter(df[self.columns[-1]].isin(partition_values))

    def has_applied(self, label: str) -> bool:
        return (self._work / "applied" / label).exists()

    def applied_labels(self) -> list[str]:
        return (self._work / "applied").children()

    def recover(self) -> None:
        for commit_id in (self._work / "staging").children():
            if (self._staged(commit_id) / _READY_MARKER).exists():
                self._complete(commit_id)

    def _complete(self, commit_id: str) -> None:
        staging_path = self._staged(commit_id)
        backup_path = self._replaced(commit_id)
        for partition in staging_path.children():
            self._swap(
                staging_path / partition, self.path / partition, backup_path / partition
            )
        for label in json.loads((staging_path / _READY_MARKER).read_text()):
            if not self.has_applied(label):
                (self._work / "applied" / label).write_text(commit_id)
        staging_path.move_to(backup_path / "_change")

    def _writer(self, df: DataFrame) -> Writer:
        return df.select(*self.columns).write.partitionBy(self.columns[-1]).parquet


def replace_tables(tables: Sequence[StoredTable], df: DataFrame) -> None:
    """Overwrite several tables in one pass over ``df``, routing rows by its ``table`` column.

    The files contain all other columns of ``df``; each table reads only those in its schema.
    """
    staging_path = tables[0]._staged(
        tables[0]._stage(df.write.partitionBy("table").parquet)
    )
    for table in tables:
        partition_path = staging_path / f"table={table.name}"
        partition_path.make_folder()
        table.replace_with(
            lambda folder: partition_path.move_to(StoragePath(table.spark, folder))
        )
