"""Full-refresh jobs that recompute a result and overwrite the stored output."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowslice.functions.clock import HALF_HOUR, date_of
from flowslice.plans.attribution import LIVE_LIMITS, SLICE_SCHEMA, Limits, attribute
from flowslice.plans.lookups import recent_positions
from flowslice.reports.cells import half_hour_traffic
from flowslice.sources.paths import StoragePath
from flowslice.sources.slice_csv import write_hourly_files
from flowslice.sources.stored import PartitionedTable, StoredFiles, StoredTable, Writer

SNAPSHOT_SCHEMA = (
    "user_id string, history_rank int, cell_id string, arrival_time timestamp_ntz"
)
TRAFFIC_SCHEMA = (
    "cell_id string, bucket_start timestamp_ntz, total_bytes bigint, active_ms bigint, "
    "slice_count bigint, user_count bigint"
)


@dataclass(frozen=True)
class Slicing:
    """Configuration used to build every row of a slice table."""

    grid: timedelta = HALF_HOUR
    limits: Limits | None = None

    def apply(self, flows: DataFrame, positions: DataFrame) -> DataFrame:
        return with_end_date(
            attribute(flows, positions, self.grid, self.limits, by_date=True)
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=timedelta.total_seconds)

    @classmethod
    def from_json(cls, text: str) -> Slicing:
        config = json.loads(text)
        if limits := config["limits"]:
            limits = Limits(
                **limits | {"history": timedelta(seconds=limits["history"])}
            )
        return cls(timedelta(seconds=config["grid"]), limits)


class SliceTable(PartitionedTable):
    """The ``slices`` table, partitioned by flow end date so a flow's slices share a partition.

    The `Slicing` is persisted in the table directory so later updates use the same settings.
    """

    _SETTINGS = "_SLICING"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "slices", f"{SLICE_SCHEMA}, end_date date")

    def rebuild(self, flows: DataFrame, positions: DataFrame, slicing: Slicing) -> None:
        def write(folder: str) -> None:
            self._writer(slicing.apply(flows, positions))(folder)
            (StoragePath(self.spark, folder) / self._SETTINGS).write_text(
                slicing.to_json()
            )

        self.recover()
        self.replace_with(write)

    def slicing(self, requested: Slicing | None = None) -> Slicing:
        """Return the table's config, initializing a new table with ``requested`` or the default.

        Raises ``ValueError`` if ``requested`` is given and differs from the stored config.
        """
        config_path = self.path / self._SETTINGS
        if not config_path.exists():
            config_path.write_text((requested or Slicing()).to_json())
        stored = Slicing.from_json(config_path.read_text())
        if requested not in (None, stored):
            raise ValueError(
                f"{self.path} was built with {stored}; rebuild it to change that"
            )
        return stored

    def _writer(self, df: DataFrame) -> Writer:
        """Compress with zstd, since repairs rewrite whole partitions and retain the old files."""
        return partial(super()._writer(df), compression="zstd")


def with_end_date(df: DataFrame) -> DataFrame:
    return df.withColumn("end_date", date_of("flow_end_time"))


def build_slices(
    flows: DataFrame,
    positions: DataFrame,
    output: str,
    grid: timedelta = HALF_HOUR,
    limits: Limits | None = None,
) -> DataFrame:
    """Attribute all flows, overwrite the ``slices`` table, and return its contents."""
    table = SliceTable(flows.sparkSession, output)
    table.rebuild(flows, positions, Slicing(grid, limits))
    return table.read().drop("end_date")


def build_cell_traffic(
    flows: DataFrame, positions: DataFrame, output: str
) -> DataFrame:
    """Aggregate traffic per cell and half hour into the ``cell_traffic`` table."""
    table = StoredTable(flows.sparkSession, output, "cell_traffic", TRAFFIC_SCHEMA)
    table.replace(half_hour_traffic(flows, positions))
    return table.read()


def build_history_snapshot(
    positions: DataFrame, output: str, limits: Limits = LIVE_LIMITS
) -> DataFrame:
    """Compact the position log into the ``position_history`` table."""
    table = StoredTable(
        positions.sparkSession, output, "position_history", SNAPSHOT_SCHEMA
    )
    table.replace(recent_positions(positions, limits))
    return table.read()


def export_slices(slices: DataFrame, output: str) -> str:
    """Export slices as one CSV file per hour and return the output directory."""
    files = StoredFiles(slices.sparkSession, output, "slices_csv")
    files.replace_with(lambda folder: write_hourly_files(slices, folder))
    return str(files.path)
