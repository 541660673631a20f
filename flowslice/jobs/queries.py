"""Run each batch job on a data directory, write to a new scratch path, and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowslice.feeds import FLOWS, POSITIONS, Feed, is_late
from flowslice.functions.clock import timestamp_ntz_lit
from flowslice.jobs import backfill, ingest, late_rows, tables
from flowslice.jobs.corrections import CurrentFlows
from flowslice.jobs.stay_history import StayHistory
from flowslice.plans.attribution import LIVE_LIMITS, attribute
from flowslice.session import new_scratch_path
from flowslice.sources.landing import write_landing_files
from flowslice.sources.tables import read_feeds, read_flows, read_positions, read_table

SECOND_LOAD_FROM = datetime(2025, 3, 13, 18)


def attribute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each flow's bytes to cells and half-hour buckets, with no limits applied."""
    return tables.build_slices(
        *read_feeds(spark, data_dir), new_scratch_path(spark, "attribute")
    )


def attribute_flows_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flow slices with the live job's limits applied."""
    output = new_scratch_path(spark, "attribute")
    return tables.build_slices(*read_feeds(spark, data_dir), output, limits=LIVE_LIMITS)


def cell_half_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes, active time, slice count and user count per cell and half hour."""
    return tables.build_cell_traffic(
        *read_feeds(spark, data_dir), new_scratch_path(spark, "traffic")
    )


def position_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot of recent positions per user needed to bootstrap the live job."""
    output = new_scratch_path(spark, "snapshot")
    return tables.build_history_snapshot(read_positions(spark, data_dir), output)


def source_positions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid positions from the archived CSV files."""
    return _ingest_one_feed(spark, data_dir, POSITIONS)


def source_flows_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid flows from the archived CSV files."""
    return _ingest_one_feed(spark, data_dir, FLOWS)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from the archived CSV files, with their rejection reasons."""
    landing_dir = _restore_landing_folder(spark, data_dir)
    ingested = ingest.ingest(spark, landing_dir, new_scratch_path(spark, "ingest"))
    return ingested.quarantine.read().drop("file_path")


def attribute_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flow slices from the archived CSV files."""
    landing_dir = _restore_landing_folder(spark, data_dir)
    return ingest.attribute_landing_folder(
        spark, landing_dir, new_scratch_path(spark, "attribute")
    )


def backfill_slices_by_day(
    spark: SparkSession, data_dir: str, days_per_pass: int = 7
) -> DataFrame:
    """Backfill every flow end date and summarize the stored slices per date."""
    flows, positions = read_feeds(spark, data_dir)
    output = new_scratch_path(spark, "backfill")
    min_date, max_date = (
        tables.with_end_date(flows).agg(F.min("end_date"), F.max("end_date")).first()
    )
    if min_date is not None:
        backfill.backfill_slices(
            flows, positions, output, min_date, max_date, days_per_pass
        )
    return backfill.daily_summary(flows, tables.SliceTable(spark, output).read())


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build slices from on-time rows, merge in late-arriving rows, and return the changes."""
    flows, positions = read_feeds(spark, data_dir)
    late_flow = is_late(FLOWS.event_time)
    late_position = is_late(POSITIONS.event_time)
    output = new_scratch_path(spark, "repair")
    tables.build_slices(
        flows.filter(~late_flow), positions.filter(~late_position), output
    )
    return late_rows.recompute_affected_slices(
        flows,
        positions,
        flows.filter(late_flow),
        positions.filter(late_position),
        output,
        "late",
    )


def merge_stay_history(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Merge positions in two loads and return the stays with the second load's merge action."""
    positions = read_positions(spark, data_dir)
    in_first_load = col("received_time") < timestamp_ntz_lit(second_load_from)
    history = StayHistory(spark, new_scratch_path(spark, "stays"))
    history.merge(positions.filter(in_first_load), "first")
    history.merge(positions.filter(~in_first_load), "second")
    return history.read("second")


def upsert_flow_corrections(
    spark: SparkSession, data_dir: str, loads_per_upsert: int = 5
) -> DataFrame:
    """Upsert all daily loads in batches and return the current record for each flow."""
    flows = read_flows(spark, data_dir)
    current_flows = CurrentFlows(spark, new_scratch_path(spark, "corrections"))
    dates = current_flows.load_dates(flows)
    for start in range(0, len(dates), loads_per_upsert):
        current_flows.upsert(flows, dates[start : start + loads_per_upsert])
    return current_flows.read()


def _restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_files(read_table(spark, data_dir, "feed_lines"), landing_dir)
    return landing_dir


def _ingest_one_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing_dir = _restore_landing_folder(spark, data_dir)
    ingested = ingest.ingest(
        spark, landing_dir, new_scratch_path(spark, "ingest"), [feed]
    )
    return ingested.records(feed).read().drop("file_path", "received_time")
