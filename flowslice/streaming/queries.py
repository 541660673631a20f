"""Replay a data folder through each streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from flowslice.session import new_scratch_path
from flowslice.sources.tables import read_table
from flowslice.streaming.monitoring import (
    CellPopulationJob,
    HandoverRateJob,
    UsageAlertJob,
)
from flowslice.streaming.staging import DeduplicationJob, StagingJob
