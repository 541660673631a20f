"""Forecast each cell's traffic from its daily pattern."""

from collections.abc import Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from flowslice.functions.clock import (
    DAY,
    HALF_HOUR,
    date_of,
    timestamp_ntz_lit,
    shift_time,
)
from flowslice.functions.columns import narrow_totals, sum_or_zero
from flowslice.operators.grid import fan_out
from flowslice.reports.cells import HALF_HOURS_PER_DAY, half_hour_of_day

SATURDAY = 5


class Smoothing(NamedTuple):
    """Weight of the opposite day type (weekday or weekend) and window radius in half hours."""

    other_kind_weight: float
    reach: int


SMOOTHING_CANDIDATES = [
    Smoothing(weight, radius) for weight in (1.0, 0.5, 0.25) for radius in (0, 1, 2)
]


def forecast_traffic(
    totals: DataFrame, train_start: date, forecast_start: date, days: int
) -> DataFrame:
    """Forecast ``days`` days of half-hourly traffic for every cell in the training period.

    The prediction is a weighted mean of ``ln(1 + bytes)`` over the same and neighboring half-hour
    slots. The log transform keeps individual large flows from dominating. Missing and negative
    totals count as 0. ``actual_bytes`` is included for evaluation.
    """
    smoothing = choose_smoothing(totals, train_start, forecast_start, days)
    predictions = _predict(totals, train_start, forecast_start, days, [smoothing])
    forecast = expm1(_level_at(0)).alias("forecast_bytes")
    return narrow_totals(
        predictions.select("cell_id", "bucket_start", "actual_bytes", forecast)
    )


def choose_smoothing(
    totals: DataFrame, train_start: date, train_end: date, days: int
) -> Smoothing:
    """Select the candidate with the lowest holdout error on the last days before ``train_end``."""
    holdout_days = min(days, (train_end - train_start).days // 2)
    predictions = _predict(
        totals,
        train_start,
        train_end - DAY * holdout_days,
        holdout_days,
        SMOOTHING_CANDIDATES,
    )
    residuals = (
        _level_at(index) - log1p("actual_bytes")
        for index in range(len(SMOOTHING_CANDIDATES))
    )
    errors = predictions.agg(
        *(sum_or_zero(residual * residual) for residual in residuals)
    ).first()
    return SMOOTHING_CANDIDATES[errors.index(min(errors))]


def _predict(
    totals: DataFrame,
    train_start: date,
    forecast_start: date,
    days: int,
    smoothings: Sequence[Smoothing],
) -> DataFrame:
    """Return ``actual_bytes`` and each smoothing's log-scale forecast per cell and half hour."""
    traffic = totals.withColumn("actual_bytes", greatest("total_bytes", lit(0)))
    day = date_of("bucket_start")
    # Each cell has at most one row per half hour. Repartitioning by cell lets the daily pattern
    # be aggregated locally, which avoids shuffling partial sums for every smoothing.
    training = traffic.filter(
        (day >= train_start) & (day < forecast_start)
    ).repartition("cell_id")
    dates = [
        train_start + DAY * offset
        for offset in range((forecast_start - train_start).days)
    ]
    midnight = timestamp_ntz_lit(datetime.combine(forecast_start, time.min))
    return (
        fan_out(
            training.select("cell_id").distinct(), days * HALF_HOURS_PER_DAY, "step"
        )
        .withColumn("bucket_start", shift_time(midnight, col("step"), HALF_HOUR))
        .withColumns({"slot": half_hour_of_day(), "weekend": _is_weekend()})
        .join(
            traffic.filter(day >= forecast_start), ["cell_id", "bucket_start"], "left"
        )
        .join(
            _fit_daily_pattern(training, dates, smoothings),
            ["cell_id", "slot", "weekend"],
            "left",
        )
        .fillna(0, "actual_bytes")
    )


def _level_at(index: int) -> Column:
    return zeroifnull(col("levels")[index])


def _is_weekend() -> Column:
    return weekday(date_of("bucket_start")) >= SATURDAY


def _fit_daily_pattern(
    training: DataFrame, dates: list[date], smoothings: Sequence[Smoothing]
) -> DataFrame:
    """Compute each smoothing's mean log traffic per cell, half-hour slot and day type."""
    weekend_days = sum(day.weekday() >= SATURDAY for day in dates)
    same_type_days = when(col("weekend"), weekend_days).otherwise(
        len(dates) - weekend_days
    )

    def mean_log_traffic(other_type_weight: float, radius: int) -> Column:
        weight = when(_is_weekend() == col("weekend"), 1.0).otherwise(other_type_weight)
        total = sum_or_zero(when(F.abs("offset") <= radius, weight * col("level")))
        # Half hours without traffic have no row, so the denominator uses calendar day counts.
        return (
            total
            / (same_type_days + other_type_weight * (len(dates) - same_type_days))
            / (2 * radius + 1)
        )

    max_radius = max(smoothing.reach for smoothing in smoothings)
    slot = pmod(half_hour_of_day() + col("offset"), HALF_HOURS_PER_DAY)
    return (
        training.withColumn("level", log1p("actual_bytes"))
        .withColumn("offset", explode(sequence(lit(-max_radius), lit(max_radius))))
        .withColumn("weekend", explode(lit([False, True])))
        .groupBy("cell_id", slot.alias("slot"), "weekend")
        .agg(
            array(*(mean_log_traffic(*smoothing) for smoothing in smoothings)).alias(
                "levels"
            )
        )
    )
