"""Detect days on which a user deviates from their baseline, for fraud and fault review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expm1,
    greatest,
    hour,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from flowslice.functions.clock import date_of
from flowslice.functions.columns import try_cast_long, decimal_sum
from flowslice.operators.ordered import BLOCK, preceding_sum, scan
from flowslice.session import materialize

USER_DAY_KEY = ["user_id", "activity_date"]
NIGHT_END_HOUR = 6

# The scale of each daily signal. Smaller differences are considered noise.
SIGNAL_UNITS = {
    "positions": 5,
    "cells": 5,
    "unfamiliar_cells": 5,
    "flows": 5,
    "bytes": 100_000_000,
    "night_bytes": 100_000_000,
}
# Prior weight, in days, for shrinking a user's variance towards the average within-user variance.
PRIOR_DAYS = 10
# With fewer other days than this, a user's baseline is blended with the population baseline.
MIN_BASELINE_DAYS = 4
# The L2 norm of six independent normal z-scores reaches this value on one day in a million.
ANOMALY_THRESHOLD = 6.2
# Tied scores are salted into this many buckets during ranking to avoid task skew.
TIE_BUCKETS = 256


def compute_daily_signals(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute one row of signals per user and active date.

    An unfamiliar cell is one in which the user was seen on no other date.
    """
    movement = (
        positions.groupBy(
            "user_id", "cell_id", date_of("arrival_time").alias("activity_date")
        )
        .count()
        .withColumn(
            "dates_there", count("*").over(Window.partitionBy("user_id", "cell_id"))
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.sum("count").alias("positions"),
            count("cell_id").alias("cells"),
            count(when(col("dates_there") == 1, col("cell_id"))).alias(
                "unfamiliar_cells"
            ),
        )
    )
    volume = greatest("bytes", lit(0))
    usage = flows.groupBy(
        "user_id", date_of("flow_end_time").alias("activity_date")
    ).agg(
        count("*").alias("flows"),
        decimal_sum(volume).alias("bytes"),
        decimal_sum(when(hour("flow_end_time") < NIGHT_END_HOUR, volume)).alias(
            "night_bytes"
        ),
    )
    return (
        movement.join(usage, USER_DAY_KEY, "full")
        .filter(col("user_id").isNotNull())
        .fillna(0)
    )


def score_days(signals: DataFrame) -> DataFrame:
    """Score each day against the user's baseline, blended with the population's if history is short.

    Each log-scaled signal is converted to a z-score. The user's mean and standard deviation are
    leave-one-out estimates, so an outlier cannot mask itself. The score is the L2 norm of the
    z-scores, and ``main_signal`` is the signal with the largest absolute z-score.
    """
    user_window = Window.partitionBy("user_id", "signal")
    signal_structs = [
        struct(lit(name), col(name).alias("observed"), lit(unit))
        for name, unit in SIGNAL_UNITS.items()
    ]
    log_value = log1p(col("observed").cast("double") / col("unit"))
    num_other_days = col("others")
    residual = col("offset")
    centered = materialize(
        signals.select(
            *USER_DAY_KEY,
            inline(array(*signal_structs)).alias("signal", "observed", "unit"),
        )
        .withColumn("others", count("*").over(user_window) - 1)
        .withColumn("offset", log_value - avg(log_value).over(user_window))
        .withColumn("squares", F.sum(residual * residual).over(user_window))
    )
    # One row per signal regardless of input size, so this is safe to broadcast.
    population_stats = centered.groupBy("signal").agg(
        avg(log_value).alias("overall_mean"),
        var_pop(log_value).alias("overall_variance"),
        zeroifnull(avg(when(num_other_days > 0, residual * residual))).alias(
            "typical_variance"
        ),
    )

    loo_residual = residual * (num_other_days + 1) / greatest(num_other_days, lit(1))
    loo_sum_squares = greatest(col("squares") - residual * loo_residual, lit(0.0))
    pooled_sum_squares = loo_sum_squares + PRIOR_DAYS * col("typical_variance")
    user_variance = pooled_sum_squares / (num_other_days - 1 + PRIOR_DAYS)
    user_weight = least(num_other_days / MIN_BASELINE_DAYS, lit(1.0))
    deviation = user_weight * loo_residual + (1 - user_weight) * (
        log_value - col("overall_mean")
    )
    variance = user_weight * user_variance + (1 - user_weight) * col("overall_variance")
    z_score = zeroifnull(try_divide(deviation, sqrt(variance)))
    baseline = try_cast_long(F.round(expm1(log_value - deviation) * col("unit"))).alias(
        "usual"
    )
    main_signal = F.max(struct(F.abs(z_score), "signal", "observed", baseline))
    return (
        centered.join(broadcast(population_stats), "signal")
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.round(sqrt(F.sum(z_score * z_score)), 3).alias("score"),
            main_signal["signal"].alias("main_signal"),
            try_cast_long(main_signal["observed"]).alias("observed_value"),
            main_signal["usual"].alias("usual_value"),
        )
    )


def rank_anomalous_days(
    flows: DataFrame, positions: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank all user-days from 1 by descending score and flag those at or above ``threshold``."""
    scored = materialize(score_days(compute_daily_signals(flows, positions)))
    salt = pmod(xxhash64(*USER_DAY_KEY), lit(TIE_BUCKETS))
    block = F.round(col("score") * -1000).cast("long") * TIE_BUCKETS + salt
    bucketed = scored.withColumns({"queue": lit(0), BLOCK: block})
    return scan(bucketed, "queue", USER_DAY_KEY, ahead=preceding_sum(lit(1))).select(
        (col("ahead") + 1).alias("review_rank"),
        *scored.columns,
        (col("score") >= threshold).alias("is_flagged"),
    )
