"""Estimate the volume of a flow from its duration and its user's typical data rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, zeroifnull

from flowslice.feeds import flow_period
from flowslice.operators.lookup import lookup

# Prior weight, in flows, for shrinking a user's rate towards the global mean.
PRIOR_FLOWS = 0.25


def predict_bytes(training: DataFrame, flows: DataFrame) -> DataFrame:
    """Return the ``flows`` that have a positive duration, with ``predicted_bytes`` added.

    Rates are heavy-tailed, so they are averaged in log space. Unseen users get the global rate,
    which defaults to one byte per second when there are no valid training rows.
    """
    seconds = flow_period().milliseconds() / 1000
    log_rate = log(col("bytes") / seconds)
    valid_training = training.filter(flow_period().is_nonempty() & (col("bytes") > 0))
    global_log_rate = valid_training.agg(zeroifnull(avg(log_rate))).scalar()
    user_stats = valid_training.groupBy("user_id").agg(
        F.sum(log_rate).alias("log_rates"), count("*").alias("seen")
    )
    smoothed_sum = zeroifnull("log_rates") + PRIOR_FLOWS * global_log_rate
    expected_log_rate = smoothed_sum / (zeroifnull("seen") + PRIOR_FLOWS)
    return (
        flows.filter(flow_period().is_nonempty())
        .transform(lookup, user_stats, ["user_id"], "left")
        .select(
            *flows.columns, (seconds * exp(expected_log_rate)).alias("predicted_bytes")
        )
    )
