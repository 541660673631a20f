"""Attribute interval measurements to locations and time buckets with PySpark."""

from flowslice.functions.periods import Period
from flowslice.operators.change_log import ChangeLog
from flowslice.operators.grid import split_on_grid
from flowslice.plans.attribution import (
    LIVE_LIMITS,
    Limits,
    attribute,
    attribute_exactly,
    sub_flows,
)

__all__ = [
    "LIVE_LIMITS",
    "ChangeLog",
    "Limits",
    "Period",
    "attribute",
    "attribute_exactly",
    "split_on_grid",
    "sub_flows",
]
