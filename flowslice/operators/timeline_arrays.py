"""Executor-side ``mapInArrow`` functions for `timeline`.

A *group* is the set of rows sharing a key and chunk id (`LOT`). Input is sorted by `ORDER`, a hash
of the group with the lowest bit set for facts. A task keeps one batch and one group's changes in
memory at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEY = "_key"
LOT = "_lot"
TIME = "_time"
VALUE = "_value"
ORDER = "_order"

Batches = Iterator[pa.RecordBatch]


def recent_changes(
    batches: Batches, kept: list[str], since: str | None, depth: int
) -> Batches:
    """Yield each fact's ``kept`` columns joined to the latest changes as of its timestamp."""
    for batch in _rebatch_by_group(batches):
        sort_indices, group_ids, is_fact = _argsort_by_group_and_time(batch)
        fact_rows = sort_indices[is_fact]
        change_rows = sort_indices[~is_fact]
        if not (len(fact_rows) and len(change_rows)):
            continue
        change_times = batch[TIME].to_numpy()[change_rows]
        last_idx = np.flatnonzero(is_fact) - np.arange(len(fact_rows)) - 1
        first_idx = np.maximum(
            np.searchsorted(group_ids[~is_fact], group_ids[is_fact]),
            last_idx - (depth - 1),
        )
        if since is not None:
            start_times = batch[since].take(fact_rows).to_numpy(zero_copy_only=False)
            first_idx = _bisect_ranges(change_times, start_times, first_idx, last_idx)
        match_counts = last_idx - first_idx + 1
        fact_idx = np.repeat(np.arange(len(fact_rows)), match_counts)
        rank = (np.cumsum(match_counts) - 1)[fact_idx] - np.arange(len(fact_idx))
        change_idx = last_idx[fact_idx] - rank
        change_columns = {
            VALUE: batch[VALUE].take(change_rows[change_idx]),
            "valid_from": pa.array(change_times[change_idx]),
            "valid_to": pa.array(
                change_times.take(change_idx + 1, mode="clip"), mask=rank == 0
            ),
            "history_rank": pa.array(rank),
            "history_age": pa.array(
                change_times[change_idx + rank] - change_times[change_idx]
            ),
        }
        fact_batch = batch.select(kept).take(fact_rows[fact_idx])
        yield pa.record_batch(
            [*fact_batch.columns, *change_columns.values()], [*kept, *change_columns]
        )


def transitions(batches: Batches) -> Batches:
    """Yield pairs of consecutive rows in each group whose values are non-null and differ."""
    for batch in _rebatch_by_group(batches):
        sort_indices, group_ids, _ = _argsort_by_group_and_time(batch)
        sorted_batch = batch.select([KEY, TIME, VALUE]).take(sort_indices)
        previous = sorted_batch[:-1]
        current = sorted_batch[1:]
        is_transition = pc.and_(
            group_ids[:-1] == group_ids[1:],
            pc.not_equal(previous[VALUE], current[VALUE]),
        )
        names = [KEY, TIME, VALUE, "previous_time", "previous_value"]
        yield pa.record_batch(
            [*current.columns, previous[TIME], previous[VALUE]], names
        ).filter(is_transition)


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch so that each batch has all changes for its groups and each fact appears once."""
    buffered = []
    for batch in filter(len, batches):
        combined = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()[0]
        )
        sort_keys = combined[ORDER].to_numpy()
        start, end = (
            np.searchsorted(sort_keys, sort_keys[-1] & ~1, side)
            for side in ("left", "right")
        )
        buffered = [combined[start:end]]
        ready = combined if end < len(combined) else combined[:start]
        if len(ready):
            yield ready
    yield from filter(len, buffered)


def _argsort_by_group_and_time(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices that sort by group and time, plus group ids and fact flags in that order."""
    key_codes, chunk_codes = (
        pc.dictionary_encode(batch[name]).indices.to_numpy() for name in (KEY, LOT)
    )
    group_ids = key_codes.astype(np.int64) << 32 | chunk_codes
    is_fact = batch[ORDER].to_numpy() & 1 == 1
    sort_columns = {
        "group": group_ids,
        "time": batch[TIME],
        "is_fact": is_fact,
        "value": batch[VALUE],
    }
    sort_keys = [(name, "ascending") for name in sort_columns]
    sort_indices = pc.sort_indices(
        pa.record_batch(sort_columns), sort_keys, null_placement="at_start"
    ).to_numpy()
    return sort_indices, group_ids[sort_indices], is_fact[sort_indices]


def _bisect_ranges(
    times: np.ndarray, limits: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary search each ``[first, last]`` range for the last index with a time <= its limit.

    Falls back to ``first`` for ranges with no such index.
    """
    for bit in reversed(range(int((last - first).max()).bit_length())):
        probe = first + (1 << bit)
        first = np.where(
            (probe <= last) & (times.take(probe, mode="clip") <= limits), probe, first
        )
    return first
