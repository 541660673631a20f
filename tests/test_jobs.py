"""Tests for batch job idempotency, resumption and failure recovery."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, raise_error

from flowslice import LIVE_LIMITS, Limits, attribute
from flowslice.feeds import FLOWS, POSITIONS, is_late
from flowslice.jobs import sql, tables
from flowslice.jobs.backfill import backfill_slices
from flowslice.jobs.corrections import CurrentFlows
from flowslice.jobs.ingest import ingest
from flowslice.jobs.late_rows import recompute_affected_slices
from flowslice.jobs.stay_history import StayHistory
from flowslice.plans.sql import BOUNDED_SLICES, SLICES
from flowslice.sources.feed_csv import read_lines
from flowslice.sources.landing import write_landing_files
from flowslice.sources.paths import StoragePath
from flowslice.sources.stored import PartitionedTable, StoredTable
from flowslice.sources.tables import SCHEMAS, read_feeds, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    run_sql,
)


@pytest.fixture
def feeds(spark, odd_data):
    return read_feeds(spark, odd_data)


def read_slices(spark, output):
    """Read the stored slices directly from Parquet, bypassing the table API."""
    return spark.read.parquet(f"{output}/slices").drop("end_date")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_rerun_overwrites_slices_and_preserves_other_files(
    spark, feeds, odd_data, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")
    tables.build_slices(*feeds, str(tmp_path))
    tables.build_slices(*feeds, str(tmp_path), limits=LIVE_LIMITS)
    assert_matches_sql(read_slices(spark, tmp_path), odd_data, BOUNDED_SLICES)
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "numbers", "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(9).filter(raise_error("made to fail").isNull()))
    assert_same_rows(table.read(), spark.range(3))


@pytest.mark.parametrize("moves_before_failure", range(7))
def test_interrupted_partition_overwrite_is_atomic(
    spark, tmp_path, monkeypatch, moves_before_failure
):
    table = PartitionedTable(
        spark, str(tmp_path), "numbers", "value string, part bigint"
    )
    old_rows = [("old", 1), ("old", 2), ("old", 3)]
    new_rows = [("new", 1)]
    table.replace(create_df(spark, old_rows, table.schema))
    original_move = StoragePath.move_to
    remaining_moves = iter(range(moves_before_failure))

    def failing_move(source, target):
        if next(remaining_moves, None) is None:
            raise OSError("made to fail")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", failing_move)
        table.replace_partitions(
            create_df(spark, new_rows, table.schema), [1, 2], ["change"]
        )
    table.recover()
    assert table.has_applied("change") == (moves_before_failure > 0)
    assert_same_rows(
        table.read(),
        [*new_rows, old_rows[2]] if table.has_applied("change") else old_rows,
    )


def test_backfill_resumes_and_reprocesses_single_dates(
    spark, feeds, odd_data, tmp_path
):
    output = str(tmp_path)
    days = [date(2025, 3, day) for day in range(5, 17)]
    assert backfill_slices(*feeds, output, days[3], days[4]) == days[3:5]
    remaining_days = backfill_slices(*feeds, output, days[0], days[-1], days_per_pass=5)
    assert remaining_days == days[:3] + days[5:]
    assert backfill_slices(*feeds, output, days[0], days[-1]) == []

    files_before = list_data_files(tmp_path / "slices")
    backfill_slices(*feeds, output, days[6], days[6], redo=True)
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(tmp_path / "slices")
    }
    assert changed_partitions == {f"end_date={days[6]}"}
    assert_matches_sql(read_slices(spark, output), odd_data, SLICES)


def test_backfill_uses_sufficient_lookback_for_each_date(spark, tmp_path):
    position_rows = [(at("12:00", day), "u", f"cell {day}") for day in (-40, -1, 0, 1)]
    periods = [
        (at("13:00", start), at("14:00", end))
        for start, end in ((0, 0), (1, 1), (-2, 2))
    ]
    positions = create_df(spark, position_rows, POSITIONS.schema)
    flows = create_df(
        spark, [(*period, "f", "u", 1000) for period in periods], FLOWS.schema
    )
    backfill_slices(
        flows, positions, str(tmp_path), at("00:00").date(), at("00:00", 3).date()
    )
    assert_same_rows(read_slices(spark, tmp_path), attribute(flows, positions))


def test_late_data_recompute_matches_full_build_and_is_idempotent(
    spark, feeds, odd_data, tmp_path
):
    output = str(tmp_path)
    late_conditions = [is_late(feed.event_time) for feed in (FLOWS, POSITIONS)]
    late_dfs = [df.filter(cond) for df, cond in zip(feeds, late_conditions)]
    tables.build_slices(
        *(df.filter(~cond) for df, cond in zip(feeds, late_conditions)), output
    )

    changes = collect_rows(
        recompute_affected_slices(*feeds, *late_dfs, output, "first")
    )
    assert changes
    assert_same_rows(
        recompute_affected_slices(*feeds, *late_dfs, output, "first"), changes
    )
    assert recompute_affected_slices(*feeds, *late_dfs, output, "second").isEmpty()
    assert_matches_sql(read_slices(spark, output), odd_data, SLICES)


def test_backfill_and_recompute_preserve_slice_config(spark, tmp_path):
    output = str(tmp_path)
    config = tables.Slicing(timedelta(minutes=15), Limits(max_buckets=3))
    positions = create_df(
        spark, [(at("08:00"), "u", "A"), (at("11:00"), "u", "B")], POSITIONS.schema
    )
    flow_rows = [(at("10:00", day), at("13:00", day), "f", "u", 180) for day in (0, 1)]
    flows = create_df(spark, flow_rows, FLOWS.schema)
    on_time, late = (positions.filter(col("cell_id") == cell) for cell in "AB")
    second_day = at("00:00", 1).date()

    tables.SliceTable(spark, output).rebuild(
        create_df(spark, flow_rows[:1], FLOWS.schema), on_time, config
    )
    backfill_slices(flows, on_time, output, second_day, second_day)
    recompute_affected_slices(flows, positions, flows.limit(0), late, output, "late")
    assert_same_rows(
        read_slices(spark, output), config.apply(flows, positions).drop("end_date")
    )
    with pytest.raises(ValueError, match="rebuild"):
        backfill_slices(
            flows, positions, output, second_day, second_day, slicing=tables.Slicing()
        )


def test_recompute_deletes_slices_when_late_position_exceeds_limits(spark, tmp_path):
    flows = create_df(spark, [(at("10:00"), at("10:20"), "f", "u", 20)], FLOWS.schema)
    on_time, late = (
        create_df(spark, [(at(t), "u", "A")], POSITIONS.schema)
        for t in ("08:00", "10:20")
    )
    tables.build_slices(flows, on_time, str(tmp_path), limits=Limits(max_positions=1))
    changes = recompute_affected_slices(
        flows, on_time.union(late), flows.limit(0), late, str(tmp_path), "late"
    )
    assert collect_rows(changes, "row_change") == [(-1,)]
    assert tables.SliceTable(spark, str(tmp_path)).read().isEmpty()


def test_backfill_skips_attribution_for_dates_without_flows(
    spark, tmp_path, monkeypatch
):
    attribute_spy = Mock(wraps=attribute)
    monkeypatch.setattr(tables, "attribute", attribute_spy)
    positions = create_df(spark, [(at("08:00"), "u", "A")], POSITIONS.schema)
    flows = create_df(spark, [(at("10:00"), at("10:10"), "f", "u", 1)], FLOWS.schema)
    output = str(tmp_path)
    date_range = (date(1970, 1, 1), date(2021, 12, 31))
    assert len(backfill_slices(flows, positions, output, *date_range)) == 18_993
    assert backfill_slices(flows, positions, output, *date_range) == []
    assert read_slices(spark, output).count() == attribute_spy.call_count == 1

    backfill_slices(flows.limit(0), positions, output, *date_range, redo=True)
    assert (
        tables.SliceTable(spark, output).read().isEmpty()
        and attribute_spy.call_count == 1
    )


def test_stay_history_merge_is_order_independent_and_idempotent(
    spark, feeds, odd_data, tmp_path
):
    _, positions = feeds
    history = StayHistory(spark, str(tmp_path))
    batches = [
        positions.filter(pmod(F.hash("received_time"), 2) == i) for i in range(2)
    ]
    for batch_id, batch in enumerate(batches):
        history.merge(batch, str(batch_id))
    files_before = list_data_files(tmp_path)
    history.merge(batches[0], "again")
    assert list_data_files(tmp_path) == files_before
    expected = [
        (*row[:-1], "unchanged")
        for row in run_sql(odd_data, sql.MERGED_STAYS).fetchall()
    ]
    assert_same_rows(history.read("again"), expected)


def test_corrections_upsert_is_order_independent_and_idempotent(
    spark, feeds, odd_data, tmp_path
):
    flows, _ = feeds
    current_flows = CurrentFlows(spark, str(tmp_path))
    dates = current_flows.load_dates(flows)
    for batch_dates in (dates[8:], dates[7:8], dates[:10], dates):
        current_flows.upsert(flows, batch_dates)
    assert_matches_sql(current_flows.read(), odd_data, sql.CURRENT_FLOWS)
    null_key_flows = flows.filter("user_id IS NULL OR flow_id IS NULL")
    assert_same_rows(current_flows.quarantine.read().drop("load_date"), null_key_flows)


def test_ingest_skips_only_first_line_of_multi_split_file(spark, configure, tmp_path):
    landing_dir = tmp_path / "landing" / "drop"
    landing_dir.mkdir(parents=True)
    # The last line is deliberately malformed so that it is rejected.
    lines = [f"2025-03-17 10:00:00,u{i},c" for i in range(500)] + ["junk"]
    (landing_dir / "cp.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    ingested = ingest(spark, str(landing_dir.parent), str(tmp_path / "output"))
    records = ingested.records(POSITIONS).read()
    assert_same_rows(records.select("user_id"), [(f"u{i}",) for i in range(1, 500)])
    assert collect_rows(ingested.file_counts.read()) == [("drop/cp.csv", 499, 1)]
    received_since_epoch = records.first().received_time - datetime(1970, 1, 1)
    assert received_since_epoch.total_seconds() == int(
        (landing_dir / "cp.csv").stat().st_mtime
    )


def test_ingest_reports_counts_per_file_path(spark, tmp_path):
    # The "junk" line is deliberately malformed so that it is rejected.
    record = "2025-03-17 10:00:00,u,c"
    files = {
        "day 1/k0/cp.csv": f"header\n{record}\njunk",
        "day+2/k0/cp.csv": f"\n{record}\n\n{record}\n",
        "day+2/k0/flow.csv": "header\n",
        "flow.csv": "",
    }
    for name, content in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(content)
    ingested = ingest(spark, str(tmp_path / "in box"), str(tmp_path / "output"))
    assert_same_rows(
        ingested.file_counts.read(), zip(files, (1, 2, 0, 0), (1, 0, 0, 0))
    )
    quarantined = collect_rows(ingested.quarantine.read(), "file_path", "line_text")
    assert quarantined == [("day 1/k0/cp.csv", "junk")]
    assert ingested.records(FLOWS).read().isEmpty()


def test_landing_files_match_archived_lines(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr("flowslice.sources.landing.LINES_PER_CHUNK", 7)
    write_landing_files(read_table(spark, small_data, "feed_lines"), str(tmp_path))
    expected = run_sql(
        small_data,
        "SELECT folder, file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) "
        "FROM feed_lines GROUP BY ALL",
    )
    actual = [
        (path.parent.name, path.name, path.read_text()) for path in tmp_path.glob("*/*")
    ]
    assert_same_rows(actual, expected.fetchall())


def test_special_path_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "../outside",
        "..",
        "",
        "_hidden",
        "10:00",
        "é*",
        "[a]{b}?",
        "escaped=%41",
        "a+b %41",
    ]
    feed_lines = [
        (name, "cp.csv", 2, "2025-03-17 10:00:00,u,c", at("10:00")) for name in names
    ]
    non_feed_lines = [("drop", name, 1, "", at("10:00")) for name in names]
    landing_dir = tmp_path / "landing"
    write_landing_files(
        create_df(spark, feed_lines + non_feed_lines, SCHEMAS["feed_lines"]),
        str(landing_dir),
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert_same_rows(read_lines(spark, str(landing_dir)).select("folder"), zip(names))
