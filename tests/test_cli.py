"""Test that CLI commands invoke the jobs with the correct arguments."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowslice.cli import main
from flowslice.plans.sql import BOUNDED_SLICES, LATEST_POSITIONS, SLICES
from flowslice.sources.landing import write_landing_files
from flowslice.sources.tables import read_table
from flowslice.streaming.sql import LIVE_SUB_FLOWS
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads a table from its temporary output."""

    def run_and_read(command: str, table: str):
        main([*command.split(), "--output", str(tmp_path / "output")])
        return spark.read.parquet(str(tmp_path / "output" / table)).drop(
            "end_date", "batch"
        )

    return run_and_read


def feed_options(data_dir) -> str:
    return f"--flows {data_dir}/flows.parquet --positions {data_dir}/positions.parquet"


def copy_feeds(spark, source: str, target, condition: str = "true") -> str:
    for name in ("flows", "positions"):
        read_table(spark, source, name).filter(condition).write.parquet(
            f"{target}/{name}.parquet"
        )
    return feed_options(target)


def test_attribute_and_export(run, small_data, tmp_path):
    slices = run(f"attribute {feed_options(small_data)} --max-positions 20", "slices")
    assert_matches_sql(slices, small_data, BOUNDED_SLICES)
    run("export", "slices")
    files = (tmp_path / "output" / "slices_csv").iterdir()
    assert (
        sum(len(path.read_text().splitlines()) - 1 for path in files) == slices.count()
    )


def test_backfill_then_repair(spark, run, small_data, tmp_path):
    early_feed_args = copy_feeds(
        spark, small_data, tmp_path, "received_time < TIMESTAMP_NTZ '2025-03-15'"
    )
    run(
        f"backfill {early_feed_args} --first 2025-03-01 --last 2025-03-20 --days-per-pass 20",
        "slices",
    )
    slices = run(
        f"repair {feed_options(small_data)} --since 2025-03-15 --merge-id rest",
        "slices",
    )
    assert_matches_sql(slices, small_data, SLICES)


def test_table_maintenance(run, small_data):
    positions_arg = f"--positions {small_data}/positions.parquet"
    user_count = run(
        f"snapshot {positions_arg} --max-positions 1", "position_history"
    ).count()
    stays = run(f"merge-stays {positions_arg} --load-id all", "stays")
    assert stays.filter("departure_time IS NULL").count() == user_count > 0
    flows_arg = f"--flows {small_data}/flows.parquet"
    current_flows = run(
        f"upsert-flows {flows_arg} --through 2025-03-05", "current_flows"
    )
    assert current_flows.agg(F.max("received_time")).first()[0].day == 5


def test_csv_feeds_with_custom_grid(spark, run, small_data, tmp_path):
    write_landing_files(
        read_table(spark, small_data, "feed_lines"), str(tmp_path / "landing")
    )
    slices = run(
        f"attribute-csv --landing {tmp_path}/landing --grid-minutes 10", "slices"
    )
    max_duration = F.max(col("interval_end_time") - col("interval_start_time")).cast(
        "long"
    )
    assert slices.agg(max_duration).first()[0] == 600


def test_stream_job(spark, run, small_data, tmp_path):
    feed_args = copy_feeds(spark, small_data, tmp_path)
    sub_flows = run(f"stream sub-flows finish {feed_args}", "sub_flows")
    assert_matches_sql(sub_flows, small_data, LIVE_SUB_FLOWS)


def test_named_query(spark, small_data, tmp_path, capsys):
    main(["queries"])
    assert "latest_position" in capsys.readouterr().out
    main(
        [
            "query",
            "latest_position",
            "--data",
            small_data,
            "--to",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), small_data, LATEST_POSITIONS
    )
