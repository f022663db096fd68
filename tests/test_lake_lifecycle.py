"""Integration tests running several jobs on one lake. Malformed lines and files are synthetic test data."""

import shutil
from unittest import mock

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    bytes_read,
    column,
    list_data_files,
    write_landing_file,
    make_csv_line,
)
from tripmill.config import TripRules
from tripmill.plans.adhoc import register_lake_layers
from tripmill.plans.backfill import (
    reconcile_backfill,
    backfill_months,
    publish_load_findings,
    reload_corrected_months,
)
from tripmill.plans.corrections import reload_after_rehome
from tripmill.plans.load_requests import serve_load_requests
from tripmill.plans.monthly_load import load_month
from tripmill.plans.rehome import rehome_stray_trips
from tripmill.plans.verification import verify_store
from tripmill.schema import MissingColumnsError
from tripmill.sources import catalog
from tripmill.sources.store import read_period, read_store, write_partitioned
from tripmill.streaming.ingest import ingest_new_files, read_ignored_files
from tripmill.toolkit.frames import create_local_df

HEADER_WITHOUT_TOTAL = HEADER.removesuffix(",total_amount")


def run_load_request(spark, lake, database, month: str) -> tuple:
    """Request a load for a month of 2024 and return its status and input, stored and quarantined row counts."""
    requests = create_local_df(
        spark, [(1, f'{{"month": "{month}"}}')], "request_id bigint, payload string"
    )
    outcomes = serve_load_requests(requests, lake.root, database)
    return tuple(outcomes.drop("request_id", "folder", "corrupt_rows").first())


def assert_load_summary(spark, lake, january: tuple, february: tuple) -> None:
    """Assert each month's (status, input rows, stored rows, stored days, quarantined rows) and that counts reconcile."""
    summary = reconcile_backfill(spark, lake.root).drop("files", "corrupt_rows")
    assert_same_rows(summary, [("2024/01", *january), ("2024/02", *february)])
    assert summary.filter(
        "status = 'loaded' AND stored_rows + side_rows <> input_rows"
    ).isEmpty()


def test_row_counts_reconcile_after_rehoming_requests_corrections_and_rejections(
    spark, lake, database
):
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line(),
        make_csv_line("2024-02-05"),
        make_csv_line("2024-02-06"),
    )
    write_landing_file(lake, "2024/02/a.csv", make_csv_line("2024-02-05"))
    for job in (backfill_months, rehome_stray_trips):
        job(spark, lake.root)
        assert_load_summary(spark, lake, ("loaded", 3, 1, 1, 2), ("loaded", 1, 1, 1, 0))
    assert run_load_request(spark, lake, database, "02") == ("loaded", 1, 1, 0)
    assert_load_summary(spark, lake, ("loaded", 3, 1, 1, 2), ("loaded", 1, 1, 1, 0))
    assert verify_store(spark, lake.root).differences.isEmpty()

    write_landing_file(
        lake, "2024/01/a.csv", make_csv_line(), make_csv_line("2024-02-05")
    )
    reload_corrected_months(spark, lake.root)
    assert_load_summary(spark, lake, ("loaded", 2, 1, 1, 1), ("loaded", 1, 1, 1, 0))
    assert column(verify_store(spark, lake.root).differences, "date") == ["2024-02-06"]

    write_landing_file(
        lake, "2024/01/b.csv", make_csv_line(), header=HEADER_WITHOUT_TOTAL
    )
    expected = [
        ("2024-01-15", 1, 1, 1, 0, 17.0),
        ("2024-02-05", 2, 2, 2, 1, 34.0),
        ("2024-02-06", 1, 1, 0, 0, None),
    ]
    assert_same_rows(reload_after_rehome(spark, lake.root), expected)
    assert_load_summary(spark, lake, ("refused", 3, 0, 0, 0), ("loaded", 1, 1, 1, 0))
    verification = verify_store(spark, lake.root)
    assert (verification.differences.count(), verification.skipped_months) == (
        0,
        ["2024/01"],
    )


def test_only_csv_files_directly_in_a_month_folder_are_loaded(spark, lake, caplog):
    ineligible_files = [
        "2024/01/old/a.csv",
        "2024/01/a.csv.bak",
        "2024/1/a.csv",
        "backup/a.csv",
        "a.csv",
    ]
    for name in ["2024/01/a.csv", *ineligible_files]:
        write_landing_file(lake, name, make_csv_line())
    assert [report.folder for report in backfill_months(spark, lake.root)] == [
        "2024/01"
    ]
    assert all(f"landing/{name}," in caplog.text for name in ineligible_files)
    rehome_stray_trips(spark, lake.root)
    ingest_new_files(
        spark, lake.root, f"{lake.root}/ingested", f"{lake.root}/checkpoint"
    )
    assert [
        read_store(spark, path).count()
        for path in (lake.processed, f"{lake.root}/ingested")
    ] == [1, 1]
    ignored_paths = column(read_ignored_files(spark, f"{lake.root}/ingested"), "path")
    assert [path.partition("/landing/")[2] for path in ignored_paths] == sorted(
        ineligible_files
    )


def test_month_with_truncated_file_is_rejected(spark, lake):
    path = write_landing_file(lake, "2024/01/a.csv", make_csv_line(), make_csv_line())
    backfill_months(spark, lake.root)
    path.write_text("")
    with pytest.raises(MissingColumnsError, match="2024/01/a.csv"):
        load_month(spark, lake.root, "2024", "01")
    assert_same_rows(
        reload_corrected_months(spark, lake.root), [("2024-01-15", 2, 2, 34.0, 34.0)]
    )


def test_rule_change_triggers_reload_and_part_files_count_as_one(spark, lake):
    for name in ("a.part-1.csv", "a.part-2.csv", "b.csv"):
        write_landing_file(lake, f"2024/01/{name}", make_csv_line())
    assert [report.files for report in backfill_months(spark, lake.root)] == [2]
    backfill_months(spark, lake.root, rules=TripRules(source_zone="America/New_York"))
    assert column(read_store(spark, lake.processed), "pickup_hour") == [13] * 3


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, root: load_month(spark, root, "2024", "01"),
        lambda spark, root: ingest_new_files(
            spark, root, f"{root}/ingested", f"{root}/checkpoint"
        ),
    ],
    ids=["load", "ingest"],
)
def test_landing_files_are_scanned_once(spark, lake, job):
    file_size = (
        write_landing_file(lake, "2024/01/a.csv", *[make_csv_line()] * 40_000)
        .stat()
        .st_size
    )
    with bytes_read(spark) as scanned_bytes:
        job(spark, lake.root)
    assert file_size <= scanned_bytes[0] < 1.4 * file_size


def test_load_records_corrupt_lines_and_profiles_extra_columns(spark, lake, database):
    header = f"{HEADER},toll,note,toll"
    write_landing_file(
        lake,
        "2024/01/a+b 1.csv",
        f"{make_csv_line()},NaN,NaN,x",
        f"{make_csv_line()}, ,text,x",
        "junk",
        "junk",
        header=header,
    )
    write_landing_file(lake, "2024/01/plain.csv", *[make_csv_line()] * 5)
    write_landing_file(
        lake,
        "2024/02/refused.csv",
        make_csv_line(),
        header=f"{HEADER_WITHOUT_TOTAL},Total",
    )
    february = [("2024/02", "nulls", "Total", 0), ("2024/02", "nans", "Total", 0)]
    counts = [
        ("nulls", "toll", 3),
        ("nans", "toll", 1),
        ("nulls", "note", 2),
        ("nans", "note", 0),
    ]
    january = [("2024/01", *row) for row in [("corrupt", "junk", 2), *counts]]
    assert_same_rows(
        publish_load_findings(spark, lake.root, database), january + february
    )
    assert (
        column(
            spark.table(f"{database}.findings").filter("kind = 'corrupt'"), "file_name"
        )
        == ["a+b 1.csv"] * 2
    )

    write_landing_file(lake, "2024/01/a+b 1.csv", *(f"junk {i}" for i in range(25)))
    report = load_month(spark, lake.root, "2024", "01")
    assert (
        len(report.sample_rows),
        len(report.corrupt_lines),
        report.corrupt_rows,
    ) == (5, 20, 25)
    assert publish_load_findings(spark, lake.root, database).count() == 25 + len(
        february
    )


def test_verification_is_read_only_and_reports_missing_duplicate_and_stale_trips(
    spark, lake
):
    unchanged_lines = [
        make_csv_line("2024-01-04", fare_amount="NaN", tip_amount=None),
        make_csv_line(None),
    ]
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line("2024-01-01"),
        make_csv_line("2024-01-02"),
        make_csv_line("2024-01-03"),
        *unchanged_lines,
    )
    file_to_delete = write_landing_file(
        lake, "2024/02/a.csv", make_csv_line("2024-02-05")
    )
    write_landing_file(lake, "2024/03/a.csv", make_csv_line("2024-03-05"))
    backfill_months(spark, lake.root)

    shutil.rmtree(f"{lake.processed}/year=2024/month=1/date=2024-01-01")
    write_partitioned(
        read_period(spark, lake.processed, 2024, date="2024-01-02"),
        lake.processed,
        replace="nothing",
    )
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line("2024-01-01"),
        make_csv_line("2024-01-02"),
        make_csv_line("2024-01-03", tip_amount=4),
        *unchanged_lines,
    )
    file_to_delete.unlink()
    files_before = list_data_files(lake.root)
    verification = verify_store(spark, lake.root)
    changed_rows = [("01-03", 3.0, 0, 1), ("01-03", 4.0, 1, 0)]
    differences = verification.differences.selectExpr(
        "right(date, 5)", "tip_amount", "expected_copies", "stored_copies"
    )
    assert_same_rows(
        differences,
        [
            ("01-01", 3.0, 1, 0),
            ("01-02", 3.0, 1, 2),
            *changed_rows,
            ("02-05", 3.0, 0, 1),
        ],
    )
    assert verification.months_to_reload == ["2024/01", "2024/02"]
    assert list_data_files(lake.root) == files_before


def test_load_requests_and_sql_skip_unrelated_partitions_of_a_registered_store(
    spark, lake, database
):
    for month in (1, 2, 3):
        write_landing_file(
            lake, f"2024/0{month}/a.csv", make_csv_line(f"2024-0{month}-05")
        )
    run_load_request(spark, lake, database, "01")
    (january_file,) = list_data_files(lake.processed)
    january_file.write_text("no longer Parquet")
    assert run_load_request(spark, lake, database, "02") == ("loaded", 1, 1, 0)

    load_month(spark, lake.root, "2024", "03")
    register_lake_layers(spark, lake.root, database)
    assert spark.table(f"{database}.processed").filter("month > 1").count() == 2
    with mock.patch.object(catalog, "partition_sizes") as mock_partition_sizes:
        register_lake_layers(
            spark, lake.root, database, query="SELECT * FROM daily_revenue"
        )
    mock_partition_sizes.assert_not_called()
