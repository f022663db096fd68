"""Tests for monthly loads, backfills and load requests. Malformed lines are synthetic test data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    column,
    crashing,
    list_data_files,
    write_landing_file,
    make_csv_line,
)
from tripmill.plans import monthly_load
from tripmill.plans.backfill import (
    MonthsFailedError,
    reconcile_backfill,
    backfill_months,
    reload_corrected_months,
)
from tripmill.plans.load_requests import resolve_requests, serve_load_requests
from tripmill.plans.monthly_load import load_month
from tripmill.schema import MissingColumnsError
from tripmill.sources.side import read_quarantine
from tripmill.sources.store import read_store
from tripmill.toolkit.frames import create_local_df

HEADER_WITHOUT_TIP = HEADER.replace("tip_amount", "tip")


def read_stored_dates(spark, lake) -> list[str]:
    return column(read_store(spark, lake.processed), "date")


def test_every_row_is_counted_and_either_stored_or_quarantined(spark, lake):
    in_month_lines = [
        make_csv_line("2024-01-31 23:59:59"),
        make_csv_line("2024-01-31 01:00:00", tip_amount="NaN"),
        make_csv_line(fare_amount="n/a"),
    ]
    write_landing_file(
        lake,
        "2024/01/a.csv",
        *in_month_lines,
        make_csv_line("2024-02-01 00:00:00"),
        make_csv_line(None),
        "",
    )
    report = load_month(spark, lake.root, "2024", "01")

    assert (
        report.input_rows,
        report.corrupt_rows,
        report.stored_rows,
        report.side_rows,
    ) == (5, 1, 3, 2)
    assert (
        report.nulls["fare_amount"],
        report.nulls["tip_amount"],
        report.nans["tip_amount"],
    ) == (1, 0, 1)
    assert read_stored_dates(spark, lake) == ["2024-01-15", "2024-01-31", "2024-01-31"]
    quarantined = read_quarantine(spark, lake.side).select("folder", "date")
    assert_same_rows(quarantined, [("2024/01", "2024-02-01"), ("2024/01", None)])

    (last_day_file,) = list_data_files(
        f"{lake.processed}/year=2024/month=1/date=2024-01-31"
    )
    pickups = pq.ParquetFile(last_day_file).read()["pickup_time_utc"].to_pylist()
    assert pickups == sorted(pickups)


def test_reload_overwrites_only_the_target_month(spark, lake):
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line("2024-01-10"),
        make_csv_line("2024-01-11"),
        make_csv_line(None),
    )
    write_landing_file(lake, "2024/02/a.csv", make_csv_line("2024-02-05"))
    for month in ("01", "02"):
        load_month(spark, lake.root, "2024", month)
    february_files = list_data_files(f"{lake.processed}/year=2024/month=2")

    write_landing_file(
        lake, "2024/01/a.csv", make_csv_line("2024-01-11"), make_csv_line("2024-02-05")
    )
    load_month(spark, lake.root, "2024", "01")
    assert read_stored_dates(spark, lake) == ["2024-01-11", "2024-02-05"]
    assert column(read_quarantine(spark, lake.side), "date") == ["2024-02-05"]
    assert list_data_files(f"{lake.processed}/year=2024/month=2") == february_files
    assert not Path(lake.processed, "year=2024/month=1/date=2024-01-10").exists()


def test_rejected_load_reports_all_missing_columns_and_writes_nothing(spark, lake):
    write_landing_file(lake, "2024/01/a.csv", make_csv_line())
    write_landing_file(
        lake, "2024/01/b.csv", make_csv_line(), header=HEADER_WITHOUT_TIP
    )
    write_landing_file(
        lake, "2024/01/c.csv", header=HEADER.replace("fare_amount", " fare_amount")
    )
    with pytest.raises(
        MissingColumnsError, match="b.csv, 2024/01/c.csv: fare_amount, tip_amount"
    ):
        load_month(spark, lake.root, "2024", "01")
    assert [path.name for path in Path(lake.root).iterdir()] == ["landing"]


def test_load_raises_when_month_has_no_files(spark, lake):
    with pytest.raises(FileNotFoundError):
        load_month(spark, lake.root, "2024", "1")


def test_restarted_backfill_skips_completed_months_and_retries_partial_load(
    spark, lake
):
    write_landing_file(lake, "2024/01/a.csv", make_csv_line(), make_csv_line(), "junk")
    write_landing_file(
        lake,
        "2024/02/a.csv",
        make_csv_line("2024-02-05"),
        "junk",
        header=HEADER_WITHOUT_TIP,
    )
    write_landing_file(
        lake,
        "2024/03/a.csv",
        make_csv_line("2024-03-05"),
        make_csv_line("2024-03-06"),
        make_csv_line(),
    )
    write_landing_file(lake, "2024/03/b.csv")
    write_landing_file(lake, "flat/a.csv", make_csv_line())
    assert [
        report.status for report in backfill_months(spark, lake.root, stop_after=2)
    ] == ["loaded", "refused"]
    with crashing(monthly_load, "set_aside"):
        backfill_months(spark, lake.root)

    assert [report.folder for report in backfill_months(spark, lake.root)] == [
        "2024/03"
    ]
    assert backfill_months(spark, lake.root) == []
    expected = [
        ("2024/01", "loaded", 1, 3, 1, 2, 1, 1),
        ("2024/02", "refused", 1, 2, 1, 0, 0, 0),
        ("2024/03", "loaded", 2, 3, 0, 2, 2, 1),
    ]
    assert_same_rows(reconcile_backfill(spark, lake.root), expected)


def test_backfill_continues_after_a_month_fails(spark, lake):
    write_landing_file(lake, "2024/01/not really packed.csv.gz", make_csv_line())
    write_landing_file(lake, "2024/02/a.csv", make_csv_line("2024-02-05"))
    with pytest.raises(MonthsFailedError, match="2024/01"):
        backfill_months(spark, lake.root)
    assert read_stored_dates(spark, lake) == ["2024-02-05"]


def test_only_changed_months_are_reloaded(spark, lake):
    files = {
        month: write_landing_file(
            lake, f"2024/0{month}/a.csv", make_csv_line(f"2024-0{month}-05")
        )
        for month in (1, 2, 3, 4)
    }
    backfill_months(spark, lake.root)
    january_files = list_data_files(f"{lake.processed}/year=2024/month=1")

    write_landing_file(
        lake, "2024/02/a.csv", make_csv_line("2024-02-06", total_amount=1.005)
    )
    files[3].unlink()
    write_landing_file(
        lake, "2024/04/a.csv", make_csv_line("2024-04-06"), header=HEADER_WITHOUT_TIP
    )
    expected = [
        ("2024-01-05", 1, 1, 17.0, 17.0),
        ("2024-02-05", 1, 0, 17.0, None),
        ("2024-02-06", 0, 1, None, 1.01),
        ("2024-03-05", 1, 0, 17.0, None),
        ("2024-04-05", 1, 1, 17.0, 17.0),
    ]
    assert_same_rows(reload_corrected_months(spark, lake.root), expected)
    assert list_data_files(f"{lake.processed}/year=2024/month=1") == january_files


def test_valid_payloads_resolve_verbatim_and_invalid_payloads_to_null(spark):
    valid = {
        "{}": "2024/01",
        '{"month": "2"}': "2024/2",
        '{"Year": "1", "detail": {"month": "05"}}': "2024/01",
    }
    invalid = [
        '{"month": null}',
        '{"year": 2024}',
        "[{}]",
        '"2024/01"',
        "{} and more",
        "{'month': '02'}",
        "",
    ]
    payloads = [*valid, *invalid]
    requests = create_local_df(
        spark, enumerate(payloads), "request_id bigint, payload string"
    )
    assert_same_rows(resolve_requests(requests), enumerate(map(valid.get, payloads)))


def test_load_requests_return_one_outcome_each_without_duplicating_rows(
    spark, lake, database
):
    write_landing_file(lake, "2024/01/a.csv", make_csv_line(), "junk")
    write_landing_file(
        lake, "2024/02/a.csv", make_csv_line("2024-02-05"), header=HEADER_WITHOUT_TIP
    )
    write_landing_file(
        lake, "2024/03/not really packed.csv.gz", make_csv_line("2024-03-05")
    )
    write_landing_file(lake, "2024/04/not asked for.csv", make_csv_line("2024-04-05"))
    payloads = [
        "{}",
        '{"month": "01"}',
        '{"month": "02"}',
        '{"month": "03"}',
        '{"month": "*"}',
        "[]",
    ]
    requests = create_local_df(
        spark, [(0, "{}"), *enumerate(payloads)], "request_id bigint, payload string"
    )
    null_counts = [None] * 4
    expected = [
        (0, "2024/01", "loaded", 2, 1, 1, 1),
        (1, "2024/01", "loaded", 2, 1, 1, 1),
        (2, "2024/02", "refused", *null_counts),
        (3, "2024/03", "failed", *null_counts),
        (4, "2024/*", "no_files", *null_counts),
        (5, None, "invalid", *null_counts),
    ]
    assert_same_rows(serve_load_requests(requests, lake.root, database), expected)
    assert column(spark.table(f"{database}.processed"), "date") == ["2024-01-15"]
