"""End-to-end CLI tests, from ingesting typed trips to querying the lake with SQL."""

import json

import pytest

from tests.samples import (
    HEADER,
    column,
    write_landing_file,
    make_csv_line,
    trip,
    create_trips_df,
)
from tripmill.cli import main
from tripmill.streaming.totals import read_totals


@pytest.fixture
def trips_path(spark, tmp_path) -> str:
    path = f"{tmp_path}/tables/trips.parquet"
    create_trips_df(spark, [trip(), trip(), trip("2024-02-01")]).write.parquet(path)
    return path


def run(name: str, /, **options: object) -> None:
    assert (
        main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        == 0
    )


def test_pipeline_from_landing_to_sql(spark, trips_path, lake, database, capsys):
    january_options = {"root": lake.root, "year": "2024", "month": "01"}
    run("land", trips=trips_path, root=lake.root)
    run("land", trips=trips_path, **january_options)
    capsys.readouterr()
    run("load-month", local_zone="UTC", **january_options)
    assert json.loads(capsys.readouterr().out)["side_rows"] == 1

    for job in ("backfill", "reload"):
        run(job, root=lake.root, local_zone="UTC")
    run("rehome", root=lake.root)
    run("compact", output=lake.processed)
    for job in ("build-mart", "stale-days"):
        run(job, root=lake.root, database=database)
    query = "SELECT count(*), min(pickup_time_local), (SELECT sum(total_trips) FROM daily_revenue) FROM processed"
    run(
        "sql",
        root=lake.root,
        database=database,
        query=query,
        save=f"{lake.root}/answer",
    )
    assert spark.read.parquet(f"{lake.root}/answer").collect() == [
        (3, "2024-01-15 08:30:00", 3)
    ]
    run("refresh-catalog", table=f"{database}.processed")


def test_jobs_process_typed_trips(spark, trips_path, lake, database):
    run("publish", trips=trips_path, root=lake.root, database=database)
    for job in ("merge-trips", "export", "sample"):
        run(job, trips=trips_path, output=f"{lake.root}/{job}")
    run("merge-mart", trips=trips_path, batch=1, output=f"{lake.root}/mart")
    run(
        "stream",
        job="daily-revenue",
        inbox=trips_path,
        output=f"{lake.root}/live",
        checkpoint=f"{lake.root}/state",
    )

    output_dfs = [
        spark.read.parquet(f"{lake.root}/{name}")
        for name in ("processed", "merge-trips", "export")
    ]
    assert [df.count() for df in output_dfs] == [3, 2, 3]
    assert column(read_totals(spark, f"{lake.root}/live"), "total_trips") == [1, 2]


def test_report_lists_corrupt_lines_from_landing_files(spark, lake, capsys):
    write_landing_file(lake, "2024/01/a.csv", make_csv_line(), "made-up junk")
    run("archive", root=lake.root, data_dir=f"{lake.root}/tables")
    run("report", name="quarantine_corrupt_lines", data_dir=f"{lake.root}/tables")
    assert "too_few_fields" in capsys.readouterr().out


def test_findings_and_processed_tables_are_published_with_prefix(spark, lake, database):
    write_landing_file(lake, "2024/01/a.csv", make_csv_line(), "made-up junk")
    catalog_options = {"root": lake.root, "database": database, "prefix": "cab_"}
    run("findings", **catalog_options)
    for job in ("reload-and-rehome", "verify"):
        run(job, root=lake.root)
    query = (
        "SELECT item, (SELECT count(*) FROM cab_processed) AS trips FROM cab_findings"
    )
    run("sql", query=query, save=f"{lake.root}/answer", **catalog_options)
    assert spark.read.parquet(f"{lake.root}/answer").collect() == [("made-up junk", 1)]


def test_validation_error_prints_message_and_exits_nonzero(spark, lake, capsys):
    write_landing_file(
        lake, "2024/01/a.csv", header=HEADER.replace("tip_amount", "tip")
    )
    assert (
        main(["load-month", "--root", lake.root, "--year", "2024", "--month", "01"])
        == 1
    )
    assert "tip_amount" in capsys.readouterr().err


def test_load_month_requires_year_and_month():
    with pytest.raises(SystemExit):
        main(["load-month", "--root", "lake"])
