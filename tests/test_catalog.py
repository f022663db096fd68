"""Tests for the partitioned store, its catalog table, the revenue mart and ad hoc SQL."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    parse_timestamp,
    column,
    list_data_files,
    write_landing_file,
    make_csv_line,
    trip,
    create_trips_df,
)
from tripmill.plans.adhoc import register_lake_layers, run_adhoc_sql
from tripmill.plans.publish import (
    publish_processed_trips,
    refresh_catalog,
    snapshot_partition_counts,
)
from tripmill.plans.revenue_mart import (
    build_marts,
    build_revenue_mart,
    read_mart,
    find_stale_mart_days,
)
from tripmill.schema import ENRICHED_SCHEMA, MissingColumnsError
from tripmill.sources.catalog import (
    CatalogChanges,
    create_database,
    register_csv,
    refresh_dataset,
    register_dataset,
)
from tripmill.sources.lake import Lake
from tripmill.sources.store import enrich_by_day, read_period, write_partitioned
from tripmill.sources.upload import land_csv


def create_enriched_trips(spark, *pickups: str | None):
    return enrich_by_day(create_trips_df(spark, map(trip, pickups)))


def test_read_period_prunes_partitions(spark, lake):
    write_partitioned(
        create_enriched_trips(
            spark, "2023-12-31", "2024-01-01", "2024-01-02", "2024-10-01", None
        ),
        lake.processed,
    )
    dates_by_period = {
        (2024, None, None): ["2024-01-01", "2024-01-02", "2024-10-01"],
        (2024, 1, None): ["2024-01-01", "2024-01-02"],
        (2024, None, "2024-01-02"): ["2024-01-02"],
        (2024, 2, None): [],
    }
    for period, dates in dates_by_period.items():
        period_df = read_period(spark, lake.processed, *period)
        assert (column(period_df, "date"), len(period_df.inputFiles())) == (
            dates,
            len(dates),
        )
        assert period_df.schema.simpleString() == ENRICHED_SCHEMA.simpleString()
    with pytest.raises(ValueError, match="does not lie in"):
        read_period(spark, lake.processed, 2024, 2, "2024-01-02")


def test_publish_fully_overwrites_previous_dataset(spark, lake, database):
    publish_processed_trips(
        create_trips_df(spark, [trip("2023-05-01")]), lake.processed, database, "city_"
    )
    publish_processed_trips(
        create_trips_df(spark, [trip(), trip(None)]), lake.processed, database, "city_"
    )
    assert column(spark.table(f"{database}.city_processed"), "date") == [
        "2024-01-15",
        None,
    ]
    assert not Path(lake.processed, "year=2023").exists()


def test_refresh_detects_schema_and_partition_changes(spark, lake, database):
    write_partitioned(
        create_enriched_trips(spark, "2023-12-31", "2024-01-01", None), lake.processed
    )
    table = register_dataset(spark, lake.processed, database)
    counts_before = snapshot_partition_counts(spark, table)
    with_toll_df = create_enriched_trips(spark, "2024-01-01", "2024-01-02").withColumn(
        "toll", F.lit(6.5)
    )
    write_partitioned(with_toll_df, lake.processed, replace="nothing")
    shutil.rmtree(f"{lake.processed}/year=2023")
    files_before = list_data_files(lake.processed)

    expected = [
        ("partition", "2023-12-31", "deprecated", 1, 0),
        ("partition", "2024-01-01", "kept", 1, 2),
        ("partition", "2024-01-02", "added", 0, 1),
        ("partition", "none", "kept", 1, 1),
        ("column", "toll", "added", 0, 2),
    ]
    assert_same_rows(refresh_catalog(spark, table, counts_before), expected)
    assert column(spark.table(table), "toll") == [6.5, 6.5, None, None]
    assert list_data_files(lake.processed) == files_before
    assert refresh_dataset(spark, table) == CatalogChanges([], [], [], deprecated=False)


def test_table_is_deprecated_while_it_has_no_data_files(spark, lake, database):
    def refresh_deprecation_status() -> tuple[bool, str]:
        changes = refresh_dataset(spark, table)
        return (
            changes.deprecated,
            spark.sql(f"SHOW TBLPROPERTIES {table} ('deprecated')").first().value,
        )

    write_partitioned(create_enriched_trips(spark, "2024-01-01", None), lake.processed)
    table = register_dataset(spark, lake.processed, database)
    for path in list_data_files(lake.processed):
        path.unlink()
    assert refresh_deprecation_status() == (True, "true")
    assert spark.sql(f"SHOW PARTITIONS {table}").isEmpty()

    write_partitioned(create_enriched_trips(spark, "2024-02-01"), lake.processed)
    assert refresh_deprecation_status() == (False, "false")
    shutil.rmtree(lake.processed)
    assert refresh_deprecation_status() == (True, "true")


def test_register_dataset_does_not_drop_managed_table(spark, lake, database):
    create_database(spark, database)
    spark.range(3).write.saveAsTable(f"{database}.processed")
    with pytest.raises(ValueError, match="not an external table"):
        register_dataset(spark, lake.processed, database)
    assert spark.table(f"{database}.processed").count() == 3


def test_register_csv_with_custom_delimiter_and_schema_inference(spark, lake):
    path = write_landing_file(lake, "flat/a.csv", "7;a,b", header="cab;note")
    csv_df = spark.table(
        register_csv(spark, str(path), "cabs", delimiter=";", detect_types=True)
    )
    assert (csv_df.dtypes, csv_df.collect()) == (
        [("cab", "int"), ("note", "string")],
        [(7, "a,b")],
    )


def test_rebuild_overwrites_upload_and_mart(spark, lake, database):
    build_revenue_mart(
        create_trips_df(spark, [trip("2024-01-01")]), lake.flat, database
    )
    mart_df = build_revenue_mart(
        create_trips_df(spark, [trip(None), trip(), trip()]), lake.flat, database
    )
    assert mart_df.select("pickup_day", "total_trips").collect() == [
        (parse_timestamp("2024-01-15").date(), 2),
        (None, 1),
    ]


def test_failed_strict_build_preserves_previous_mart(spark, lake, database):
    write_landing_file(lake, "flat/a.csv", make_csv_line())
    build_marts(spark, lake.flat, database, strict=True)
    write_landing_file(lake, "flat/b.csv", make_csv_line(pickup_latitude="north"))
    with pytest.raises(Exception, match="unreadable pickup_latitude: north"):
        build_marts(spark, lake.flat, database, strict=True)
    assert column(read_mart(spark, database), "total_trips") == [1]
    build_marts(spark, lake.flat, database)
    assert column(read_mart(spark, database), "total_trips") == [2]


def test_mart_build_rejects_mismatched_csv_headers(spark, lake, database):
    write_landing_file(
        lake,
        "flat/a.csv",
        make_csv_line(),
        header=HEADER.replace("total_amount", "total"),
    )
    with pytest.raises(MissingColumnsError, match="total_amount"):
        build_marts(spark, lake.flat, database)

    reversed_header = ",".join(reversed(HEADER.split(",")))
    write_landing_file(lake, "flat/a.csv", make_csv_line())
    write_landing_file(
        lake,
        "flat/b.csv",
        make_csv_line(header=reversed_header),
        header=reversed_header,
    )
    with pytest.raises(Exception, match="header does not conform"):
        build_marts(spark, lake.flat, database)


def test_view_reflects_new_files_but_mart_is_stale_until_rebuilt(spark, lake, database):
    build_revenue_mart(
        create_trips_df(spark, map(trip, ["2024-01-01", "2024-01-02", None])),
        lake.flat,
        database,
    )
    land_csv(
        create_trips_df(spark, map(trip, ["2024-01-03", None])), lake.root, append=True
    )
    expected_stale_days = [
        (parse_timestamp("2024-01-03").date(), 0, 1, "missing"),
        (None, 1, 2, "stale"),
    ]
    assert_same_rows(find_stale_mart_days(spark, database), expected_stale_days)
    build_marts(spark, lake.flat, database)
    assert find_stale_mart_days(spark, database).isEmpty()


@pytest.mark.parametrize(
    "spelling",
    [str, os.path.relpath, "file://{}/".format],
    ids=["absolute", "relative", "uri"],
)
def test_register_lake_layers_restores_missing_catalog_entries(
    spark, lake, database, spelling
):
    lake = Lake(spelling(lake.root))
    create_database(spark, database, lake.database(database))
    build_revenue_mart(create_trips_df(spark, [trip()] * 2), lake.flat, database)
    write_partitioned(
        create_enriched_trips(spark, "2024-01-15", "2024-01-16"), lake.processed
    )
    spark.sql(f"DROP TABLE {database}.daily_revenue")

    register_lake_layers(spark, lake.root, database)
    query = """
        SELECT total_trips, season, (SELECT count(*) FROM raw_trips), (SELECT sum(tip_amount) FROM staged_trips)
        FROM daily_revenue JOIN processed ON date = string(pickup_day)
        WHERE date = :day
    """
    assert run_adhoc_sql(spark, database, query, {"day": "2024-01-15"}).collect() == [
        (2, "Winter", 2, 6.0)
    ]
    assert spark.catalog.currentDatabase() == "default"
