"""Tests for reading and writing CSV files on disk. Malformed lines are synthetic test data."""

import gzip
import math
from pathlib import Path

import pytest
from tests.samples import parse_timestamp, column, create_trips_df
from tripmill.audits.landing import file_version_diff, quarantine_corrupt_lines
from tripmill.operators.enrich import enrich_trips
from tripmill.sources.upload import land_csv
from tripmill.toolkit.files import FileSystem


@pytest.mark.parametrize(
    "period", [("2024", None), ("2024", "1"), ("2024", ".."), ("", "")]
)
def test_land_csv_rejects_incomplete_or_malformed_year_month(spark, lake, period):
    with pytest.raises(ValueError, match="four and two digits"):
        land_csv(create_trips_df(spark, []), lake.root, *period)
