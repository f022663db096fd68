"""Tests comparing each deterministic query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from tripmill.sources import duckdb_sql as sources_sql
from tripmill.sources import queries as sources


def test_query_raw_csv_supports_custom_delimiter(spark, awkward_tables):
    result = sources.query_raw_csv(spark, awkward_tables, delimiter="\t")
    assert_matches_sql(result, awkward_tables, sources_sql.RAW_CSV_ROWS)
