"""Staging layer: casts raw string trips to the eleven typed columns that the mart is built on.

The casts are SQL strings, so that a catalog view can store the same expressions that `stage_trips`
applies. Unlike enrichment, staging leaves amounts unrounded and rounds passenger counts half to even.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import NUMBER_PATTERN, TIME_PATTERN
from tripmill.schema import TIME_COLUMNS, TRIP_COLUMNS, require_columns


def stage_trips(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the eleven string columns and drop any others. No rows are dropped.

    An unparseable value becomes null or, if `strict`, fails any query that reads its row.
    """
    validated = (
        require_columns(raw).filter(_assert_parseable_sql())
        if strict
        else require_columns(raw)
    )
    return validated.selectExpr(*_staged_columns_sql())


def staging_query(relation: str, strict: bool = False) -> str:
    """Build the SELECT statement equivalent to `stage_trips` for a named relation."""
    where_clause = f" WHERE {_assert_parseable_sql()}" if strict else ""
    return f"SELECT {', '.join(_staged_columns_sql())} FROM {relation}{where_clause}"


def staged_value(name: str) -> Column:
    """Return the staging cast expression for one string column."""
    return F.expr(_cast_sql(name))


def _cast_sql(name: str) -> str:
    pattern, sql_type = (
        (TIME_PATTERN, "TIMESTAMP_NTZ")
        if name in TIME_COLUMNS
        else (NUMBER_PATTERN, "DOUBLE")
    )
    cast_expr = (
        f"CASE WHEN {name} RLIKE r'{pattern}' THEN try_cast({name} AS {sql_type}) END"
    )
    return (
        f"try_cast(rint({cast_expr}) AS INT)"
        if name == "passenger_count"
        else cast_expr
    )


def _staged_columns_sql() -> list[str]:
    return [f"{_cast_sql(name)} AS {name}" for name in TRIP_COLUMNS]


def _assert_parseable_sql() -> str:
    """Build a SQL predicate that raises on an unparseable, non-blank value and is otherwise true.

    Used as a row filter, it also validates columns that a query does not select.
    """
    when_clauses = " ".join(
        f"WHEN trim({name}) <> '' AND ({_cast_sql(name)}) IS NULL "
        f"THEN raise_error(concat('unreadable {name}: ', {name}))"
        for name in TRIP_COLUMNS
    )
    return f"CASE {when_clauses} ELSE true END"
