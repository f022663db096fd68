"""DuckDB SQL equivalents of the readers."""

from tripmill.functions import duckdb_sql as sql
from tripmill.operators.duckdb_sql import ENRICHED_TRIPS


def fields(line: str) -> str:
    raw_fields = (
        f"""regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*"|"[^"]*$)*)', 1)"""
    )
    return f"""[regexp_replace(piece, '^"([^"]*(?:"[^",]*"[^"]*)*)"$', '\\1') FOR piece IN {raw_fields}]"""


def _expand_for_columns(template: str) -> str:
    return ", ".join(template.replace("@", name) for name in sql.COLUMNS)


PARSED_LINES = f"""
WITH split AS (
    SELECT *, {fields("header")} AS names, {fields("line")} AS fields
    FROM landing_files JOIN landing_lines USING (file_id)
    WHERE trim(line, ' ') <> ''
), bound AS (
    SELECT *, {_expand_for_columns("fields[list_position(names, '@')] AS @_text")} FROM split
), typed AS (
    SELECT *, {", ".join(f"{sql.parse_column(name, name + '_text')} AS {name}" for name in sql.COLUMNS)} FROM bound
), judged AS (
    SELECT *, concat_ws(',', {_expand_for_columns("CASE WHEN @ IS NULL AND trim(@_text, ' ') <> '' THEN '@' END")}) AS bad
    FROM typed
)
SELECT * REPLACE ({sql.truncate_to_int("passenger_count")} AS passenger_count),
       CASE WHEN len(fields) <> len(names) OR bad <> '' THEN line END AS corrupt_record
FROM judged
"""

CURRENT_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE replaced_at IS NULL"

FILE_HEADERS = f"""
SELECT *, [name FOR name IN {sql.COLUMNS} IF NOT list_contains(names, name)] AS missing
FROM (SELECT *, {fields("header")} AS names FROM landing_files)
"""

LANDED_TRIPS = (
    f"SELECT file_id, line_no, {sql.COLUMN_LIST}, corrupt_record FROM ({CURRENT_LINES})"
)

RAW_CSV_ROWS = (
    "SELECT nullif(translate(COLUMNS(*), chr(13) || chr(10), '  '), '') FROM trip_texts"
)

TRIPS_BY_PERIOD = f"""
SELECT period, enriched.*
FROM (VALUES ('2023'), ('2024-02'), ('2024-01-20')) periods(period)
JOIN ({ENRICHED_TRIPS}) enriched ON starts_with(date, period)
"""
