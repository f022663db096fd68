"""DuckDB reference implementations of the text queries expressible in plain SQL over a `documents` view."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, number, line || chr(10) || lead(line, 1) OVER later || chr(10) || lead(line, 2) OVER later AS three
    FROM lines WINDOW later AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT doc_id, number FROM windows WHERE regexp_matches(three, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest([number, number + 1, number + 2]) AS number, true AS gone FROM repeats
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           count(*) AS n_lines, count(gone) AS n_removed
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(rebuilt.text, documents.text) AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
