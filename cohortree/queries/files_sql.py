"""SQL equivalents of the file queries."""

_FIELD = '"(?:[^"]|"")*"|[^",]*'

RECORD_FIELDS = f"""CASE WHEN regexp_full_match(line_text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN
    [nullif(if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f), '')
     FOR f IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)] END"""


def _parse_integer_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS {data_type}) END"


def parse_finite_decimal_sql(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


WIDE_FILE_CELLS = f"""
WITH lines AS (
    SELECT *, {RECORD_FIELDS} AS fields, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM wide_lines
), headings AS (
    SELECT file_name, fields AS header, unnest(list_distinct(fields)) AS heading FROM lines WHERE is_header
)
SELECT line_id, try_cast(heading AS INT) AS year, split_part(file_name, '_', 1) AS indicator_name,
       fields[1] AS country, fields[list_position(header, 'Code')] AS code,
       {parse_finite_decimal_sql("fields[list_position(header, heading)]")} AS amount
FROM lines JOIN headings USING (file_name)
WHERE NOT is_header AND len(fields) = len(header) AND fields[1] IS NOT NULL AND regexp_full_match(heading, '[0-9]{{4}}')
"""

NAMED_PANEL_FIELDS = f"""
SELECT line_id, f[1] AS row_index, f[2] AS country, f[3] AS year, f[4] AS co2, f[5] AS gdp
FROM (SELECT line_id, {RECORD_FIELDS} FROM panel_lines) AS split (line_id, f)
"""

_TYPED_NUMBERS = f"{_parse_integer_sql('t.year', 'INT')} AS year, {parse_finite_decimal_sql('t.co2')} AS co2, {parse_finite_decimal_sql('t.gdp')} AS gdp"

TYPED_PANEL_LINES = f"""
SELECT line_id, {_parse_integer_sql("t.row_index", "BIGINT")} AS row_index, country, {_TYPED_NUMBERS}
FROM ({NAMED_PANEL_FIELDS}) t
"""

RAW_AND_PARSED_NUMBERS = f"""
SELECT line_id, t.year AS year_text, t.co2 AS co2_text, t.gdp AS gdp_text, {_TYPED_NUMBERS}
FROM ({NAMED_PANEL_FIELDS}) t
"""

EXPORTED_PANEL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY country, year, row_id) - 1 AS row_index, country, year, co2, gdp
    FROM panel_points WHERE year IS NOT NULL AND country <> '')
WHERE NOT isnan(co2) AND NOT isnan(gdp)
"""

PUBLISHED_RESULTS = "SELECT * REPLACE (nullif(country, '') AS country) FROM saved_results WHERE year IS NOT NULL"

REPUBLISHED_RESULTS = (
    f"{PUBLISHED_RESULTS} AND year BETWEEN 1990 AND 2013 AND label IS NOT NULL"
)
