"""Schema inference for raw JSON and CSV lines as DuckDB SQL."""

JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(raw_text) THEN
        CASE WHEN json_type(raw_text) = 'OBJECT' THEN raw_text::JSON END END AS object
    FROM raw_json_lines WHERE NOT regexp_full_match(raw_text, '\\s*')
)"""

JSON_FIELDS = f"""(
    SELECT line_id, feed, wave, entry.key AS field_name, CASE
        WHEN entry.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(entry.value AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type = 'OBJECT' THEN 'struct'
        WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM {JSON_OBJECTS} lines, json_each(lines.object) entry
)"""

JSON_SCHEMAS = f"""
SELECT feed, field_name, CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string' END AS data_type,
    count(kind) AS filled_rows, min(wave) AS first_wave
FROM {JSON_FIELDS} GROUP BY feed, field_name
"""

CSV_CELLS = r"""lines AS (
    SELECT line_id, wave, landing_file, raw_text,
        line_id = min(line_id) OVER (PARTITION BY wave, landing_file) AS is_header,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM raw_csv_lines
), cells AS (
    SELECT line.line_id, line.wave, line.is_header, unnest(header.fields) AS column_name, unnest(line.fields) AS field
    FROM lines line JOIN lines header USING (wave, landing_file)
    WHERE header.is_header AND len(header.fields) = len(line.fields)
        AND NOT regexp_full_match(line.raw_text, '\s*')
)"""

CSV_SCHEMAS = f"WITH {CSV_CELLS}" + r"""
SELECT wave, column_name, CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '-?\d+')) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(TRY_CAST(cell AS DATE)) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d')) = count(cell)
            THEN 'date'
        WHEN bool_and(cell IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS data_type,
    count(cell) AS filled_rows
FROM (SELECT *, CASE WHEN NOT is_header THEN field END AS cell FROM cells) GROUP BY wave, column_name
"""
