"""DuckDB SQL reference queries for the jobs in `ingest`."""

_INTEGER_PATTERN = r"'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_DATE_PATTERN = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

_VALID_FIELDS_PREDICATE = f"""
    regexp_full_match(date, {_DATE_PATTERN}) AND try_cast(date AS DATE) >= DATE '0001-01-01'
    AND regexp_full_match(store_nbr, {_INTEGER_PATTERN}) AND try_cast(store_nbr AS BIGINT) IS NOT NULL
    AND regexp_full_match(item_nbr, {_INTEGER_PATTERN}) AND try_cast(item_nbr AS BIGINT) IS NOT NULL
    AND (unit_sales IN ('', 'NaN') OR regexp_full_match(unit_sales, {_DECIMAL_PATTERN}))
    AND lower(onpromotion) IN ('', 'true', 'false')
"""

_TYPED_FIELDS = """
    try_cast(date AS DATE) AS date,
    try_cast(store_nbr AS BIGINT) AS store_nbr, try_cast(item_nbr AS BIGINT) AS item_nbr,
    try_cast(nullif(unit_sales, 'NaN') AS DOUBLE) AS unit_sales,
    lower(onpromotion) = 'true' AS onpromotion
"""

INGEST_SALES_CSV = rf"""
    WITH split AS (
        SELECT list_transform(string_split(line, ','),
                              lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
        FROM sales_csv_lines),
    texts AS (
        SELECT fields[1] AS id, fields[2] AS date, fields[3] AS store_nbr, fields[4] AS item_nbr,
               fields[5] AS unit_sales, fields[6] AS onpromotion
        FROM split WHERE len(fields) = 6),
    typed AS (
        SELECT try_cast(id AS BIGINT) AS id, {_TYPED_FIELDS} FROM texts
        WHERE regexp_full_match(id, {_INTEGER_PATTERN}) AND {_VALID_FIELDS_PREDICATE})
    SELECT * REPLACE (CASE WHEN unit_sales < 0 THEN 0 ELSE unit_sales END AS unit_sales)
    FROM typed WHERE id IS NOT NULL
"""

_LOOKUP_COLUMNS = {
    "store_master": ("store_nbr", "city", "state", "type", "cluster"),
    "item_catalog": ("item_nbr", "family", "class", "perishable"),
    "oil_prices": ("date", "price"),
}

LOAD_LOOKUP_CSVS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           CASE WHEN bool_and(regexp_full_match(text, {_INTEGER_PATTERN})) THEN 'integer'
                WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN})) THEN 'decimal'
                WHEN bool_and(regexp_full_match(text, {_DATE_PATTERN})) THEN 'date'
                ELSE 'text' END AS kind,
           count(*) AS n_rows, count(*) - count(text) AS n_null, count(DISTINCT text) AS n_distinct
    FROM (SELECT nullif("{column}"::VARCHAR, '') AS text FROM {table})
    """
    for table, columns in _LOOKUP_COLUMNS.items()
    for position, column in enumerate(columns, start=1)
)

IMPORT_PLANNER_SHEETS = rf"""
    WITH split AS (SELECT sheet_id, regexp_split_to_array(csv_text, '\r?\n') AS lines
                   FROM planner_sheets),
    headed AS (
        SELECT *, list_transform(string_split(lines[1], ','), lambda name: CASE trim(name, ' ')
            WHEN 'Datum' THEN 'date' WHEN 'Filialnr.' THEN 'store_nbr'
            WHEN 'Artikelnr.' THEN 'item_nbr' WHEN 'Stückzahlen' THEN 'unit_sales'
            WHEN 'Aktion' THEN 'onpromotion' WHEN 'Familie' THEN 'family'
            WHEN 'Family' THEN 'family' ELSE trim(name, ' ') END) AS header,
            list_filter(header, lambda name: name IN (
                'date', 'store_nbr', 'item_nbr', 'unit_sales', 'onpromotion', 'family')) AS known
        FROM split),
    numbered AS (
        SELECT sheet_id, header, generate_subscripts(lines, 1) AS line_no,
               string_split(unnest(lines), ',') AS fields
        FROM headed
        WHERE len(known) = list_unique(known)
          AND list_has_all(known, ['date', 'store_nbr', 'item_nbr', 'unit_sales'])),
    texts AS (
        SELECT sheet_id, line_no,
               fields[list_position(header, 'date')] AS date,
               fields[list_position(header, 'store_nbr')] AS store_nbr,
               fields[list_position(header, 'item_nbr')] AS item_nbr,
               fields[list_position(header, 'unit_sales')] AS unit_sales,
               coalesce(fields[list_position(header, 'onpromotion')], '') AS onpromotion,
               coalesce(fields[list_position(header, 'family')], 'UNKNOWN') AS family
        FROM numbered WHERE line_no > 1 AND len(fields) = len(header))
    SELECT sheet_id, line_no, {_TYPED_FIELDS}, nullif(family, '') AS family
    FROM texts WHERE {_VALID_FIELDS_PREDICATE}
"""
