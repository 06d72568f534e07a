"""DuckDB reference SQL for the queries in :mod:`tripcast.plans.deliveries`."""

from tripcast.plans.inputs_sql import TRIPS_CTE, expand_template
from tripcast.schemas import BIGINT, DOUBLE, LABELLED_TRIPS, STRING, TIMESTAMP_NTZ

_COLUMNS = expand_template("#", LABELLED_TRIPS.names)

# Cast expression for each data type; ``#`` is the placeholder for the raw string field.
_CONVERSIONS = {
    STRING: "nullif(#, '')",
    BIGINT: "CASE WHEN regexp_full_match(#, '-?[0-9]{1,18}') THEN #::BIGINT END",
    DOUBLE: r"CASE WHEN regexp_full_match(#, '-?[0-9]{1,18}(\.[0-9]+)?') THEN #::DOUBLE END",
    TIMESTAMP_NTZ: """CASE WHEN length(#) = 19 AND # >= '0001'
        AND strftime(TRY_CAST(# AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = # THEN #::TIMESTAMP END""",
}

# ``texts`` aligns each line's fields to the labelled schema, with nulls for missing columns.
_FIELDS = """
fields AS (
    SELECT *, CASE WHEN starts_with(file_name, 'train') THEN 'train' ELSE 'test' END AS split,
        string_split(line_text, ',') AS parts,
        len(parts) = CASE WHEN split = 'train' THEN 11 ELSE 9 END AS fits_layout,
        CASE WHEN split = 'train' THEN parts ELSE parts[:3] || [NULL] || parts[4:] END AS texts
    FROM trip_lines WHERE line_text <> '' AND split_part(line_text, ',', 1) <> 'id')"""

_VALUES = ", ".join(
    f"{expand_template(_CONVERSIONS[field.dataType], [f'texts[{position}]'])} AS {field.name}"
    for position, field in enumerate(LABELLED_TRIPS, start=1)
)
_UNFIT = ", ".join(
    f"CASE WHEN {name} IS NULL AND texts[{position}] <> '' THEN '{name}' END"
    for position, name in enumerate(LABELLED_TRIPS.names, start=1)
)

PARSED = f"""{_FIELDS},
parsed AS (
    SELECT *, [name FOR name IN [{_UNFIT}] IF name IS NOT NULL] AS unfit,
        CASE WHEN NOT fits_layout THEN 'field_count' WHEN id IS NULL THEN 'missing_id'
             WHEN len(unfit) > 0 THEN 'bad_value' END AS reason
    FROM (SELECT *, {_VALUES} FROM fields)),
latest AS (
    SELECT split, {_COLUMNS}, line_id FROM parsed WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY delivered_at DESC, line_id DESC) = 1)
"""

EXPORT_TRIPS_CSV = f"""
WITH {TRIPS_CTE}
SELECT * REPLACE ({expand_template("nullif(#, '') AS #", ["id", "store_and_fwd_flag"])})
FROM (SELECT split, {_COLUMNS} FROM trips)"""

INGEST_TRIP_CSV = f"""
WITH {PARSED} SELECT line_id, split, {_COLUMNS} FROM parsed WHERE reason IS NULL"""

QUARANTINE_TRIP_LINES = f"""
WITH {PARSED}
SELECT line_id, file_name, reason,
    CASE WHEN reason = 'bad_value' THEN unfit ELSE [] END AS bad_columns, line_text
FROM parsed WHERE reason IS NOT NULL"""

INFER_CSV_COLUMN_TYPES = f"""
WITH {_FIELDS}
SELECT file_name, column_name,
    CASE count(nullif(text, ''))
        WHEN 0 THEN 'empty'
        WHEN count({expand_template(_CONVERSIONS[BIGINT], ["text"])}) THEN 'bigint'
        WHEN count({expand_template(_CONVERSIONS[DOUBLE], ["text"])}) THEN 'double'
        WHEN count({expand_template(_CONVERSIONS[TIMESTAMP_NTZ], ["text"])}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(nullif(text, '')) AS filled_count
FROM (SELECT file_name, unnest({LABELLED_TRIPS.names}) AS column_name, unnest(texts) AS text
      FROM fields WHERE fits_layout)
WHERE text IS NOT NULL GROUP BY file_name, column_name"""

UPSERT_TRIP_DELIVERIES = f"""
WITH {TRIPS_CTE}, {PARSED}
SELECT {_COLUMNS}, line_id FROM latest WHERE split = 'train'
UNION ALL
SELECT DISTINCT {_COLUMNS}, NULL FROM trips ANTI JOIN latest USING (split, id)
WHERE split = 'train'"""
