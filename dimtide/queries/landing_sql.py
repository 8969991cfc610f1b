"""DuckDB SQL equivalents of the queries in ``queries.landing``."""

from dimtide.model import CUSTOMER
from dimtide.queries.sql_fragments import (
    ATTRIBUTES,
    DIFFERS_EMPTY,
    OPEN_END_TIME,
    RECORD_COLUMNS,
    first_row_per_group,
    merge_loads_sql,
    end_time_as_string,
)

_IS_SELECTED = r"regexp_full_match(file_path, '.*customer_.*\.csv')"
_IS_VALID = "(len(fields) = 8 AND regexp_full_match(fields[1], '(-?[0-9]{1,18})?'))"
_POSITIONAL_COLUMNS = "try_cast(fields[1] AS BIGINT) AS customer_id, " + ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(CUSTOMER.attributes, 2)
)
_LINES = f"""(
    SELECT DISTINCT *, string_split(line_text, ',') AS fields
    FROM landing_lines WHERE {_IS_SELECTED}
)"""
_RECORDS = f"""(
    SELECT file_path, line_no, landed_at AS load_time, {_POSITIONAL_COLUMNS}
    FROM {_LINES} WHERE line_no <> 1 AND {_IS_VALID}
)"""
_LAST_PER_ARRIVAL = first_row_per_group(
    _RECORDS, "customer_id, load_time", "file_path DESC, line_no DESC"
)

LANDED_FILE_LIST = f"""
SELECT file_path, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    max(landed_at) AS last_modified, {_IS_SELECTED} AS is_selected
FROM (SELECT DISTINCT * FROM landing_lines)
GROUP BY file_path
"""

LANDED_FILE_ORDER = rf"""
WITH named AS (
    SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder, min(landed_at) AS landed_at,
        regexp_extract(file_path, 'customer_([0-9]{{14}})\.csv$', 1) AS digits,
        try_strptime(digits, '%Y%m%d%H%M%S') AS parsed
    FROM landing_lines WHERE {_IS_SELECTED} GROUP BY file_path
), files AS (
    SELECT file_path, folder, landed_at, if(year(parsed) > 0, parsed, NULL) AS file_time FROM named
)
SELECT *,
    row_number() OVER (PARTITION BY folder ORDER BY file_time NULLS LAST, file_path) AS batch_order,
    EXISTS (
        SELECT 1 FROM files newer
        WHERE newer.folder = f.folder AND newer.file_time > f.file_time
            AND newer.landed_at < f.landed_at
    ) AS is_late
FROM files f
"""

INGEST_STATUS = rf"""
SELECT file_path,
    count(*) FILTER (line_no <> 1 AND {_IS_VALID}) AS rows_loaded,
    count(*) FILTER (line_no <> 1 AND NOT {_IS_VALID}) AS rows_rejected,
    count(*) FILTER (line_no <> 1 AND {_IS_VALID} AND fields[1] = '') AS null_ids,
    bool_or(
        line_no = 1 AND regexp_full_match(line_text, '\x{{FEFF}}?[[:ascii:]]*')
        AND lower(ltrim(line_text, chr(65279))) = '{",".join(CUSTOMER.columns)}'
    ) AS header_ok,
    CASE WHEN rows_loaded + rows_rejected = 0 THEN 'empty' WHEN rows_rejected = 0 THEN 'loaded'
        WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS status
FROM {_LINES}
GROUP BY file_path
"""

INGEST_REJECTS = f"""
SELECT file_path, line_no, line_text, len(fields)::INT AS field_count,
    if(len(fields) = 8, 'bad_id', 'field_count') AS reason
FROM {_LINES}
WHERE line_no <> 1 AND NOT {_IS_VALID}
"""

INGEST_LANDED_FILES = f"SELECT file_path, {RECORD_COLUMNS} FROM {_RECORDS}"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
INGEST_QUOTED_FILES = f"""
WITH unquoted AS (
    SELECT file_path, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)
    ] AS fields
    FROM {_LINES} WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+')
)
SELECT file_path, {_POSITIONAL_COLUMNS} FROM unquoted WHERE {_IS_VALID}
"""

BULK_COPY_CLEAN_FILES = f"""
SELECT NULL AS file_path, {RECORD_COLUMNS} FROM customer_raw
UNION ALL
SELECT file_path, {RECORD_COLUMNS} FROM {_RECORDS}
WHERE file_path NOT IN (SELECT file_path FROM ({INGEST_REJECTS}))
"""

FILES_TO_SCD1_DIMENSION = merge_loads_sql(
    "customer_dim", _LAST_PER_ARRIVAL, DIFFERS_EMPTY
)

FILES_TO_SCD2_HISTORY = end_time_as_string(f"""
WITH changes AS (
    SELECT * FROM {_LAST_PER_ARRIVAL}
    QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM
        lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY load_time)
)
SELECT {RECORD_COLUMNS}, load_time AS start_time, lead(load_time, 1, {OPEN_END_TIME}) OVER later AS end_time,
    lead(load_time) OVER later IS NULL AS is_current
FROM changes
WINDOW later AS (PARTITION BY customer_id ORDER BY load_time)
""")
