"""DuckDB SQL that defines the expected results of the dataset queries over a data folder's tables."""

from shufflescope.functions.sql import parse_int

# Parse each field independently.
RECORD_KEYS = f"""
record_keys AS (
    SELECT dataset, line_no, line,
           {parse_int("f[1]")} AS id, {parse_int("f[2]")} AS value, {parse_int("f[3]")} AS skew_key
    FROM (SELECT *, string_split(line, ',') AS f FROM record_lines)
)"""

RECORDS = f"""{RECORD_KEYS},
judged AS (
    SELECT *, CASE WHEN len(string_split(rtrim(line, ','), ',')) <> 3 THEN 'field_count'
                   WHEN id IS NULL OR value IS NULL OR skew_key IS NULL THEN 'bad_integer'
                   ELSE 'ok' END AS status
    FROM record_keys
),
records AS (SELECT * FROM judged WHERE status = 'ok')"""

PAIRS = f"""
pairs AS (
    SELECT file_name, line_no, line, {parse_int("f[1]")} AS k, {parse_int("f[2]")} AS v
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM pair_lines)
    WHERE len(f) = 2 AND k IS NOT NULL AND v IS NOT NULL
)"""

SCAN_LINES_SQL = "SELECT dataset, line FROM record_lines"

EXTRACT_INT_FIELD_SQL = (
    f"WITH {RECORD_KEYS} SELECT dataset, line_no, id, value, skew_key FROM record_keys"
)

PARSE_PAIRS_SQL = f"WITH {PAIRS} SELECT file_name, line_no, k, v FROM pairs"

WRITE_RECORDS_CSV_SQL = (
    f"WITH {RECORDS} SELECT id::BIGINT AS id, value, skew_key FROM records"
)

INGEST_RECORDS_SQL = f"""
WITH {RECORDS}
SELECT dataset, line_no, j.status, r.id, r.value, r.skew_key
FROM judged j LEFT JOIN records r USING (dataset, line_no)
"""

DATASET_PROFILE_SQL = f"""
WITH {RECORDS}
SELECT dataset, count(*) AS n_lines, sum(strlen(l.line) + 1)::BIGINT AS file_bytes,
       count(id) AS n_records, count(DISTINCT id) AS distinct_ids, avg(value) AS mean_value,
       count(*) FILTER (skew_key = 1) / nullif(count(id), 0) AS hot_share,
       count(*) FILTER (skew_key BETWEEN 2 AND 10) / nullif(count(id), 0) AS warm_share,
       count(*) FILTER (value NOT BETWEEN 0 AND 1000000 OR skew_key NOT BETWEEN 1 AND 1000000) AS out_of_range
FROM record_lines l LEFT JOIN records USING (dataset, line_no)
GROUP BY dataset
"""

LADDER_CONSISTENCY_SQL = f"""
WITH {RECORDS},
steps AS (
    SELECT dataset, lead(dataset) OVER (ORDER BY count(*), dataset) AS next_dataset FROM record_lines GROUP BY dataset
),
ids AS (
    SELECT dataset, id, count(*) AS n, list_sort(list(DISTINCT [value, skew_key])) AS contents FROM records GROUP BY ALL
)
SELECT s.dataset, s.next_dataset, count(a.id) AS n_ids,
       count(*) FILTER (a.n > 1) AS repeated_ids,
       count(a.id) - count(b.id) AS missing_ids,
       count(*) FILTER (a.contents <> b.contents) AS changed_ids
FROM steps s
LEFT JOIN ids a ON a.dataset = s.dataset
LEFT JOIN ids b ON b.dataset = s.next_dataset AND b.id = a.id
WHERE s.next_dataset IS NOT NULL
GROUP BY ALL
"""

SORT_ORDER_CHECK_SQL = f"""
WITH {RECORD_KEYS},
keys AS (
    SELECT dataset, line_no, unnest(['id', 'skew_key']) AS sort_field, unnest([id, skew_key]) AS k FROM record_keys
),
steps AS (
    SELECT *, k < lag(k) OVER (PARTITION BY dataset, sort_field, k IS NULL ORDER BY line_no) AS descends FROM keys
)
SELECT dataset, sort_field, count(k) AS n_keys, count(*) FILTER (descends) AS descents,
       min(line_no) FILTER (descends) AS first_descent_line, descents = 0 AS is_sorted
FROM steps GROUP BY dataset, sort_field
"""

KEY_SKEW_PROFILE_SQL = f"""
WITH {RECORD_KEYS},
counts AS (SELECT skew_key, count(*) AS n FROM record_keys WHERE skew_key IS NOT NULL GROUP BY ALL)
SELECT skew_key, n, n / sum(n) OVER () AS share, rank() OVER (ORDER BY n DESC) AS key_rank,
       n * 100 >= sum(n) OVER () AS is_hot
FROM counts
"""

COMBINE_BENEFIT_SQL = f"""
WITH {PAIRS}
SELECT file_name, count(*) - count(k) AS rejected_lines, count(k) AS group_records,
       count(DISTINCT k) AS reduce_records,
       (group_records - reduce_records) / nullif(group_records, 0) AS saved_share
FROM pair_lines LEFT JOIN pairs USING (file_name, line_no)
GROUP BY file_name
"""
