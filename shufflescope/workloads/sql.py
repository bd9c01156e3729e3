"""DuckDB reference SQL for the workload queries, run against the tables in a data directory."""

from shufflescope.datasets.sql import PAIRS, RECORD_KEYS

COUNT_BY_KEY_SQL = f"""
WITH {RECORD_KEYS}
SELECT value AS k, count(*) AS n, concat('(', value, ',', count(*), ')') AS line
FROM record_keys WHERE value IS NOT NULL GROUP BY value
"""

SUM_BY_KEY_SQL = f"""
WITH {PAIRS}
SELECT k, sum(v)::BIGINT AS total, concat('(', k, ',', sum(v), ')') AS line FROM pairs GROUP BY k
"""

GROUP_THEN_SUM_SQL = f"""
WITH {PAIRS},
groups AS (SELECT k, list_sum(list(v))::BIGINT AS total FROM pairs GROUP BY k)
SELECT k, total, concat('(', k, ',', total, ')') AS line FROM groups
"""

SALTED_AGGREGATE_SQL = f"""
WITH {RECORD_KEYS}
SELECT skew_key, count(*) AS n, sum(value)::BIGINT AS total
FROM record_keys WHERE value IS NOT NULL AND skew_key IS NOT NULL GROUP BY skew_key
"""

WRITE_PAIRS_TEXT_SQL = f"""
WITH {PAIRS}
SELECT k, count(*) AS n, concat('(', k, ',', count(*), ')') AS line FROM pairs GROUP BY k
"""

WRITE_SORTED_TEXT_SQL = f"WITH {PAIRS} SELECT row_number() OVER (ORDER BY k, v, line) AS position, line FROM pairs"

WORKLOAD_SWEEP_SQL = f"""
WITH {RECORD_KEYS},
keyed AS (
    SELECT dataset, line, unnest(['reduce', 'sort', 'sort-skew']) AS workload, unnest([value, id, skew_key]) AS k
    FROM record_keys
),
by_key AS (
    SELECT dataset, workload, k, count(*) AS n,
           if(workload = 'reduce', 1, count(*)) AS n_written,
           if(workload = 'reduce', strlen(concat('(', k, ',', count(*), ')')) + 1, sum(strlen(line) + 1)) AS n_bytes
    FROM keyed GROUP BY dataset, workload, k
)
SELECT dataset, workload,
       concat('Bench-sort-', workload, '-', dataset) AS run_name,
       concat('sort_', workload, '_', dataset) AS output_label,
       coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS rejected_lines,
       coalesce(sum(n_written) FILTER (k IS NOT NULL), 0)::BIGINT AS output_lines,
       coalesce(sum(n_bytes) FILTER (k IS NOT NULL), 0)::BIGINT AS output_bytes,
       min(k) AS min_key, max(k) AS max_key
FROM by_key GROUP BY dataset, workload
"""
