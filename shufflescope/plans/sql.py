"""DuckDB reference SQL for the planning queries, over the tables of a data folder."""

from shufflescope.archive.sql import repaired
from shufflescope.datasets.sql import PAIRS

GRID = """
grid AS (
    SELECT campaign_id,
           (row_number() OVER (
               PARTITION BY campaign_id
               ORDER BY list_position(sizes, size_tag), list_position(managers, manager),
                        list_position(workloads, workload)
           ))::INT AS run_no,
           size_tag, manager, workload,
           concat('Bench-', manager, '-', workload, '-', size_tag) AS run_name,
           concat(manager, '_', workload, '_', size_tag) AS output_label
    FROM (
        SELECT DISTINCT *
        FROM campaigns, unnest(sizes) s(size_tag), unnest(managers) m(manager), unnest(workloads) w(workload)
    )
    WHERE size_tag IS NOT NULL AND manager IS NOT NULL AND workload IS NOT NULL
)"""

EXPERIMENT_GRID_SQL = f"WITH {GRID} SELECT * FROM grid"

MISSING_RUNS_SQL = f"""
WITH {GRID}
SELECT campaign_id, size_tag, manager, workload, count(app_id) AS unfinished_runs
FROM grid LEFT JOIN {repaired("runtime_runs")} USING (campaign_id, size_tag, manager, workload)
GROUP BY ALL HAVING count(runtime_sec) = 0
"""

OUTPUT_COMPLETION_CHECK_SQL = """
WITH files AS (
    SELECT DISTINCT *, string_split(file_path, '/') AS parts,
           len(parts) = 2 AND starts_with(parts[2], 'part-') AS is_data
    FROM result_files
)
SELECT campaign_id, parts[1] AS folder, bool_or(parts[2:] = ['_SUCCESS']) AS succeeded,
       count(*) FILTER (is_data) AS data_files, coalesce(sum(bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       bool_or(len(parts) > 2 AND parts[2] = '_temporary') AS has_leftovers
FROM files WHERE len(parts) > 1 GROUP BY ALL
"""

PARTITION_LOAD_PROFILE_SQL = f"""
WITH {PAIRS},
counts AS (SELECT k, count(*) AS n, unnest([4, 32, 200]) AS n_partitions FROM pairs GROUP BY k),
placed AS (SELECT *, (k % n_partitions + n_partitions) % n_partitions AS partition_id FROM counts),
reducers AS (
    SELECT n_partitions, unnest(range(n_partitions))::INT AS partition_id FROM unnest([4, 32, 200]) t(n_partitions)
)
SELECT n_partitions, partition_id, coalesce(sum(n), 0)::BIGINT AS n_rows, count(k) AS n_keys,
       first(k ORDER BY n DESC, k) AS top_key, coalesce(max(n), 0) AS top_key_rows,
       n_rows * n_partitions / (SELECT nullif(count(*), 0) FROM pairs) AS load_ratio
FROM reducers LEFT JOIN placed USING (n_partitions, partition_id)
GROUP BY n_partitions, partition_id
"""
