"""DuckDB reference queries that compute each live table's final contents from the tables in a data directory."""

from shufflescope.datasets.sql import PAIRS, RECORD_KEYS
from shufflescope.eventlog.sql import EVENTS
from shufflescope.plans.sql import GRID

STREAM_COUNT_BY_KEY_SQL = f"""
WITH {RECORD_KEYS} SELECT value AS k, count(*) AS n FROM record_keys WHERE value IS NOT NULL GROUP BY value
"""

STREAM_SUM_BY_KEY_SQL = f"WITH {PAIRS} SELECT k, sum(v)::BIGINT AS total, count(*) AS n FROM pairs GROUP BY k"

STREAM_RUN_TOTALS_SQL = f"WITH {EVENTS} SELECT * FROM run_totals"

STREAM_SHUFFLE_WINDOWS_SQL = f"""
WITH {EVENTS}
SELECT time_bucket(INTERVAL 10 MINUTE, epoch_ms(finish_ms)) AS window_start,
       count(*) AS task_ends, count(DISTINCT app_id) AS n_apps, sum(read_bytes)::BIGINT AS read_bytes,
       sum(write_bytes)::BIGINT AS write_bytes, sum(disk_spill_bytes)::BIGINT AS disk_spill_bytes
FROM ends GROUP BY ALL
"""

STREAM_OPEN_TASKS_SQL = f"""
WITH {EVENTS}
SELECT app_id, task_id, stage_id, attempt_id, host, launch_ms
FROM events ANTI JOIN ends USING (app_id, task_id)
WHERE kind = 'SparkListenerTaskStart'
QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY line_no) = 1
"""

STREAM_CAMPAIGN_PROGRESS_SQL = f"""
WITH {GRID},
markers AS (SELECT campaign_id, output_label || '/_SUCCESS' AS file_path FROM grid)
SELECT campaign_id, count(DISTINCT m.file_path) AS planned, count(DISTINCT f.file_path) AS done,
       max(modified_at) AS last_done_at, done = planned AND done > 0 AS complete
FROM campaigns LEFT JOIN markers m USING (campaign_id) LEFT JOIN result_files f USING (campaign_id, file_path)
GROUP BY campaign_id
"""
