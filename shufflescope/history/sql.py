"""DuckDB reference SQL for the history queries, run against the tables in a data directory."""

from shufflescope.functions.sql import (
    extract_counter,
    to_gmt_timestamp,
    json_of_type,
    parse_run_labels,
    shuffle_mib,
)

_APPS = f"""
apps AS (
    SELECT app_id, name, {parse_run_labels("name")},
           attempts[1].start_time AS start_time, attempts[1].end_time AS end_time,
           attempts[1].spark_user AS spark_user, attempts[1].completed AS completed,
           {to_gmt_timestamp("attempts[1].start_time")} AS started_at, {to_gmt_timestamp("attempts[1].end_time")} AS ended_at,
           CASE WHEN ended_at >= started_at THEN (epoch_ms(ended_at) - epoch_ms(started_at)) / 1000 END AS runtime_sec
    FROM applications
),
runs AS (SELECT * FROM apps WHERE starts_with(name, 'Bench'))"""

_POLLS = f"""
pages AS (SELECT DISTINCT poll_id, fetched_at, {json_of_type("body", "ARRAY")} AS page FROM app_polls),
entries AS (
    SELECT poll_id, fetched_at, position::INT AS position, entry ->> '/id' AS app_id, entry ->> '/name' AS name,
           coalesce(json_array_length(entry, '/attempts'), 0)::INT AS n_attempts,
           entry ->> '/attempts/0/startTime' AS start_time, entry ->> '/attempts/0/endTime' AS end_time,
           (entry ->> '/attempts/0/completed')::BOOLEAN AS completed
    FROM (SELECT *, unnest(page::JSON[]) AS entry, generate_subscripts(page::JSON[], 1) AS position FROM pages)
)"""

_STAGES = f"""
lists AS (SELECT app_id, {json_of_type("body", "ARRAY")} AS list FROM stage_lists),
stages AS (
    SELECT app_id, position::INT AS position,
           (stage ->> '/stageId')::INT AS stage_id, (stage ->> '/attemptId')::INT AS attempt_id,
           stage ->> '/status' AS status,
           {extract_counter("stage", "/shuffleReadBytes")} AS read_bytes,
           {extract_counter("stage", "/shuffleWriteBytes")} AS write_bytes
    FROM (SELECT app_id, unnest(list::JSON[]) AS stage, generate_subscripts(list::JSON[], 1) AS position FROM lists)
),
shuffle_totals AS (
    SELECT app_id, coalesce(sum(read_bytes), 0)::BIGINT AS read_bytes,
           coalesce(sum(write_bytes), 0)::BIGINT AS write_bytes
    FROM lists LEFT JOIN stages USING (app_id) WHERE list IS NOT NULL GROUP BY app_id
)"""

_TASKS = f"""
details AS (SELECT app_id, stage_id, attempt_id, {json_of_type("body", "OBJECT")} AS detail FROM stage_details),
tasks AS (
    SELECT app_id, stage_id, attempt_id, task.key::BIGINT AS task_id, task.value ->> '/host' AS host,
           {extract_counter("task.value", "/taskMetrics/executorRunTime")} AS run_ms,
           {extract_counter("task.value", "/taskMetrics/memoryBytesSpilled")} AS memory_spill_bytes,
           {extract_counter("task.value", "/taskMetrics/diskBytesSpilled")} AS disk_spill_bytes,
           {extract_counter("task.value", "/taskMetrics/shuffleReadMetrics/remoteBytesRead")}
               + {extract_counter("task.value", "/taskMetrics/shuffleReadMetrics/localBytesRead")} AS task_read,
           {extract_counter("task.value", "/taskMetrics/shuffleWriteMetrics/bytesWritten")} AS task_write
    FROM (
        SELECT app_id, stage_id, attempt_id, unnest(map_entries((detail -> '/tasks')::MAP(VARCHAR, JSON))) AS task
        FROM details
    )
)"""

_SPILL_TOTALS = f"""{_STAGES}, {_TASKS},
spill_totals AS (
    SELECT app_id, coalesce(sum(memory_spill_bytes), 0)::BIGINT AS memory_spill_bytes,
           coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes,
           count(position) = count(detail) AS complete
    FROM lists
    LEFT JOIN stages USING (app_id)
    LEFT JOIN details USING (app_id, stage_id, attempt_id)
    LEFT JOIN tasks USING (app_id, stage_id, attempt_id)
    WHERE list IS NOT NULL GROUP BY app_id
)"""

_RUNTIME_COLUMNS = (
    "app_id, name, manager, workload, size_tag, start_time, end_time, runtime_sec"
)

RUNTIME_REPORT_SQL = f"WITH {_APPS} SELECT {_RUNTIME_COLUMNS} FROM apps"

RUN_DURATION_SQL = (
    f"WITH {_APPS} SELECT {_RUNTIME_COLUMNS} FROM runs WHERE runtime_sec IS NOT NULL"
)

SHUFFLE_VOLUME_REPORT_SQL = f"""
WITH {_APPS}, {_STAGES}
SELECT app_id, name, manager, workload, size_tag,
       {shuffle_mib("coalesce(read_bytes, 0)")} AS shuffle_read_mb,
       {shuffle_mib("coalesce(write_bytes, 0)")} AS shuffle_write_mb,
       t.app_id IS NOT NULL AS complete
FROM runs LEFT JOIN shuffle_totals t USING (app_id)
"""

SPILL_REPORT_SQL = f"""
WITH {_APPS}, {_SPILL_TOTALS}
SELECT app_id, name, manager, workload, size_tag,
       memory_spill_bytes / 1048576 AS spill_memory_mb, disk_spill_bytes / 1048576 AS spill_disk_mb, complete
FROM runs JOIN spill_totals USING (app_id)
"""

SCAN_APPLICATIONS_SQL = f"""
WITH {_POLLS}
SELECT poll_id, position, app_id, name, n_attempts,
       {to_gmt_timestamp("start_time")} AS started_at, {to_gmt_timestamp("end_time")} AS ended_at, completed
FROM entries
"""

SCAN_STAGES_SQL = f"""
WITH {_STAGES}
SELECT app_id, coalesce(position, 0) AS position, list IS NOT NULL AS readable,
       stage_id, attempt_id, status, read_bytes, write_bytes
FROM lists LEFT JOIN stages USING (app_id)
"""

SCAN_TASKS_SQL = f"WITH {_TASKS} SELECT * EXCLUDE (task_read, task_write) FROM tasks"

UNREADABLE_DOCUMENTS_SQL = f"""
WITH {_POLLS}, {_STAGES}, {_TASKS}
SELECT 'app_polls' AS source, 'polls/' || poll_id AS document FROM pages WHERE page IS NULL
UNION ALL SELECT 'stage_lists', app_id || '/stages' FROM lists WHERE list IS NULL
UNION ALL SELECT 'stage_details', concat(app_id, '/stages/', stage_id, '/', attempt_id)
          FROM details WHERE detail IS NULL
"""

FILTER_NAME_PREFIX_SQL = f"WITH {_APPS} SELECT app_id, name FROM runs"

PARSE_RUN_NAME_SQL = (
    f"WITH {_APPS} SELECT app_id, name, manager, workload, size_tag FROM apps"
)

PARSE_GMT_TIMESTAMP_SQL = f"""
SELECT app_id, position::INT AS position,
       {to_gmt_timestamp("attempt.start_time")} AS started_at, {to_gmt_timestamp("attempt.end_time")} AS ended_at
FROM (SELECT app_id, unnest(attempts) AS attempt, generate_subscripts(attempts, 1) AS position FROM applications)
"""

LATEST_RUNS_SQL = f"""
WITH {_APPS}
SELECT (row_number() OVER (ORDER BY started_at DESC, app_id DESC))::INT AS position, app_id, name, started_at
FROM runs WHERE started_at IS NOT NULL QUALIFY position <= 36
"""

EARLIEST_RUNS_SQL = f"""
WITH {_APPS}
SELECT (row_number() OVER (ORDER BY started_at, app_id))::INT AS position, app_id, name, started_at
FROM runs WHERE started_at IS NOT NULL QUALIFY position <= 36
"""

DETECT_SWEEPS_SQL = f"""
WITH {_APPS},
pauses AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY spark_user ORDER BY started_at) AS pause
    FROM runs WHERE spark_user IS NOT NULL AND started_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY spark_user ORDER BY started_at) AS sweep_no
    FROM pauses
)
SELECT spark_user, sweep_no::INT AS sweep_no, min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       count(*) AS n_runs, count(DISTINCT name) AS n_names
FROM numbered GROUP BY ALL
"""

JOIN_APP_STAGES_SQL = f"""
WITH {_APPS}, {_STAGES}
SELECT app_id, name, stage_id, attempt_id, status,
       coalesce(read_bytes, 0) AS read_bytes, coalesce(write_bytes, 0) AS write_bytes
FROM runs LEFT JOIN stages USING (app_id)
"""

JOIN_STAGE_TASKS_SQL = f"""
WITH {_APPS}, {_STAGES}, {_TASKS}
SELECT app_id, stage_id, attempt_id, name, task_id,
       coalesce(memory_spill_bytes, 0) AS memory_spill_bytes, coalesce(disk_spill_bytes, 0) AS disk_spill_bytes
FROM runs JOIN lists USING (app_id) LEFT JOIN stages USING (app_id) LEFT JOIN tasks USING (app_id, stage_id, attempt_id)
WHERE list IS NOT NULL
"""

SHUFFLE_IO_BY_APP_SQL = f"WITH {_STAGES} SELECT * FROM shuffle_totals"

SPILL_BY_APP_SQL = f"WITH {_SPILL_TOTALS} SELECT * FROM spill_totals"

BYTES_TO_MIB_SQL = f"""
WITH {_STAGES}
SELECT app_id, stage_id, attempt_id,
       {shuffle_mib("read_bytes")} AS shuffle_read_mb, {shuffle_mib("write_bytes")} AS shuffle_write_mb
FROM stages
"""

TELEMETRY_REFETCH_LIST_SQL = f"""
WITH {_STAGES}, {_TASKS}
SELECT app_id, 'stages' AS document, if(l.app_id IS NULL, 'missing', 'unreadable') AS problem
FROM applications LEFT JOIN lists l USING (app_id) WHERE list IS NULL
UNION
SELECT app_id, concat('stages/', stage_id, '/', attempt_id), if(d.app_id IS NULL, 'missing', 'unreadable')
FROM applications JOIN stages USING (app_id) LEFT JOIN details d USING (app_id, stage_id, attempt_id)
WHERE detail IS NULL
"""

STAGE_TASK_RECONCILIATION_SQL = f"""
WITH {_STAGES}, {_TASKS}
SELECT app_id, stage_id, attempt_id, count(task_id) AS n_tasks,
       read_bytes AS stage_read_bytes, coalesce(sum(task_read), 0)::BIGINT AS task_read_bytes,
       write_bytes AS stage_write_bytes, coalesce(sum(task_write), 0)::BIGINT AS task_write_bytes,
       stage_read_bytes = task_read_bytes AND stage_write_bytes = task_write_bytes AS agrees
FROM stages JOIN details USING (app_id, stage_id, attempt_id) LEFT JOIN tasks USING (app_id, stage_id, attempt_id)
WHERE detail IS NOT NULL
GROUP BY app_id, position, stage_id, attempt_id, read_bytes, write_bytes
"""

TOP_SPILLING_TASKS_SQL = f"""
WITH {_TASKS}
SELECT app_id,
       (row_number() OVER (PARTITION BY app_id ORDER BY disk_spill_bytes DESC, stage_id, attempt_id, task_id))::INT
           AS position,
       stage_id, attempt_id, task_id, disk_spill_bytes, memory_spill_bytes,
       disk_spill_bytes / sum(disk_spill_bytes) OVER (PARTITION BY app_id) AS share
FROM tasks WHERE disk_spill_bytes > 0 QUALIFY position <= 3
"""

UPSERT_APPLICATIONS_SQL = f"""
WITH {_APPS}, {_POLLS},
winners AS (
    SELECT app_id, name, start_time, end_time, completed, poll_id FROM entries WHERE app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, poll_id DESC, position) = 1
)
SELECT * FROM winners
UNION ALL SELECT app_id, name, start_time, end_time, completed, NULL FROM apps ANTI JOIN winners USING (app_id)
"""
