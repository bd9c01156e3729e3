"""DuckDB reference SQL for the event log queries, run against the tables in a data directory."""

from shufflescope.functions.sql import (
    extract_counter,
    json_of_type,
    parse_run_labels,
    shuffle_mib,
)

EVENTS = f"""
events AS (
    SELECT app_id, line_no, e, e ->> '/Event' AS kind,
           coalesce(e ->> '/Stage ID', e ->> '/Stage Info/Stage ID')::INT AS stage_id,
           coalesce(e ->> '/Stage Attempt ID', e ->> '/Stage Info/Stage Attempt ID')::INT AS attempt_id,
           (e ->> '/Task Info/Task ID')::BIGINT AS task_id, e ->> '/Task Info/Host' AS host,
           (e ->> '/Task Info/Launch Time')::BIGINT AS launch_ms, (e ->> '/Task Info/Finish Time')::BIGINT AS finish_ms
    FROM (SELECT DISTINCT app_id, line_no, {json_of_type("line", "OBJECT")} AS e FROM event_log)
),
ends AS (
    SELECT * EXCLUDE (e), e ->> '/Task End Reason/Reason' AS reason,
           reason IS NOT DISTINCT FROM 'Success' AS ok,
           {extract_counter("e", "/Task Metrics/Executor Run Time")} AS run_ms,
           {extract_counter("e", "/Task Metrics/Executor CPU Time")} AS cpu_ns,
           {extract_counter("e", "/Task Metrics/JVM GC Time")} AS gc_ms,
           {extract_counter("e", "/Task Metrics/Shuffle Read Metrics/Fetch Wait Time")} AS wait_ms,
           {extract_counter("e", "/Task Metrics/Input Metrics/Bytes Read")} AS input_bytes,
           {extract_counter("e", "/Task Metrics/Shuffle Read Metrics/Remote Bytes Read")} AS remote_bytes,
           {extract_counter("e", "/Task Metrics/Shuffle Read Metrics/Local Bytes Read")} AS local_bytes,
           remote_bytes + local_bytes AS read_bytes,
           {extract_counter("e", "/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written")} AS write_bytes,
           {extract_counter("e", "/Task Metrics/Memory Bytes Spilled")} AS memory_spill_bytes,
           {extract_counter("e", "/Task Metrics/Disk Bytes Spilled")} AS disk_spill_bytes
    FROM events WHERE kind = 'SparkListenerTaskEnd'
),
app_starts AS (
    SELECT app_id, e ->> '/App Name' AS name, e ->> '/User' AS spark_user, (e ->> '/Timestamp')::BIGINT AS start_ms
    FROM events WHERE kind = 'SparkListenerApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1
),
app_ends AS (
    SELECT app_id, (e ->> '/Timestamp')::BIGINT AS end_ms, true AS ended
    FROM events WHERE kind = 'SparkListenerApplicationEnd'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1
),
run_totals AS (
    SELECT app_id, name, coalesce(ended, false) AS finished, end_ms - start_ms AS runtime_ms,
           count(line_no) AS task_ends,
           coalesce(sum(read_bytes), 0)::BIGINT AS read_bytes, coalesce(sum(write_bytes), 0)::BIGINT AS write_bytes,
           coalesce(sum(memory_spill_bytes), 0)::BIGINT AS memory_spill_bytes,
           coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
    FROM app_starts FULL JOIN app_ends USING (app_id) FULL JOIN ends USING (app_id)
    GROUP BY ALL
)"""

_STAGE_GRAPH = f"""{EVENTS},
completions AS (SELECT *, e -> '/Stage Info' AS info FROM events WHERE kind = 'SparkListenerStageCompleted'),
stages AS (
    SELECT app_id, stage_id,
           sum(greatest((info ->> '/Completion Time')::BIGINT - (info ->> '/Submission Time')::BIGINT, 0))::BIGINT
               AS stage_ms,
           max((info ->> '/Number of Tasks')::BIGINT) AS width,
           count(DISTINCT attempt_id) FILTER ((info ->> '/Failure Reason') IS NOT NULL) AS failed_attempts
    FROM completions GROUP BY ALL
),
edges AS (
    SELECT DISTINCT c.app_id, c.stage_id AS child, c.parent
    FROM (SELECT app_id, stage_id, unnest((info -> '/Parent IDs')::INT[]) AS parent FROM completions) c
    JOIN stages p ON p.app_id = c.app_id AND p.stage_id = c.parent
    WHERE c.parent < c.stage_id
)"""

SCAN_EVENT_LOG_SQL = f"""
WITH {EVENTS} SELECT app_id, line_no, e IS NULL AS damaged, kind, stage_id, attempt_id, task_id FROM events
"""

EVENT_LOG_APPLICATIONS_SQL = f"""
WITH {EVENTS}
SELECT app_id, name, spark_user, start_ms, end_ms, coalesce(ended, false) AS finished,
       count(*) AS n_lines, count(*) - count(e) AS bad_lines
FROM events LEFT JOIN app_starts USING (app_id) LEFT JOIN app_ends USING (app_id)
GROUP BY ALL
"""

EVENT_LOG_STAGES_SQL = f"""
WITH {EVENTS}
SELECT app_id, v.stage_id, v.attempt_id,
       CASE WHEN count(*) FILTER (v.kind = 'SparkListenerStageCompleted') = 0 THEN 'ACTIVE'
            WHEN count(e ->> '/Stage Info/Failure Reason') FILTER (v.kind = 'SparkListenerStageCompleted') > 0
                THEN 'FAILED'
            ELSE 'COMPLETE' END AS status,
       count(ok) AS task_ends, count(*) FILTER (NOT ok) AS failed_ends,
       coalesce(sum(read_bytes), 0)::BIGINT AS read_bytes, coalesce(sum(write_bytes), 0)::BIGINT AS write_bytes
FROM events v LEFT JOIN ends USING (app_id, line_no)
WHERE v.kind IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted', 'SparkListenerTaskEnd')
GROUP BY app_id, v.stage_id, v.attempt_id
"""

EVENT_LOG_TASKS_SQL = f"""
WITH {EVENTS}
SELECT app_id, line_no, stage_id, attempt_id, task_id, host, reason, launch_ms, finish_ms,
       read_bytes, write_bytes, memory_spill_bytes, disk_spill_bytes
FROM ends
"""

EVENT_LOG_RUN_REPORT_SQL = f"""
WITH {EVENTS}
SELECT app_id, name, {parse_run_labels("name")}, runtime_ms / 1000 AS runtime_sec,
       {shuffle_mib("read_bytes")} AS shuffle_read_mb, {shuffle_mib("write_bytes")} AS shuffle_write_mb,
       memory_spill_bytes / 1048576 AS spill_memory_mb, disk_spill_bytes / 1048576 AS spill_disk_mb
FROM run_totals WHERE starts_with(name, 'Bench')
"""

STAGE_TASK_SKEW_SQL = f"""
WITH {EVENTS}
SELECT app_id, stage_id, attempt_id, count(*) AS n_tasks,
       median(read_bytes) AS median_read_bytes, max(read_bytes) AS max_read_bytes,
       median(run_ms) AS median_run_ms, max(run_ms) AS max_run_ms,
       max_read_bytes / nullif(sum(read_bytes), 0) AS top_read_share, max_run_ms / nullif(median_run_ms, 0) AS time_skew
FROM ends WHERE ok GROUP BY app_id, stage_id, attempt_id
"""

STRAGGLER_TASKS_SQL = f"""
WITH {EVENTS}
SELECT app_id, line_no, stage_id, attempt_id, task_id, host, run_ms,
       median(run_ms) OVER peers AS median_run_ms, read_bytes + input_bytes AS data_bytes,
       if(data_bytes > 1.5 * median(data_bytes) OVER peers, 'data_skew', 'other') AS cause
FROM ends WHERE ok
WINDOW peers AS (PARTITION BY app_id, stage_id, attempt_id)
QUALIFY count(*) OVER peers >= 3 AND run_ms > 1.5 * median_run_ms
"""

TASK_TIME_BREAKDOWN_SQL = f"""
WITH {EVENTS}
SELECT {parse_run_labels("name")}, count(DISTINCT app_id) AS n_apps, count(*) AS task_ends, sum(run_ms)::BIGINT AS run_ms,
       sum(cpu_ns) / 1000000 / nullif(sum(run_ms), 0) AS cpu_share,
       sum(gc_ms) / nullif(sum(run_ms), 0) AS gc_share,
       sum(wait_ms) / nullif(sum(run_ms), 0) AS fetch_wait_share
FROM ends JOIN app_starts USING (app_id)
WHERE regexp_full_match(name, 'Bench-([^-]+)-(.+)-([0-9]+m)')
GROUP BY 1, 2, 3
"""

RETRY_OVERHEAD_SQL = f"""
WITH {EVENTS}
SELECT app_id, count(*) AS task_ends, count(*) FILTER (NOT ok) AS wasted_ends,
       count(DISTINCT stage_id) FILTER (attempt_id > 0) AS retried_stages,
       coalesce(sum(run_ms) FILTER (NOT ok), 0)::BIGINT AS wasted_run_ms,
       coalesce(sum(read_bytes) FILTER (NOT ok), 0)::BIGINT AS wasted_read_bytes,
       coalesce(sum(write_bytes) FILTER (NOT ok), 0)::BIGINT AS wasted_write_bytes,
       wasted_run_ms / nullif(sum(run_ms), 0) AS wasted_time_share
FROM ends GROUP BY app_id
"""

TASK_CONCURRENCY_SQL = f"""
WITH {EVENTS},
intervals AS (SELECT DISTINCT app_id, task_id, launch_ms, finish_ms FROM ends WHERE finish_ms > launch_ms),
periods AS (
    SELECT app_id, at_ms, sum(sum(step)) OVER in_time AS level, lead(at_ms) OVER in_time - at_ms AS length
    FROM (SELECT app_id, unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS step FROM intervals)
    GROUP BY app_id, at_ms
    WINDOW in_time AS (PARTITION BY app_id ORDER BY at_ms)
),
totals AS (
    SELECT app_id, count(*) AS n_intervals, sum(finish_ms - launch_ms)::BIGINT AS task_ms FROM intervals GROUP BY ALL
)
SELECT app_id, n_intervals, task_ms, max(level)::BIGINT AS peak_tasks,
       first(at_ms ORDER BY level DESC, at_ms) AS peak_at_ms,
       (sum(length) FILTER (level > 0))::BIGINT AS busy_ms,
       coalesce(sum(length) FILTER (level = 1), 0)::BIGINT AS solo_ms
FROM totals JOIN periods USING (app_id) GROUP BY ALL
"""

HOST_SHUFFLE_LOAD_SQL = f"""
WITH {EVENTS},
days AS (
    SELECT epoch_ms(finish_ms)::DATE AS utc_day, host, count(*) AS task_ends,
           sum(remote_bytes)::BIGINT AS remote_bytes, sum(local_bytes)::BIGINT AS local_bytes,
           sum(write_bytes)::BIGINT AS write_bytes, sum(disk_spill_bytes)::BIGINT AS disk_spill_bytes
    FROM ends GROUP BY ALL
)
SELECT *, remote_bytes / nullif(remote_bytes + local_bytes, 0) AS remote_share,
       (remote_bytes + local_bytes)
           / nullif(avg(remote_bytes + local_bytes) OVER (PARTITION BY utc_day), 0) AS load_ratio
FROM days
"""

SHUFFLE_FILE_COUNTS_SQL = f"""
WITH {EVENTS},
stages AS (
    SELECT app_id, stage_id, (e ->> '/Stage Info/Number of Tasks')::BIGINT AS n,
           (e -> '/Stage Info/Parent IDs')::INT[] AS parents
    FROM events WHERE kind = 'SparkListenerStageSubmitted'
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY attempt_id, line_no) = 1
)
SELECT DISTINCT c.app_id, c.stage_id, p.stage_id AS parent_stage_id, p.n AS map_tasks, c.n AS reduce_tasks,
       p.n * c.n AS hash_files, 2 * p.n AS sort_files
FROM (SELECT *, unnest(parents) AS parent FROM stages) c JOIN stages p ON p.app_id = c.app_id AND p.stage_id = c.parent
"""

# Traverses every path in the stage DAG, whereas the Spark query follows only the longest.
STAGE_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE {_STAGE_GRAPH},
chains AS (
    SELECT app_id, stage_id, stage_ms AS ms, 1 AS n FROM stages
    UNION
    SELECT s.app_id, s.stage_id, c.ms + s.stage_ms, c.n + 1
    FROM chains c
    JOIN edges g ON g.app_id = c.app_id AND g.parent = c.stage_id
    JOIN stages s ON s.app_id = g.app_id AND s.stage_id = g.child
),
longest AS (SELECT app_id, stage_id, max(ms) AS path_ms, max(n) AS depth FROM chains GROUP BY ALL),
via AS (
    SELECT g.app_id, g.child AS stage_id, first(parent ORDER BY path_ms DESC, parent) AS critical_parent
    FROM edges g JOIN longest l ON l.app_id = g.app_id AND l.stage_id = g.parent GROUP BY ALL
)
SELECT app_id, stage_id, stage_ms, path_ms, critical_parent, depth
FROM stages JOIN longest USING (app_id, stage_id) LEFT JOIN via USING (app_id, stage_id)
"""

FAILED_STAGE_IMPACT_SQL = f"""
WITH RECURSIVE {_STAGE_GRAPH},
lineage AS (
    SELECT app_id, child, parent AS ancestor FROM edges
    UNION
    SELECT l.app_id, l.child, g.parent FROM lineage l JOIN edges g ON g.app_id = l.app_id AND g.child = l.ancestor
),
upstream AS (
    SELECT l.app_id, child AS stage_id, count(*) AS n, sum(width) AS n_tasks
    FROM lineage l JOIN stages s ON s.app_id = l.app_id AND s.stage_id = l.ancestor GROUP BY ALL
),
downstream AS (SELECT app_id, ancestor AS stage_id, count(*) AS n FROM lineage GROUP BY ALL)
SELECT app_id, stage_id, failed_attempts, coalesce(u.n, 0) AS upstream_stages,
       coalesce(u.n_tasks, 0)::BIGINT AS upstream_tasks, coalesce(d.n, 0) AS downstream_stages
FROM stages LEFT JOIN upstream u USING (app_id, stage_id) LEFT JOIN downstream d USING (app_id, stage_id)
WHERE failed_attempts > 0
"""

SESSION_JOB_REPORT_SQL = f"""
WITH RECURSIVE {EVENTS},
stage_events AS (
    SELECT app_id, stage_id, kind, e -> '/Stage Info' AS info FROM events
    WHERE kind IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted', 'SparkListenerTaskEnd')
      AND stage_id IS NOT NULL
),
stages AS (
    SELECT app_id, stage_id,
           bool_or(kind = 'SparkListenerStageCompleted' AND (info ->> '/Failure Reason') IS NULL) AS completed,
           min((info ->> '/Submission Time')::BIGINT) AS submitted_ms,
           max((info ->> '/Completion Time')::BIGINT) AS completed_ms
    FROM stage_events GROUP BY ALL
),
links AS (
    SELECT DISTINCT c.app_id, unnest([c.stage_id, c.parent]) AS here, unnest([c.parent, c.stage_id]) AS there
    FROM (SELECT app_id, stage_id, unnest((info -> '/Parent IDs')::INT[]) AS parent FROM stage_events) c
    JOIN stages p ON p.app_id = c.app_id AND p.stage_id = c.parent
),
reached(app_id, origin, stage_id) AS (
    SELECT s.app_id, s.stage_id, s.stage_id
    FROM stages s ANTI JOIN links l ON l.app_id = s.app_id AND l.here = s.stage_id AND l.there < l.here
    UNION
    SELECT r.app_id, r.origin, l.there
    FROM reached r JOIN links l ON l.app_id = r.app_id AND l.here = r.stage_id AND l.there > r.origin
),
jobs AS (SELECT app_id, stage_id, min(origin) AS first_stage_id FROM reached GROUP BY ALL)
SELECT app_id, first_stage_id, count(DISTINCT stage_id) AS n_stages, bool_and(completed) AS finished,
       min(submitted_ms) AS start_ms, max(completed_ms) - min(submitted_ms) AS runtime_ms, count(line_no) AS task_ends,
       coalesce(sum(read_bytes), 0)::BIGINT AS read_bytes, coalesce(sum(write_bytes), 0)::BIGINT AS write_bytes,
       coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM stages JOIN jobs USING (app_id, stage_id) LEFT JOIN ends USING (app_id, stage_id)
GROUP BY ALL
"""
