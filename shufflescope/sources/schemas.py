"""Table schemas for the benchmark data."""

_RUN_IDENTITY = "app_id STRING, campaign_id BIGINT, name STRING, manager STRING, workload STRING, size_tag STRING"

TABLE_SCHEMAS = {
    "record_lines": "dataset STRING, line_no BIGINT, line STRING",
    "pair_lines": "file_name STRING, line_no BIGINT, line STRING",
    "event_log": "app_id STRING, line_no BIGINT, line STRING",
    "applications": (
        "app_id STRING, name STRING, "
        "attempts ARRAY<STRUCT<start_time STRING, end_time STRING, spark_user STRING, completed BOOLEAN>>"
    ),
    "app_polls": "poll_id BIGINT, fetched_at TIMESTAMP_LTZ, body STRING",
    "stage_lists": "app_id STRING, body STRING",
    "stage_details": "app_id STRING, stage_id INT, attempt_id INT, body STRING",
    "campaigns": (
        "campaign_id BIGINT, cluster_name STRING, started_at TIMESTAMP_LTZ, "
        "workers INT, worker_cores INT, worker_memory_gb INT, "
        "sizes ARRAY<STRING>, managers ARRAY<STRING>, workloads ARRAY<STRING>"
    ),
    "runtime_runs": f"{_RUN_IDENTITY}, start_time STRING, end_time STRING, runtime_sec DOUBLE",
    "shuffle_runs": f"{_RUN_IDENTITY}, shuffle_read_mb DOUBLE, shuffle_write_mb DOUBLE",
    "spill_runs": f"{_RUN_IDENTITY}, spill_memory_mb DOUBLE, spill_disk_mb DOUBLE",
    "result_files": "campaign_id BIGINT, file_path STRING, bytes BIGINT, modified_at TIMESTAMP_LTZ",
}

# Metric columns of each run table.
RUN_MEASURES = {
    "runtime": ["runtime_sec"],
    "shuffle": ["shuffle_read_mb", "shuffle_write_mb"],
    "spill": ["spill_memory_mb", "spill_disk_mb"],
}

# Leading columns of the run tables written by a report. The campaign ID is added on archiving.
REPORT_COLUMNS = {
    table: [
        "app_id",
        "name",
        "manager",
        "workload",
        "size_tag",
        *time_columns,
        *RUN_MEASURES[table],
    ]
    for table, time_columns in {
        "runtime": ["start_time", "end_time"],
        "shuffle": [],
        "spill": [],
    }.items()
}

# Partial schemas for the history server's JSON responses, limited to the fields that are used.
APPLICATION_JSON = """STRUCT<
    id: STRING,
    name: STRING,
    attempts: ARRAY<STRUCT<startTime: STRING, endTime: STRING, sparkUser: STRING, completed: BOOLEAN>>
>"""

STAGE_JSON = """STRUCT<
    stageId: INT, attemptId: INT, status: STRING, shuffleReadBytes: BIGINT, shuffleWriteBytes: BIGINT
>"""

STAGE_DETAIL_JSON = """STRUCT<tasks: MAP<STRING, STRUCT<
    host: STRING,
    taskMetrics: STRUCT<
        executorRunTime: BIGINT,
        memoryBytesSpilled: BIGINT,
        diskBytesSpilled: BIGINT,
        shuffleReadMetrics: STRUCT<remoteBytesRead: BIGINT, localBytesRead: BIGINT>,
        shuffleWriteMetrics: STRUCT<bytesWritten: BIGINT>
    >
>>>"""

STAGE_SPILL_JSON = """STRUCT<tasks: MAP<STRING, STRUCT<
    taskMetrics: STRUCT<memoryBytesSpilled: BIGINT, diskBytesSpilled: BIGINT>
>>>"""
