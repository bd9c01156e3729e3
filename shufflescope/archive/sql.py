"""DuckDB reference SQL for the archive queries, run against the tables in a data directory."""

from shufflescope.functions.sql import parse_size_tag


def repaired(table: str) -> str:
    """Build a subquery that deduplicates a run table, repairs its labels and adds ``repaired`` and ``size_num``."""
    return f"""(
    SELECT *, {parse_size_tag("size_tag")} AS size_num
    FROM (
        SELECT DISTINCT * REPLACE (
            if(size_tag = 'skew', 'sort-skew', workload) AS workload,
            if(size_tag = 'skew', string_split(name, '-')[-1], size_tag) AS size_tag
        ), size_tag IS NOT DISTINCT FROM 'skew' AS repaired
        FROM {table}
    )
)"""


_LABELLED_FILTER = (
    "size_num IS NOT NULL AND manager IS NOT NULL AND workload IS NOT NULL"
)
_STANDARD_FILTER = "size_num IS NOT NULL AND manager IN ('hash', 'sort') AND workload IN ('reduce', 'sort', 'sort-skew')"
_SHUFFLE_RUNS = (
    f"(SELECT DISTINCT *, {parse_size_tag('size_tag')} AS size_num FROM shuffle_runs)"
)
_TIMED_RUNS = f"timed AS (SELECT * FROM {repaired('runtime_runs')} WHERE {_LABELLED_FILTER} AND runtime_sec > 0)"

_MANAGER_COMPARISONS = f"""{_TIMED_RUNS},
contests AS (
    SELECT campaign_id, workload, size_num,
           avg(runtime_sec) FILTER (manager = 'hash') AS hash_sec,
           avg(runtime_sec) FILTER (manager = 'sort') AS sort_sec,
           sort_sec / hash_sec AS ratio
    FROM timed WHERE manager IN ('hash', 'sort') GROUP BY campaign_id, workload, size_num
)"""


def _build_series_sql(runs: str, measures: str, condition: str = "true") -> str:
    return f"""
SELECT campaign_id, workload, manager,
       (row_number() OVER (PARTITION BY campaign_id, workload, manager ORDER BY size_num, app_id))::INT AS point_no,
       size_num, app_id, {measures}
FROM {runs} WHERE {_STANDARD_FILTER} AND {condition}
"""


def _build_gap_fill_sql(measure: str, output_col: str) -> str:
    return f"""
WITH points AS (
    SELECT campaign_id, manager, workload, size_num AS x, {measure} AS y FROM {_SHUFFLE_RUNS} WHERE {_LABELLED_FILTER}
    QUALIFY row_number() OVER (PARTITION BY campaign_id, manager, workload, size_num ORDER BY app_id DESC) = 1
),
anchored AS (
    SELECT campaign_id, manager, workload, p.x, p.y,
           max(a.x) FILTER (a.x < p.x AND a.y > 0) AS x0, arg_max(a.y, a.x) FILTER (a.x < p.x AND a.y > 0) AS y0,
           min(a.x) FILTER (a.x > p.x AND a.y > 0) AS x1, arg_min(a.y, a.x) FILTER (a.x > p.x AND a.y > 0) AS y1
    FROM points p JOIN points a USING (campaign_id, manager, workload) GROUP BY ALL
),
lined AS (SELECT *, CASE WHEN y = 0 THEN y0 + (y1 - y0) * (x - x0) / (x1 - x0) END AS on_line FROM anchored)
SELECT campaign_id, manager, workload, x AS size_num, y AS measured_mb,
       coalesce(on_line, y) AS {output_col}, on_line IS NOT NULL AS filled
FROM lined
"""


REPAIR_RUN_LABELS_SQL = " UNION ALL ".join(f"""
SELECT '{source}' AS source, app_id, campaign_id, manager, workload, size_tag, size_num, repaired
FROM {repaired(f"{source}_runs")}
""" for source in ("runtime", "spill"))

FORMAT_RUN_NAME_SQL = f"""
SELECT app_id, 'Bench-' || manager || '-' || workload || '-' || size_tag AS run_name,
       run_name IS NOT DISTINCT FROM name AS agrees
FROM {repaired("runtime_runs")} WHERE run_name IS NOT NULL
"""

SIZE_TAG_TO_NUM_SQL = f"""
SELECT size_tag, size_num, size_num || 'm' AS size_label, count(*) AS n_runs
FROM {repaired("runtime_runs")} GROUP BY ALL
"""

EXCLUDE_SIZES_SQL = f"""
SELECT app_id, campaign_id, manager, workload, size_num, spill_memory_mb, spill_disk_mb
FROM {repaired("spill_runs")} WHERE size_num <> 64
"""

MERGE_RUN_TABLES_SQL = f"""
SELECT app_id, coalesce(r.campaign_id, s.campaign_id, p.campaign_id) AS campaign_id,
       coalesce(r.name, s.name, p.name) AS name, coalesce(r.manager, s.manager, p.manager) AS manager,
       coalesce(r.workload, s.workload, p.workload) AS workload,
       coalesce(r.size_tag, s.size_tag, p.size_tag) AS size_tag,
       runtime_sec, shuffle_read_mb, shuffle_write_mb, spill_memory_mb, spill_disk_mb,
       list_count([r.app_id, s.app_id, p.app_id])::INT AS n_sources
FROM {repaired("runtime_runs")} r
FULL JOIN {repaired("shuffle_runs")} s USING (app_id)
FULL JOIN {repaired("spill_runs")} p USING (app_id)
"""

SCAN_METRICS_CSV_SQL = "SELECT * FROM runtime_runs"

WRITE_METRICS_CSV_SQL = "SELECT DISTINCT * FROM shuffle_runs"

RUNTIME_PIVOT_SQL = f"""
SELECT campaign_id, size_num,
       avg(runtime_sec) FILTER (workload = 'reduce') AS reduce_sec,
       avg(runtime_sec) FILTER (workload = 'sort') AS sort_sec,
       avg(runtime_sec) FILTER (workload = 'sort-skew') AS sort_skew_sec
FROM {repaired("runtime_runs")}
WHERE size_num IS NOT NULL AND runtime_sec IS NOT NULL AND workload IN ('reduce', 'sort', 'sort-skew')
GROUP BY ALL
"""

RUNTIME_SERIES_SQL = _build_series_sql(repaired("runtime_runs"), "runtime_sec")

SPILL_SERIES_SQL = _build_series_sql(
    repaired("spill_runs"), "spill_memory_mb, spill_disk_mb", "size_num <> 64"
)

METRIC_SERIES_SQL = _build_series_sql(
    _SHUFFLE_RUNS, "shuffle_read_mb, shuffle_write_mb"
)

DISTINCT_SIZES_SQL = f"""
SELECT DISTINCT campaign_id, workload, size_num,
       (dense_rank() OVER (PARTITION BY campaign_id, workload ORDER BY size_num))::INT AS position,
       size_num || 'm' AS size_label
FROM {repaired("spill_runs")} WHERE workload IS NOT NULL AND size_num <> 64
"""

SHUFFLE_WRITE_GAP_FILL_SQL = _build_gap_fill_sql("shuffle_write_mb", "write_mb")

INTERPOLATE_ZERO_GAPS_SQL = _build_gap_fill_sql("shuffle_read_mb", "read_mb")

SCALING_TREND_SQL = f"""
WITH {_TIMED_RUNS},
means AS (SELECT campaign_id, manager, workload, size_num, avg(runtime_sec) AS mean_sec FROM timed GROUP BY ALL)
SELECT *, size_num / mean_sec AS million_rows_per_sec, lag(size_num) OVER series AS prev_size_num,
       mean_sec / lag(mean_sec) OVER series AS growth, growth * prev_size_num / size_num AS relative_growth
FROM means WINDOW series AS (PARTITION BY campaign_id, manager, workload ORDER BY size_num)
"""

SCALING_LINEARITY_SQL = f"""
WITH fits AS (
    SELECT campaign_id, manager, workload, count(*) AS n_points,
           avg(size_num) AS mean_x, avg(shuffle_read_mb) AS mean_y,
           count(DISTINCT size_num) > 1 AS has_line, count(DISTINCT shuffle_read_mb) = 1 AS is_flat,
           covar_pop(shuffle_read_mb, size_num) / var_pop(size_num) AS tilt, corr(shuffle_read_mb, size_num) AS r
    FROM {_SHUFFLE_RUNS} WHERE {_LABELLED_FILTER} AND shuffle_read_mb > 0 GROUP BY ALL
)
SELECT campaign_id, manager, workload, n_points, CASE WHEN has_line THEN if(is_flat, 0, tilt) END AS slope,
       mean_y - slope * mean_x AS intercept, CASE WHEN has_line THEN if(is_flat, 1, r * r) END AS r2
FROM fits
"""

COMPARE_STRATEGIES_SQL = f"""
WITH {_MANAGER_COMPARISONS}
SELECT *, CASE WHEN abs(hash_sec - sort_sec) < 0.000001 THEN 'tie'
               WHEN hash_sec < sort_sec THEN 'hash' WHEN sort_sec < hash_sec THEN 'sort' END AS winner
FROM contests
"""

COMPARE_SHUFFLE_AND_SPILL_SQL = f"""
WITH readings AS (
    SELECT campaign_id, workload, size_num, manager, metric, mb
    FROM {repaired("shuffle_runs")} UNPIVOT (mb FOR metric IN (shuffle_read_mb, shuffle_write_mb)) WHERE mb > 0
    UNION ALL
    SELECT campaign_id, workload, size_num, manager, metric, mb
    FROM {repaired("spill_runs")} UNPIVOT (mb FOR metric IN (spill_memory_mb, spill_disk_mb))
)
SELECT campaign_id, workload, size_num, metric,
       avg(mb) FILTER (manager = 'hash') AS hash_mb, avg(mb) FILTER (manager = 'sort') AS sort_mb,
       sort_mb / nullif(hash_mb, 0) AS ratio
FROM readings WHERE {_LABELLED_FILTER} AND manager IN ('hash', 'sort')
GROUP BY campaign_id, workload, size_num, metric
"""

STRATEGY_RECOMMENDATION_SQL = f"""
WITH {_MANAGER_COMPARISONS}
SELECT workload, size_num, count(*) AS contests,
       count(*) FILTER (sort_sec - hash_sec >= 0.000001) AS hash_wins,
       count(*) FILTER (hash_sec - sort_sec >= 0.000001) AS sort_wins,
       geomean(ratio) AS mean_ratio,
       CASE WHEN mean_ratio > 1.05 THEN 'hash' WHEN mean_ratio < 1 / 1.05 THEN 'sort' ELSE 'either' END AS recommended
FROM contests WHERE ratio IS NOT NULL GROUP BY workload, size_num
"""

SKEW_PENALTY_SQL = f"""
WITH {_TIMED_RUNS},
means AS (SELECT campaign_id, manager, size_num, workload, avg(runtime_sec) AS sec FROM timed GROUP BY ALL)
SELECT campaign_id, manager, size_num, plain.sec AS sort_sec, skewed.sec AS skew_sec, skewed.sec / plain.sec AS penalty
FROM means plain JOIN means skewed USING (campaign_id, manager, size_num)
WHERE plain.workload = 'sort' AND skewed.workload = 'sort-skew'
"""

SHUFFLE_IO_BALANCE_SQL = """
SELECT DISTINCT app_id, campaign_id, shuffle_read_mb, shuffle_write_mb,
       CASE WHEN shuffle_read_mb > 0 AND shuffle_write_mb > 0 THEN shuffle_read_mb - shuffle_write_mb END
           AS difference_mb,
       CASE WHEN shuffle_read_mb > 0 AND shuffle_write_mb > 0 THEN shuffle_read_mb / shuffle_write_mb END AS ratio
FROM shuffle_runs
"""

WORKLOAD_SUMMARY_SQL = f"""
SELECT campaign_id, workload, manager, count(*) AS n_runs,
       min(runtime_sec) FILTER (runtime_sec > 0) AS min_sec, max(runtime_sec) FILTER (runtime_sec > 0) AS max_sec,
       max(shuffle_read_mb) FILTER (shuffle_read_mb > 0) AS peak_read_mb,
       max(shuffle_write_mb) FILTER (shuffle_write_mb > 0) AS peak_write_mb,
       min(size_num) FILTER (spill_memory_mb > 0 OR spill_disk_mb > 0) AS first_spill_size
FROM {repaired("runtime_runs")}
LEFT JOIN (SELECT DISTINCT app_id, shuffle_read_mb, shuffle_write_mb FROM shuffle_runs) USING (app_id)
LEFT JOIN (SELECT DISTINCT app_id, spill_memory_mb, spill_disk_mb FROM spill_runs) USING (app_id)
WHERE {_LABELLED_FILTER} GROUP BY ALL
"""

RUNTIME_FACTOR_SHARES_SQL = f"""
WITH {_TIMED_RUNS},
centred AS (SELECT *, ln(runtime_sec) - avg(ln(runtime_sec)) OVER (PARTITION BY campaign_id) AS y FROM timed),
explained AS (
    SELECT *, avg(y) OVER (PARTITION BY campaign_id, workload) AS by_workload,
           avg(y) OVER (PARTITION BY campaign_id, manager) AS by_manager,
           avg(y) OVER (PARTITION BY campaign_id, size_num) AS by_size
    FROM centred
),
sums AS (
    SELECT campaign_id, count(*) AS n_runs, CASE WHEN count(DISTINCT runtime_sec) > 1 THEN sum(y * y) END AS total,
           sum(by_workload ** 2) AS workload, sum(by_manager ** 2) AS manager, sum(by_size ** 2) AS size
    FROM explained GROUP BY campaign_id
)
SELECT campaign_id, n_runs,
       workload / total AS workload_share, manager / total AS manager_share, size / total AS size_share
FROM sums
"""

REPEAT_RUN_STATISTICS_SQL = f"""
WITH {_TIMED_RUNS}
SELECT cluster_name, manager, workload, size_num, count(*) AS n_runs, avg(runtime_sec) AS mean_sec,
       median(runtime_sec) AS median_sec, min(runtime_sec) AS min_sec, max(runtime_sec) AS max_sec,
       stddev_samp(runtime_sec) AS stddev_sec
FROM timed JOIN campaigns USING (campaign_id) WHERE cluster_name IS NOT NULL GROUP BY ALL
"""

RUNTIME_REGRESSIONS_SQL = f"""
WITH {_TIMED_RUNS}
SELECT app_id, cluster_name, manager, workload, size_num, runtime_sec,
       median(runtime_sec) OVER recent AS baseline_sec, runtime_sec / baseline_sec AS slowdown
FROM timed JOIN campaigns USING (campaign_id) WHERE cluster_name IS NOT NULL
WINDOW recent AS (
    PARTITION BY cluster_name, manager, workload, size_num ORDER BY started_at, app_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY runtime_sec > 1.25 * baseline_sec + 0.000001
"""
