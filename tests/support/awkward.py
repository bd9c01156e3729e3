"""A small set of edge-case tables. All names and malformed text are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support.labs import make_line_rows
from tests.support.listener_events import (
    app_end,
    app_start,
    stage_completed,
    stage_submitted,
    task_end,
    task_start,
)

EDGE_CASE_NUMBERS = [
    *("+07", "-0", "007", "2147483647", "-2147483648", "0" * 30 + "5"),
    *(
        "2147483648",
        "-2147483649",
        "9" * 30,
        "",
        "+",
        "-",
        "+-1",
        " 1",
        "1 ",
        "\t1",
        "1.0",
        "1e3",
        "0x1F",
        "1_0",
    ),
    *('"1"', "n/a", "\u22121", "\u0661", "1\u2028", "1\x85"),
]

EDGE_CASE_NAMES = [
    *("Bench-hash-sort-skew-64m", "Bench-sort-reduce-2m", "Bench-sort-sort-4m"),
    *("Benchmark-hash-sort-8m", "Bench-group"),
    *("Bench", "Bench--sort-2m", "Bench-hash-sort-2M"),
    *("Bench-hash-sort-2m ", "Bench-hash-sort-2m\n", "Bench-a-b\nc-2m"),
    *(
        "Bench-a\nb-c\rd-2m",
        "Bench-hash-2m-4m",
        " Bench-hash-sort-2m",
        "bench-hash-sort-2m",
        "Trial-hash-sort-2m",
    ),
    *('Bench, "quoted" \\ \r\n', "Bench-ß-日志-1m", "Bench" + "x" * 5000, "", None),
]

MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "<html>Bad gateway</html>",
    "null",
    "7",
    '"text"',
    "[",
    "{",
    "[]]",
    "{}{}",
    "{} x",
]

_NOON = datetime(2026, 3, 9, 12, tzinfo=UTC)
_UNFINISHED_END_TIME = "1969-12-31T23:59:59.999GMT"


def edge_case_tables():
    return {
        "record_lines": record_lines(),
        "pair_lines": pair_lines(),
        "event_log": event_log(),
        **history_tables(),
        **archive_tables(),
    }


def record_lines():
    number_cases = [
        line
        for number in EDGE_CASE_NUMBERS
        for line in (f"{number},7,1", f"3,{number},1", f"4,7,{number}")
    ]
    format_cases = [
        "id,value,skew_key",
        "",
        ",,",
        "5",
        "5,6",
        "5,6,7,,,",
        "5,6,7,größe",
        "x,7,y",
        "5;6;7",
        "5,1000001,0",
    ]
    duplicates = ["1,1,1"] * 60
    sparse_rows = [
        ("gaps", line_no, f"{key},2,{key}")
        for line_no, key in [(-(2**40), 5), (3, 4), (2**20, 4), (2**50, 1)]
    ]
    return [
        *make_line_rows("2m", ["1,1,1", "2,5,1", "2,6,1", "9,9,9", "10,3,2"]),
        *make_line_rows("4m", ["1,1,1", "+2,5,01", "10,3,2", "10,3,2", "11,0,1"]),
        *make_line_rows("8m", number_cases + format_cases + duplicates),
        *make_line_rows("a b/c%+*", ["no record here"]),
        *make_line_rows("", ["3,2,1"]),
        *sparse_rows,
    ]


def pair_lines():
    number_cases = [
        line for number in EDGE_CASE_NUMBERS for line in (f"{number},2", f"1,{number}")
    ]
    sum_cases = [
        "5,2147483647",
        "5,2147483647",
        "6,4",
        "6,-4",
        "-9,-3",
        "1,2,",
        "1,2,,,",
        "1",
        "1,2,3",
        ",1,2",
        "",
    ]
    return [
        *make_line_rows("odd.txt", number_cases),
        *make_line_rows("sums.txt", sum_cases + ["7,1"] * 90),
        *make_line_rows("bad.txt", ["k,v"]),
    ]


def event_log():
    valid_line = json.dumps(task_end(99, written=1))
    malformed_lines = [text for text in MALFORMED_DOCUMENTS if text is not None] + [
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
    ]
    mixed_events = [
        app_end(9_000),
        app_start("Bench-hash-sort-skew-2m", 1_000),
        app_start("Bench-sort-reduce-4m", 500),
        app_end(100),
        {"Event": "custom", "Timestamp": "soon", "Note": "SparkListenerTaskEnd"},
        {},
        json.dumps(task_end(50, run=5)).replace("TaskEnd", "Task\\u0045nd"),
        *(task_start(task, launch=task) for task in (1, 2, 70, 71, 70)),
        task_end(1, 0, 10, run=10, scanned=100, written=65_536),
        task_end(1, 0, 10, reason="Resubmitted"),
        task_end(2, 10, 20, run=12, scanned=100),
        task_end(3, 5, 15, run=11, scanned=100, host="b"),
        task_end(4, 30, 90, run=60, scanned=900, spilled=3),
        task_end(5, 30, 80, run=50, scanned=100),
        task_end(6, 95, 95, run=0),
        task_end(7, 99, 91, reason="TaskKilled", run=7, remote=4),
        task_end(
            2**40, 599_000, 600_000, stage=1, attempt=1, run=9, remote=2**33, local=5
        ),
        task_end(9, -20, -1, stage=1, attempt=2, host="B"),
        *malformed_lines,
    ]
    stage_events = [
        stage_submitted(0, tasks=100_000),
        stage_submitted(1, [0], tasks=2, attempt=1),
        stage_submitted(1, [0, 0, 1, 2, 77], tasks=100_000),
        stage_submitted(2, [0], tasks=0),
        stage_completed(0, tasks=4),
        stage_completed(1, [0], tasks=3, failure="lost"),
        stage_completed(1, [0], tasks=5, attempt=1),
        stage_completed(2, [0, 2, 3], end=20),
        stage_completed(3, [2, 1, 1], failure=""),
        stage_completed(3, [2], failure="again", start=None),
        stage_completed(5, [3, 4], start=50, end=40),
        stage_completed(40_000, [5, 0], failure="far away"),
        stage_completed(40_001, [40_000]),
    ]
    app_name_rows = [
        row
        for index, name in enumerate(EDGE_CASE_NAMES)
        for row in make_line_rows(
            f"named-{index}",
            [app_start(name, 0, None), task_end(1, run=index % 3, written=196_608)],
        )
    ]
    rows = [
        *make_line_rows("busy", mixed_events),
        *make_line_rows("graph", stage_events),
        *make_line_rows("only-end", [app_end(5)]),
        *app_name_rows,
    ]
    return (
        rows
        + make_line_rows("only-damage", malformed_lines)
        + rows[::2]
        + rows[12:13] * 40
    )


def history_tables():
    def make_attempt(minute, end="2026-03-09T16:00:00.250GMT", user="ann"):
        start = (_NOON + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000GMT")
        return {
            "start_time": start,
            "end_time": end,
            "spark_user": user,
            "completed": end != _UNFINISHED_END_TIME,
        }

    def make_stage(stage_id, attempt_id=0, **fields):
        return {"stageId": stage_id, "attemptId": attempt_id, **fields}

    def make_stage_detail(*spills):
        metrics = [
            {"diskBytesSpilled": spill, "shuffleWriteMetrics": {"bytesWritten": spill}}
            for spill in spills
        ]
        tasks = {
            str(9 + index): {"host": "a", "taskMetrics": metric}
            for index, metric in enumerate(metrics)
        }
        return json.dumps({"tasks": {**tasks, str(2**40): {}}}, indent=1)

    def make_app_entry(app_id, name, **fields):
        return {"id": app_id, "name": name, "attempts": [fields] if fields else []}

    invalid_timestamps = [
        "2026-02-30T01:00:00.000GMT",
        "2026-03-09T12:00:00GMT",
        "2026-03-09T25:00:00.000GMT",
        "",
        None,
    ]
    applications = [
        *(
            (f"name-{n}", name, [make_attempt(30 * n + n // 4)])
            for n, name in enumerate(EDGE_CASE_NAMES)
        ),
        *(
            (f"time-{n}", "Bench", [{**make_attempt(0), "start_time": text}])
            for n, text in enumerate(invalid_timestamps)
        ),
        *(
            (f"list-{n}", "Bench-hash-sort-2m", [make_attempt(5, user="Ann")])
            for n in range(len(MALFORMED_DOCUMENTS))
        ),
        (
            "retried",
            "Bench-sort-sort-2m",
            [make_attempt(1, _UNFINISHED_END_TIME), make_attempt(0)],
        ),
        ("no-user", "Bench", [make_attempt(2, user=None)]),
        ("no-attempts", "Bench", []),
        ("null-attempts", "Bench", None),
    ]
    stages = [
        make_stage(0, status="FAILED", shuffleWriteBytes=12, shuffleReadBytes=None),
        make_stage(0, 1, shuffleWriteBytes=65_524, shuffleReadBytes=2**40),
        *(make_stage(1 + n) for n in range(len(MALFORMED_DOCUMENTS) + 1)),
    ]
    app_entries = [
        make_app_entry("retried", "first", startTime="raw", completed=True),
        make_app_entry("retried", "second"),
        {"name": "no id"},
    ]
    polls = [
        (5, _NOON, json.dumps(app_entries, indent=2)),
        (
            4,
            _NOON,
            json.dumps(
                [
                    make_app_entry("retried", "lower poll"),
                    make_app_entry("new", None, endTime=_UNFINISHED_END_TIME),
                ]
            ),
        ),
        (
            9,
            _NOON - timedelta(minutes=1),
            json.dumps([make_app_entry("retried", "late"), {"id": "no-user"}]),
        ),
        (6, _NOON, " [ ] "),
        (7, _NOON, json.dumps(app_entries[0])),
        *((100 + n, _NOON, body) for n, body in enumerate(MALFORMED_DOCUMENTS)),
    ]
    return {
        "applications": applications,
        "app_polls": polls + polls[::3],
        "stage_lists": [
            ("retried", json.dumps(stages)),
            ("name-0", "[]"),
            ("name-1", json.dumps(make_stage(0))),
            ("name-2", json.dumps([make_stage(0)])),
            ("unlisted", json.dumps([make_stage(0)])),
            *((f"list-{n}", body) for n, body in enumerate(MALFORMED_DOCUMENTS)),
        ],
        "stage_details": [
            ("retried", 0, 0, make_stage_detail(5, 5, 0, None, 2)),
            ("retried", 0, 1, make_stage_detail(5, 2**33)),
            ("retried", 99, 0, make_stage_detail(1)),
            ("name-2", 0, 0, '{"error": "gone", "tasks": null}'),
            ("unlisted", 0, 0, f"[{make_stage_detail(3)}]"),
            *(
                ("retried", 1 + n, 0, body)
                for n, body in enumerate(MALFORMED_DOCUMENTS)
            ),
        ],
    }


def archive_tables():
    choice = random.Random(7).choice
    runs = {"runtime_runs": [], "shuffle_runs": [], "spill_runs": []}
    for index in range(400):
        manager = choice(["hash", "sort"] * 5 + ["push", "", None])
        workload = choice(["reduce", "sort", "sort-skew"] * 4 + ["Sort ", None])
        size_tag = choice(
            ["2m", "4m", "8m", "16m", "64m"] * 3
            + ["0m", "48", "m1m6", "12M", "500k", "", "9" * 10, None]
        )
        name = choice(
            [f"Bench-{manager}-{workload}-{size_tag}"] * 60 + EDGE_CASE_NAMES + ["32m"]
        )
        common_fields = (
            f"app-{choice('aZé')}{index}",
            choice([1, 1, 1, 2, 3, 5, 77]),
            name,
            manager,
        )
        stored_labels = (
            ("sort", "skew")
            if workload == "sort-skew" and index % 4
            else (workload, size_tag)
        )
        shuffle_mb = choice([0.0, 0.0, -1.0, None, 1.5, 20.25, 20.25, 300.125])
        row_by_table = {
            "runtime_runs": (
                *common_fields,
                *stored_labels,
                "",
                None,
                choice([None, 0.0, -2.0, 0.1, 10.0, 10.0, 12.5, 17.3, 90.7]),
            ),
            "shuffle_runs": (
                *common_fields[:3],
                choice([manager] * 9 + [None]),
                workload,
                size_tag,
                choice([shuffle_mb, 7.0]),
                shuffle_mb,
            ),
            "spill_runs": (
                *common_fields,
                *stored_labels,
                choice([None, 0.0, 8.0]),
                choice([None, 0.0, 0.0, 1.0]),
            ),
        }
        for name, row in row_by_table.items():
            runs[name] += [row] * choice([0, 1, 1, 1, 1, 2])
    runs["runtime_runs"] += [
        (f"equal-{n}", 8, None, "own", "own", f"{n}m", None, None, 0.1)
        for n in range(3)
    ]

    paths = [
        "hash_sort_2m/_SUCCESS",
        "hash_sort_2m/part-0",
        "hash_sort_2m/part-1",
        "sort_sort_2m/._SUCCESS.crc",
    ]
    paths += [
        "sort_sort_2m/_temporary/0/part-0",
        "sort_sort_2m/moved/_SUCCESS",
        "hash_sort_4m/part-0/x",
        "_SUCCESS",
    ]
    paths += [
        "/part-0",
        "图表/_temporary",
        "a_b_c_1m/_SUCCESS",
        "hash_sort_4m/_success",
        "empty/",
    ]
    files = [
        (campaign, path, None if n == 2 else n, _NOON + timedelta(hours=n))
        for campaign in (1, 5, 77)
        for n, path in enumerate(paths)
    ]
    return {
        **runs,
        "result_files": files + files[::2],
        "campaigns": [
            (
                1,
                "east",
                _NOON,
                2,
                2,
                4,
                ["4m", "2m", None, "4m", "1m"],
                ["sort", "hash"],
                ["sort-skew", "sort"],
            ),
            (2, "east", _NOON - timedelta(days=1), None, 0, -4, ["2m"], [], ["sort"]),
            (3, None, _NOON, 8, 8, 32, None, ["hash"], ["sort"]),
            (5, "east", _NOON, 4, None, 8, ["1m"], ["a", "a_b"], ["b_c", "c"]),
            (6, "west", _NOON, 2, 2, 4, ["2m"], ["hash"], ["sort"]),
        ],
    }
