"""Event log lines, made up for the tests."""


def app_start(name, at, user="tester"):
    return {
        "Event": "SparkListenerApplicationStart",
        "App Name": name,
        "User": user,
        "Timestamp": at,
    }


def app_end(at):
    return {"Event": "SparkListenerApplicationEnd", "Timestamp": at}


def stage_submitted(stage, parents=(), tasks=1, attempt=0):
    info = {
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Number of Tasks": tasks,
        "Parent IDs": list(parents),
    }
    return {
        "Event": "SparkListenerStageSubmitted",
        "Stage Info": {**info, "Stage Name": "work"},
    }


def stage_completed(
    stage, parents=(), tasks=1, attempt=0, start=0, end=10, failure=None
):
    info = stage_submitted(stage, parents, tasks, attempt)["Stage Info"]
    outcome = {
        "Submission Time": start,
        "Completion Time": end,
        "Failure Reason": failure,
    }
    return {"Event": "SparkListenerStageCompleted", "Stage Info": {**info, **outcome}}


def task_start(task, launch=0, stage=0, attempt=0, host="a"):
    info = {"Task ID": task, "Host": host, "Launch Time": launch, "Finish Time": 0}
    return {
        "Event": "SparkListenerTaskStart",
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Task Info": info,
    }


def task_end(
    task,
    launch=0,
    finish=10,
    stage=0,
    attempt=0,
    host="a",
    reason="Success",
    **counters,
):
    """Counters are ``run``, ``scanned``, ``remote``, ``local``, ``written`` and ``spilled``; none means no metrics."""
    event = task_start(task, launch, stage, attempt, host)
    event["Task Info"]["Finish Time"] = finish
    event.update(
        {"Event": "SparkListenerTaskEnd", "Task End Reason": {"Reason": reason}}
    )
    if counters:
        run = counters.get("run")
        spilled = counters.get("spilled")
        event["Task Metrics"] = {
            "Executor Run Time": run,
            "Executor CPU Time": run and run * 700_000,
            "JVM GC Time": run and run // 10,
            "Memory Bytes Spilled": spilled and spilled * 8,
            "Disk Bytes Spilled": spilled,
            "Input Metrics": {"Bytes Read": counters.get("scanned")},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": counters.get("written")},
            "Shuffle Read Metrics": {
                "Fetch Wait Time": run and run // 20,
                "Remote Bytes Read": counters.get("remote"),
                "Local Bytes Read": counters.get("local"),
            },
        }
    return event
