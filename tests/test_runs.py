import pytest

from storelens.plans import runs
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_run_ledger(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches(runs.run_ledger_job(spark, folder), folder, runs.RUN_LEDGER_SQL, ["id"])


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_last_sync_status(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches(runs.last_sync_status_job(spark, folder), folder, runs.LAST_SYNC_STATUS_SQL, ["platform"])


def test_equal_start_times_go_to_higher_id(spark):
    ledger = spark.createDataFrame(
        [(1, "shop", "2025-01-01 00:00:00", "2025-01-01 00:10:00", "ok", 5, None),
         (2, "shop", "2025-01-01 00:00:00", None, "error", 0, "x" * 900)],
        "id long, platform string, started_at string, finished_at string, status string, rows_written long, message string",
    ).selectExpr("id", "platform", "cast(started_at as timestamp) started_at",
                 "cast(finished_at as timestamp) finished_at", "status", "rows_written", "message")
    row = runs.last_sync_status(ledger).collect()[0]
    assert row.last_run is None and row.status == "error"


def test_status_rules_and_message_cut(spark):
    raw = spark.createDataFrame(
        [(1, "a", 3, 0, 10, None), (2, "a", 3, 1, 10, "m" * 800), (3, "a", 3, 3, 0, "boom")],
        "run_id long, platform string, steps_total long, steps_failed long, rows_written long, message string",
    ).selectExpr("*", "current_timestamp() started_at", "current_timestamp() finished_at")
    got = {r.id: (r.status, r.message) for r in runs.run_ledger(raw).collect()}
    assert got[1] == ("ok", None)
    assert got[2][0] == "degraded" and len(got[2][1]) == 500
    assert got[3] == ("error", "boom")


def test_zero_rows_can_count_as_an_error(spark):
    import datetime as dt

    from storelens.plans import runs as R

    t = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(1, "a", t, t, 3, 0, 0, None), (2, "b", t, t, 3, 1, 5, "x" * 900),
                                  (3, "c", t, t, 3, 0, 7, None), (4, "d", t, t, 3, 2, 0, None)],
                                 "run_id long, platform string, started_at timestamp, finished_at timestamp, "
                                 "steps_total int, steps_failed int, rows_written long, message string")
    plain = {r.id: r.status for r in R.run_ledger(rows).collect()}
    strict = {r.id: (r.status, len(r.message or "")) for r in R.run_ledger(rows, zero_rows_error=True).collect()}
    assert plain == {1: "ok", 2: "degraded", 3: "ok", 4: "error"}
    assert strict == {1: ("error", 0), 2: ("degraded", 500), 3: ("ok", 0), 4: ("error", 0)}
