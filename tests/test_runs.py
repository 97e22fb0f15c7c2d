"""Run logs: runtimes, outcomes, restarts, per-setting statistics and records."""

from __future__ import annotations

import pytest

from batchkit.operators import runlogs as rl
from batchkit.operators import stats
from batchkit.plans import runs as rp
from tests.conftest import assert_matches_sql, tables


def test_runtime_forms(spark):
    # Made-up client log lines for the test.
    logs = spark.createDataFrame([
        (1, 1, "Job Runtime: 1234 ms"), (1, 2, "Job Runtime:  1234 ms"),
        (1, 3, "Job Runtime: 1.234 s"), (1, 4, "Job Runtime: 1234ms"),
        (1, 5, "job runtime: 5 ms"), (1, 6, "other")], "run_id long, line_no int, line string")
    got = sorted(tuple(r) for r in rl.extract_job_runtime(logs).collect())
    assert got == [(1, 1, 1234), (1, 2, None), (1, 3, None), (1, 4, None)]


def test_run_table_keeps_runs_without_runtime(spark):
    runs = spark.createDataFrame([(1, "j", "a"), (2, "j", "b;c"), (3, "k", "d")],
                                 "run_id long, job string, args string")
    logs = spark.createDataFrame([(1, 2, "Job Runtime: 7 ms"), (1, 1, "Job Runtime: x ms"),
                                  (2, 1, "done")], "run_id long, line_no int, line string")
    got = sorted(tuple(r) for r in rl.run_runtimes(runs, logs).collect())
    assert got == [(1, "j", None, "a"), (2, "j", None, "b;c"), (3, "k", None, "d")]
    logs2 = spark.createDataFrame([(1, 2, "Job Runtime: 7 ms")], "run_id long, line_no int, line string")
    assert sorted(tuple(r) for r in rl.run_runtimes(runs, logs2).collect())[0] == (1, "j", 7, "a")


def test_runtime_sql_agrees_on_unparsable_first_lines(spark, tmp_path):
    runs = spark.createDataFrame([(1, "j", "a"), (2, "j", "b"), (3, "k", "c")],
                                 "run_id long, job string, args string")
    logs = spark.createDataFrame(
        [(1, 1, "Job Runtime: x ms"), (1, 2, "Job Runtime: 7 ms"),
         (2, 1, "Job Runtime: 12\r"), (2, 2, "Job Runtime: 12 ms"),
         (3, 3, "Job Runtime: 5 ms"), (3, 3, "Job Runtime: 5 ms")],
        "run_id long, line_no int, line string")
    runs.write.parquet(str(tmp_path / "bench_runs.parquet"))
    logs.write.parquet(str(tmp_path / "job_logs.parquet"))
    got = rp.job_run_runtimes(spark, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [(1, "j", None, "a"), (2, "j", None, "b"),
                                                       (3, "k", 5, "c")]
    assert_matches_sql(got, rp.RUN_RUNTIMES_SQL, str(tmp_path))


def test_records_append_and_read_back(spark, tmp_path):
    runs = spark.createDataFrame([(1, "j", 5, "a;b"), (2, "k", None, "c")],
                                 "run_id long, job string, runtime_ms long, args string")
    target = str(tmp_path / "rec")
    rp.append_run_records(runs, target)
    rp.append_run_records(runs, target)
    lines = sorted(r.value for r in spark.read.text(target).collect())
    assert lines == ["j;5;a;b", "j;5;a;b", "k;;c", "k;;c"]
    back = sorted(tuple(r) for r in rp.read_run_records(spark, target).collect())
    assert back == [("j", 5, "a;b"), ("j", 5, "a;b"), ("k", None, "c"), ("k", None, "c")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (rp.extract_job_runtime, rp.LOG_RUNTIMES_SQL), (rp.job_run_runtimes, rp.RUN_RUNTIMES_SQL),
    (rp.run_outcomes, rp.RUN_OUTCOMES_SQL), (rp.run_restart_counts, rp.RESTART_COUNTS_SQL),
    (rp.runtime_by_setting, rp.RUNTIME_BY_SETTING_SQL), (rp.agg_summary_stats, rp.VALUE_SUMMARY_SQL),
    (rp.restarts_by_setting, rp.RESTARTS_BY_SETTING_SQL),
    (rp.recovery_overhead_by_setting, rp.RECOVERY_OVERHEAD_SQL),
    (rp.outcomes_by_setting, rp.OUTCOMES_BY_SETTING_SQL), (rp.job_run_attempts, rp.RUN_ATTEMPTS_SQL),
])
def test_matches_reference_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, tables(scale)), sql, tables(scale))


def test_summary_counts_and_sums_the_same_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (2.0,)], "value double")
    assert tuple(stats.summary_stats(df, "value").first()) == (3, 5.0 / 3, 5.0)
    with_nan = df.union(spark.createDataFrame([(float("nan"),)], "value double"))
    n, mean, total = stats.summary_stats(with_nan, "value").first()
    assert n == 4 and mean != mean and total != total
    with_inf = df.union(spark.createDataFrame([(float("inf"),)], "value double"))
    assert tuple(stats.summary_stats(with_inf, "value").first()) == (4, float("inf"), float("inf"))
    huge = spark.createDataFrame([(1e40,), (1.0,)], "value double")
    assert tuple(stats.summary_stats(huge, "value").first()) == (2, 5e39, 1e40)


def test_summary_of_nothing(spark):
    df = spark.createDataFrame([(None,), (None,)], "value double")
    assert tuple(stats.summary_stats(df, "value").first()) == (0, None, None)


def test_exponential_draws_are_stable_and_distributed(spark):
    d = tables("sf0.1")
    one = rp.gen_exponential_column(spark, d)
    many = one.repartition(13)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
    n = len(a)
    mean = sum(s for _, s in a) / n
    above = sum(1 for _, s in a if s > 1.0) / n
    assert abs(mean - 1.0) < 5 / n ** 0.5
    assert abs(above - 0.36787944) < 5 / n ** 0.5
    assert all(s >= 0 for _, s in a)
    doubled = rp.gen_exponential_column(spark, d, mean=2.0).collect()
    assert abs(sum(r.sample for r in doubled) / n - 2.0) < 10 / n ** 0.5


def test_recovery_overhead_by_hand(spark):
    by_setting = spark.createDataFrame(
        [("q3", "BATCH", None, 2, 100.0), ("q3", "BATCH", 10, 2, 250.0),
         ("q3", None, None, 1, 80.0), ("q3", None, 5, 1, 120.0),
         ("text", "PIPELINED", 20, 0, None), ("text", "PIPELINED", None, 1, 50.0)],
        "job string, mode string, kill_frequency bigint, timed bigint, mean_runtime_ms double")
    got = {(r.job, r.mode, r.kill_frequency): r.slowdown
           for r in rl.recovery_overhead(by_setting).collect()}
    assert got == {("q3", "BATCH", None): 1.0, ("q3", "BATCH", 10): 2.5, ("q3", None, None): 1.0,
                   ("q3", None, 5): 1.5, ("text", "PIPELINED", 20): None,
                   ("text", "PIPELINED", None): 1.0}


def test_attempts_of_repeated_missing_and_unordered_lines(spark):
    """Log lines invented for the test."""
    fail = "9: task {} of attempt {} failed: boom"
    logs = [(1, 4, 40, "Restarting job x (attempt 2 of 9)"), (1, 2, 20, "Submitted job x"), (1, 2, 20, "Submitted job x"),
            (1, 3, 30, fail.format(6, 1)), (1, 5, 45, fail.format(1, 1)), (1, 6, 60, "Execution complete"), (1, 7, 70, "Job aborted with an error"),
            (2, 1, 10, "Submitted job y"), (2, 2, 20, fail.format(3, 2)), (2, 3, 30, "Execution complete"),
            (3, 1, 10, "Restarting job z (attempt x of 9)"), (3, 2, 20, "Execution complete"), (3, 3, 30, "submitted job z"),
            (4, 1, 10, "Submitted job w"), (4, 2, 30, "Job aborted with an error: gone"), (5, 1, 10, "Submitted job v"), (5, 2, 20, "Execution complete ")]
    rows = spark.createDataFrame(logs, "run_id long, line_no int, at int, line string").selectExpr(
        "run_id", "line_no", "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, at / 4.0) as logged_at", "line")
    got = sorted((r.run_id, r.attempt, r.outcome, r.failed_task, r.duration_us, r.started_at is None, r.ended_at is None)
                 for r in rl.run_attempts(rows.repartition(4)).collect())
    assert got == [(1, 1, "failed", 6, 2_500_000, False, False), (1, 2, "finished", None, 5_000_000, False, False),
                   (2, 1, "open", None, None, False, True), (2, 2, "failed", 3, None, True, False),
                   (4, 1, "aborted", None, 5_000_000, False, False), (5, 1, "open", None, None, False, True)]
