"""Benchmark run reports over ``bench_runs`` and ``job_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions.parse import parse_long
from batchkit.operators import runlogs as rl
from batchkit.operators import stats
from batchkit.session import scratch_dir
from batchkit.sinks import text as sinks
from batchkit.tables import read_table, stored

_RUNTIME_SQL = ("CASE WHEN regexp_full_match(coalesce(string_split(line, ' ')[3], ''), '[+-]?[0-9]+') "
                "THEN TRY_CAST(string_split(line, ' ')[3] AS BIGINT) END")

# Reference SQL (DuckDB): runtime of every log line that reports one.
LOG_RUNTIMES_SQL = f"""
SELECT run_id, line_no, {_RUNTIME_SQL} AS runtime_ms
FROM job_logs WHERE contains(line, 'Job Runtime')
"""

# Reference SQL (DuckDB): one row per run with the runtime of its first runtime line.
RUN_RUNTIMES_SQL = f"""
WITH hits AS (
  SELECT run_id, line_no, {_RUNTIME_SQL} AS ms FROM job_logs WHERE contains(line, 'Job Runtime')),
firsts AS (SELECT run_id, first(ms ORDER BY line_no) AS ms FROM hits GROUP BY run_id)
SELECT r.run_id, r.job, f.ms AS runtime_ms, r.args
FROM bench_runs r LEFT JOIN firsts f ON r.run_id = f.run_id
"""

# Reference SQL (DuckDB): outcome and distinct log lines per run.
RUN_OUTCOMES_SQL = """
SELECT r.run_id,
       CASE WHEN l.n IS NULL THEN 'no_log' WHEN l.aborted THEN 'failed'
            WHEN l.completed THEN 'finished' ELSE 'unknown' END AS outcome,
       CAST(coalesce(l.n, 0) AS BIGINT) AS log_lines
FROM bench_runs r LEFT JOIN (
  SELECT run_id, bool_or(contains(line, 'Job aborted with an error')) AS aborted,
         bool_or(line = 'Execution complete') AS completed, COUNT(DISTINCT line_no) AS n
  FROM job_logs GROUP BY run_id) l ON r.run_id = l.run_id
"""

# Reference SQL (DuckDB): injected failures and restarts per run.
RESTART_COUNTS_SQL = """
SELECT r.run_id, CAST(coalesce(l.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(l.restarts, 0) AS BIGINT) AS restarts
FROM bench_runs r LEFT JOIN (
  SELECT run_id,
         COUNT(DISTINCT CASE WHEN contains(line, 'failed: ') AND contains(line, 'injected failure')
                             THEN line_no END) AS failures,
         COUNT(DISTINCT CASE WHEN starts_with(line, 'Restarting job') THEN line_no END) AS restarts
  FROM job_logs GROUP BY run_id) l ON r.run_id = l.run_id
"""

# Reference SQL (DuckDB): runtime statistics per job, mode and kill frequency.
RUNTIME_BY_SETTING_SQL = f"""
WITH hits AS (
  SELECT run_id, line_no, {_RUNTIME_SQL} AS ms FROM job_logs WHERE contains(line, 'Job Runtime')),
firsts AS (SELECT run_id, first(ms ORDER BY line_no) AS ms FROM hits GROUP BY run_id),
runs AS (
  SELECT r.job, string_split(r.args, ' ') AS p, f.ms
  FROM bench_runs r LEFT JOIN firsts f ON r.run_id = f.run_id),
keyed AS (
  SELECT job,
         CASE WHEN list_position(p, '--executionMode') IS NOT NULL
              THEN p[list_position(p, '--executionMode') + 1] END AS mode,
         CASE WHEN list_position(p, '--meanKillFrequency') IS NOT NULL
                   AND regexp_full_match(coalesce(p[list_position(p, '--meanKillFrequency') + 1], ''),
                                         '[+-]?[0-9]+')
              THEN TRY_CAST(p[list_position(p, '--meanKillFrequency') + 1] AS BIGINT) END
           AS kill_frequency,
         ms FROM runs)
SELECT job, mode, kill_frequency, COUNT(*) AS runs, COUNT(ms) AS timed,
       AVG(ms) AS mean_runtime_ms, MAX(ms) AS max_runtime_ms
FROM keyed GROUP BY job, mode, kill_frequency
"""

# Reference SQL (DuckDB): each setting's mean runtime against the same job
# and mode without kills.
RECOVERY_OVERHEAD_SQL = f"""
WITH s AS ({RUNTIME_BY_SETTING_SQL})
SELECT s.job, s.mode, s.kill_frequency, s.timed, s.mean_runtime_ms,
       b.mean_runtime_ms AS baseline_runtime_ms,
       s.mean_runtime_ms / b.mean_runtime_ms AS slowdown
FROM s LEFT JOIN s b
  ON s.job = b.job AND s.mode IS NOT DISTINCT FROM b.mode AND b.kill_frequency IS NULL
"""

# Reference SQL (DuckDB): count, mean and exact total of event values.
VALUE_SUMMARY_SQL = """
SELECT COUNT(value) AS n,
       AVG(value) AS mean,
       SUM(value) AS total
FROM events
"""


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bench_runs")


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_logs")


def extract_job_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime in milliseconds from every log line that reports one."""
    return rl.extract_job_runtime(_logs(spark, tables_dir))


def run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: job, runtime in ms (or null) and args."""
    return rl.run_runtimes(_runs(spark, tables_dir), _logs(spark, tables_dir))


def job_run_runtimes(spark: SparkSession, tables_dir: str, record: str | None = None) -> DataFrame:
    """The run table, also appended to the ``job;runtime;args`` record at ``record``.

    The record grows with every call; by default it is a new one in shared scratch.
    """
    runtimes = stored(run_table(spark, tables_dir), "run-table")
    append_run_records(runtimes, record or scratch_dir(spark, "run-records"))
    return runtimes


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run classified as finished, failed, unknown or missing its log."""
    return rl.run_outcomes(_runs(spark, tables_dir), _logs(spark, tables_dir))


def run_restart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injected task failures and job restarts seen in each run's log."""
    return rl.restart_counts(_runs(spark, tables_dir), _logs(spark, tables_dir))


def runtime_by_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep's result: runtime statistics per job, mode and kill frequency."""
    return rl.runtime_by_setting(run_table(spark, tables_dir))


def recovery_overhead_by_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each kill frequency slows a job and mode down against no kills."""
    return rl.recovery_overhead(runtime_by_setting(spark, tables_dir))


def append_run_records(runtimes: DataFrame, target: str) -> None:
    """Append ``job;runtime;args`` lines for the runs to a growing record."""
    sinks.append_lines(runtimes, rl.record_line(F.col("job"), F.col("runtime_ms"), F.col("args")),
                       target)


def read_run_records(spark: SparkSession, path: str) -> DataFrame:
    """A ``;``-separated run record read back as typed rows."""
    return rl.parse_record_lines(sinks.read_lines_back(spark, path))


def sink_append_delimited(spark: SparkSession, tables_dir: str, target: str | None = None,
                          times: int = 2) -> DataFrame:
    """Run records appended ``times`` times to an initially empty target, read back."""
    target = target or scratch_dir(spark, "run-records")
    runtimes = run_table(spark, tables_dir)
    for _ in range(times):
        append_run_records(runtimes, target)
    return sinks.read_lines_back(spark, target)


def agg_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and total of ``events.value``."""
    return stats.summary_stats(read_table(spark, tables_dir, "events"), "value")


def gen_exponential_column(spark: SparkSession, tables_dir: str, mean: float = 1.0,
                           seed: int = 2) -> DataFrame:
    """Every event with a seeded exponential draw keyed by ``event_id``."""
    events = read_table(spark, tables_dir, "events").select("event_id")
    return stats.add_exponential_column(events, "event_id", mean, seed)


_FLAGS_SQL = """
  CASE WHEN list_position(p, '--executionMode') IS NOT NULL
       THEN p[list_position(p, '--executionMode') + 1] END AS mode,
  CASE WHEN list_position(p, '--meanKillFrequency') IS NOT NULL
            AND regexp_full_match(coalesce(p[list_position(p, '--meanKillFrequency') + 1], ''),
                                  '[+-]?[0-9]+')
       THEN TRY_CAST(p[list_position(p, '--meanKillFrequency') + 1] AS BIGINT) END
    AS kill_frequency"""

# Reference SQL (DuckDB): failures and restarts per job, mode and kill frequency.
RESTARTS_BY_SETTING_SQL = f"""
WITH counts AS ({RESTART_COUNTS_SQL}),
keyed AS (
  SELECT r.job, {_FLAGS_SQL}, c.failures, c.restarts
  FROM (SELECT run_id, job, string_split(args, ' ') AS p FROM bench_runs) r
  JOIN counts c ON r.run_id = c.run_id)
SELECT job, mode, kill_frequency, COUNT(*) AS runs,
       AVG(failures) AS mean_failures, AVG(restarts) AS mean_restarts,
       MAX(restarts) AS max_restarts
FROM keyed GROUP BY job, mode, kill_frequency
"""


def restarts_by_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injected failures and restarts per job, execution mode and kill frequency.

    Shows how recovery work grows as kills become more frequent: runs, mean
    failures, mean and largest restart count of the runs of each setting.
    """
    runs_df = _runs(spark, tables_dir)
    counts = rl.restart_counts(runs_df, _logs(spark, tables_dir))
    keyed = runs_df.join(counts, on="run_id").select(
        "job", rl.flag_value(F.col("args"), "--executionMode").alias("mode"),
        parse_long(rl.flag_value(F.col("args"), "--meanKillFrequency")).alias("kill_frequency"),
        "failures", "restarts")
    return keyed.groupBy("job", "mode", "kill_frequency").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("failures").alias("mean_failures"),
        F.avg("restarts").alias("mean_restarts"), F.max("restarts").alias("max_restarts"))


# Reference SQL (DuckDB): run outcomes per job, mode and kill frequency.
OUTCOMES_BY_SETTING_SQL = f"""
WITH outcomes AS ({RUN_OUTCOMES_SQL}),
keyed AS (
  SELECT r.job, {_FLAGS_SQL}, o.outcome
  FROM (SELECT run_id, job, string_split(args, ' ') AS p FROM bench_runs) r
  JOIN outcomes o ON r.run_id = o.run_id)
SELECT job, mode, kill_frequency, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE outcome = 'finished') AS finished,
       COUNT(*) FILTER (WHERE outcome = 'failed') AS failed,
       COUNT(*) FILTER (WHERE outcome = 'unknown') AS unknown,
       COUNT(*) FILTER (WHERE outcome = 'no_log') AS no_log,
       COUNT(*) FILTER (WHERE outcome = 'failed') / COUNT(*) AS failed_share
FROM keyed GROUP BY job, mode, kill_frequency
"""


def outcomes_by_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How runs ended per job, execution mode and kill frequency.

    Counts finished, failed, unknown and log-less runs of each setting and
    the share that failed, to show at which kill rate jobs stop recovering.
    """
    runs_df = _runs(spark, tables_dir)
    outcomes = rl.run_outcomes(runs_df, _logs(spark, tables_dir))
    keyed = runs_df.join(outcomes, on="run_id").select(
        "job", rl.flag_value(F.col("args"), "--executionMode").alias("mode"),
        parse_long(rl.flag_value(F.col("args"), "--meanKillFrequency")).alias("kill_frequency"),
        "outcome")

    def runs_with(outcome: str):
        return F.count(F.when(F.col("outcome") == F.lit(outcome), 1)).alias(outcome)

    per_setting = keyed.groupBy("job", "mode", "kill_frequency").agg(
        F.count(F.lit(1)).alias("runs"), runs_with("finished"), runs_with("failed"),
        runs_with("unknown"), runs_with("no_log"))
    return per_setting.withColumn("failed_share", F.col("failed") / F.col("runs"))


# Reference SQL (DuckDB): every attempt of every run with what ended it.
RUN_ATTEMPTS_SQL = """
WITH lines AS (SELECT DISTINCT run_id, line_no, logged_at, line FROM job_logs),
opened AS (
  SELECT run_id, attempt, min_by(logged_at, line_no) AS started_at
  FROM (SELECT *, CASE WHEN starts_with(line, 'Submitted job') THEN 1
                       WHEN starts_with(line, 'Restarting job')
                       THEN TRY_CAST(regexp_extract(line, '\\(attempt ([+-]?[0-9]+) of ', 1) AS BIGINT) END AS attempt
        FROM lines)
  WHERE attempt IS NOT NULL GROUP BY run_id, attempt),
failed AS (
  SELECT run_id, attempt, min_by(logged_at, line_no) AS ended_at, min_by(task, line_no) AS task
  FROM (SELECT *, TRY_CAST(regexp_extract(line, 'task ([+-]?[0-9]+) of attempt ([+-]?[0-9]+) failed: ', 2) AS BIGINT) AS attempt,
               TRY_CAST(regexp_extract(line, 'task ([+-]?[0-9]+) of attempt ([+-]?[0-9]+) failed: ', 1) AS BIGINT) AS task
        FROM lines)
  WHERE attempt IS NOT NULL AND task IS NOT NULL GROUP BY run_id, attempt),
ended AS (
  SELECT run_id, min_by(logged_at, line_no) AS ended_at,
         min_by(CASE WHEN line = 'Execution complete' THEN 'finished' ELSE 'aborted' END, line_no) AS outcome
  FROM lines WHERE line = 'Execution complete' OR contains(line, 'Job aborted with an error') GROUP BY run_id),
attempts AS (
  SELECT *, max(attempt) OVER (PARTITION BY run_id) AS last
  FROM (SELECT run_id, attempt FROM opened UNION SELECT run_id, attempt FROM failed)),
whole AS (
  SELECT a.run_id, a.attempt, o.started_at, f.task AS failed_task,
         CASE WHEN f.attempt IS NOT NULL THEN f.ended_at WHEN a.attempt = a.last THEN e.ended_at END AS ended_at,
         CASE WHEN f.attempt IS NOT NULL THEN 'failed' WHEN a.attempt = a.last AND e.run_id IS NOT NULL THEN e.outcome
              ELSE 'open' END AS outcome
  FROM attempts a LEFT JOIN opened o USING (run_id, attempt) LEFT JOIN failed f USING (run_id, attempt)
  LEFT JOIN ended e USING (run_id))
SELECT run_id, attempt, started_at, ended_at, outcome, failed_task,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us
FROM whole
"""


def job_run_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline of every benchmark run: one row for each attempt, with what ended it."""
    return rl.run_attempts(_logs(spark, tables_dir))
