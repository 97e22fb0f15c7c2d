"""Benchmark run logs as tables.

``runs`` has one row per run (``run_id``, ``job``, ``args``); ``logs`` has the
client output lines (``run_id``, ``line_no``, ``line``). A log row is
identified by (run_id, line_no); exact copies of a row count once.

Everything here groups by ``run_id``: partial aggregation runs before the
shuffle, so a run with a huge log costs one partial row per task, and the
per-run results join the runs table on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchkit.functions.parse import parse_long

RUNTIME_MARKER = "Job Runtime"


def runtime_piece(line: Column) -> Column:
    """The third piece of a line cut at every single space, as an integer or null.

    ``Job Runtime: 1234 ms`` gives 1234; a double space yields an empty
    piece, so ``Job Runtime:  1234 ms`` gives null, as do ``1.234 s`` and ``1234ms``.
    """
    return parse_long(F.get(F.split(line, " ", -1), 2))


def extract_job_runtime(logs: DataFrame) -> DataFrame:
    """One row per log row reporting a runtime: run_id, line_no and runtime_ms."""
    reporting = logs.where(F.col("line").contains(RUNTIME_MARKER))
    return reporting.select("run_id", "line_no", runtime_piece(F.col("line")).alias("runtime_ms"))


def run_runtimes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per run: job, runtime of its first runtime line (or null) and args."""
    reporting = logs.where(F.col("line").contains(RUNTIME_MARKER)).select(
        "run_id", F.struct(F.col("line_no"), runtime_piece(F.col("line")).alias("ms")).alias("hit"))
    first = reporting.groupBy("run_id").agg(F.min("hit").alias("first_hit"))
    joined = runs.join(first, on="run_id", how="left")
    return joined.select("run_id", "job", F.col("first_hit.ms").alias("runtime_ms"), "args")


def record_line(job: Column, runtime_ms: Column, args: Column) -> Column:
    """``job;runtime;args`` with an empty runtime when it is null."""
    return F.concat_ws(";", F.coalesce(job, F.lit("")),
                       F.coalesce(runtime_ms.cast("string"), F.lit("")),
                       F.coalesce(args, F.lit("")))


def parse_record_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Run records cut at their first two ``;`` only: job, runtime_ms and args."""
    pieces = F.split(F.col(line_col), ";", 3)
    return lines.select(F.get(pieces, 0).alias("job"),
                        parse_long(F.get(pieces, 1)).alias("runtime_ms"),
                        F.get(pieces, 2).alias("args"))


def run_outcomes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per run: ``no_log``, ``failed``, ``finished`` or ``unknown``, and its log lines."""
    line = F.col("line")
    per_run = logs.groupBy("run_id").agg(
        F.max(line.contains("Job aborted with an error")).alias("aborted"),
        F.max(line == F.lit("Execution complete")).alias("completed"),
        F.count_distinct("line_no").alias("log_lines"))
    joined = runs.select("run_id").join(per_run, on="run_id", how="left")
    outcome = (F.when(F.col("log_lines").isNull(), F.lit("no_log"))
               .when(F.col("aborted"), F.lit("failed"))
               .when(F.col("completed"), F.lit("finished"))
               .otherwise(F.lit("unknown")))
    return joined.select("run_id", outcome.alias("outcome"),
                         F.coalesce(F.col("log_lines"), F.lit(0)).cast("bigint").alias("log_lines"))


def restart_counts(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per run: injected task failures and job restarts in its log (copies once)."""
    line = F.col("line")
    failed = line.contains("failed: ") & line.contains("injected failure")
    restarted = line.startswith("Restarting job")
    per_run = logs.groupBy("run_id").agg(
        F.count_distinct(F.when(failed, F.col("line_no"))).alias("failures"),
        F.count_distinct(F.when(restarted, F.col("line_no"))).alias("restarts"))
    joined = runs.select("run_id").join(per_run, on="run_id", how="left")
    return joined.select("run_id",
                         F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                         F.coalesce(F.col("restarts"), F.lit(0)).cast("bigint").alias("restarts"))


def flag_value(args: Column, flag: str) -> Column:
    """The piece after the exact ``flag`` in args cut at single spaces, or null."""
    pieces = F.split(args, " ", -1)
    at = F.array_position(pieces, flag)
    return F.when(at > 0, F.try_element_at(pieces, (at + 1).cast("int")))


def runtime_by_setting(runtimes: DataFrame) -> DataFrame:
    """Runtime statistics per (job, execution mode, kill frequency).

    A misspelled or absent kill-frequency flag leaves the frequency null:
    such runs had no kills.
    """
    keyed = runtimes.select(
        "job", flag_value(F.col("args"), "--executionMode").alias("mode"),
        parse_long(flag_value(F.col("args"), "--meanKillFrequency")).alias("kill_frequency"),
        "runtime_ms")
    return keyed.groupBy("job", "mode", "kill_frequency").agg(
        F.count(F.lit(1)).alias("runs"), F.count("runtime_ms").alias("timed"),
        F.avg("runtime_ms").alias("mean_runtime_ms"), F.max("runtime_ms").alias("max_runtime_ms"))


def recovery_overhead(by_setting: DataFrame) -> DataFrame:
    """Each setting's mean runtime beside the same job and mode run without kills.

    ``by_setting`` is the output of :func:`runtime_by_setting`; the baseline
    of a (job, mode) is its row with a null kill frequency. ``slowdown`` is
    the ratio of the two means, null when either is missing. The input has
    one row per setting, so the self-join is of a table of settings, not runs.
    """
    base = by_setting.where(F.col("kill_frequency").isNull()).select(
        F.col("job").alias("b_job"), F.col("mode").alias("b_mode"),
        F.col("mean_runtime_ms").alias("baseline_runtime_ms"))
    on = (F.col("job") == F.col("b_job")) & F.col("mode").eqNullSafe(F.col("b_mode"))
    joined = by_setting.join(base, on, "left")
    return joined.select("job", "mode", "kill_frequency", "timed", "mean_runtime_ms",
                         "baseline_runtime_ms",
                         (F.col("mean_runtime_ms") / F.col("baseline_runtime_ms")).alias("slowdown"))


def run_attempts(logs: DataFrame) -> DataFrame:
    """One row per attempt of a run: when it started and ended, what ended it, and how long it took.

    ``logs`` also needs ``logged_at``. A submission opens attempt 1, and a
    restart the attempt it names. An attempt ends as ``failed`` by the task
    failure that names it; the run's last one otherwise ends as the run does,
    ``finished`` or ``aborted``. Without such a line it is ``open``. Where
    several lines open or end an attempt, the one of smallest ``line_no``
    counts, so repeated and unordered lines change nothing.

    Lines are combined before the shuffle, and afterwards a run has one row for
    each attempt, however long its log is.
    """
    line = F.col("line")
    failure = r"task ([+-]?[0-9]+) of attempt ([+-]?[0-9]+) failed: "
    restarted = F.regexp_extract(line, r"\(attempt ([+-]?[0-9]+) of ", 1).try_cast("long")
    opened = F.when(line.startswith("Submitted job"), F.lit(1).cast("long")).when(line.startswith("Restarting job"), restarted)
    failed = F.regexp_extract(line, failure, 2).try_cast("long")
    task = F.regexp_extract(line, failure, 1).try_cast("long")
    ended = F.when(line == "Execution complete", "finished").when(line.contains("Job aborted with an error"), "aborted")

    def event(attempt: Column, outcome: Column, task: Column) -> Column:
        return F.struct(attempt.alias("attempt"), outcome.alias("outcome"), task.alias("task"))

    no_number = F.lit(None).cast("long")
    events = F.array(F.when(opened.isNotNull(), event(opened, F.lit("started"), no_number)),
                     F.when(failed.isNotNull() & task.isNotNull(), event(failed, F.lit("failed"), task)),
                     F.when(ended.isNotNull(), event(no_number, ended, no_number)))
    found = logs.select("run_id", "line_no", "logged_at", F.explode(F.array_compact(events)).alias("event"))
    moment = F.struct("line_no", "logged_at", "event.outcome", "event.task")
    opening = F.col("event.outcome") == "started"
    per_attempt = found.groupBy("run_id", F.col("event.attempt").alias("attempt")).agg(
        F.min(F.when(opening, moment)).alias("start"), F.min(F.when(~opening, moment)).alias("end"))
    run = Window.partitionBy("run_id")
    last = F.col("attempt") == F.max("attempt").over(run)
    run_end = F.min(F.when(F.col("attempt").isNull(), F.col("end"))).over(run)
    whole = per_attempt.withColumn("end", F.coalesce("end", F.when(last, run_end))).where("attempt is not null")
    started, stopped = F.col("start.logged_at"), F.col("end.logged_at")
    seconds = (stopped - started).cast("interval second").cast("decimal(20,6)")
    return whole.select("run_id", "attempt", started.alias("started_at"), stopped.alias("ended_at"),
                        F.coalesce("end.outcome", F.lit("open")).alias("outcome"), F.col("end.task").alias("failed_task"),
                        (seconds * 1_000_000).cast("long").alias("duration_us"))
