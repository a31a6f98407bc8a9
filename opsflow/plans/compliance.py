"""Compliance collection: each listed host's own lines from automation job output.

Job output is one row per line.  Info lines list a job's hosts; stdout
lines carry the host they were produced on.  Everything is a filter and
equi-joins on ``(job_id, host)``, so a job with many hosts or a host with
a huge output is spread by the shuffle on both keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sinks.files import write_with_history
from opsflow.sources.logs import read_log_lines

# An info line lists a host when it starts with this marker followed by a token.
HOST_LINE = r"^- Name: ([^ ]+)"
FAILED_COUNT = r"failed=([0-9]+)"


def short_host(host):
    """Host name up to its first dot."""
    return F.substring_index(host, ".", 1)


def job_hosts(output: DataFrame) -> DataFrame:
    """Distinct (job_id, host) pairs listed in the jobs' info lines."""
    info = output.where(F.col("stream") == F.lit("info"))
    hosts = info.select("job_id", F.regexp_extract(F.col("line"), HOST_LINE, 1).alias("host"))
    return hosts.where(F.col("host") != F.lit("")).distinct()


def kept_lines(output: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Stdout rows of listed hosts whose line contains the host's short name (unanchored, case-sensitive)."""
    hosts = hosts if hosts is not None else job_hosts(output)
    stdout = output.where(F.col("stream") == F.lit("stdout")).select("job_id", "host", "line_no", "line")
    listed = stdout.join(hosts, ["job_id", "host"], "left_semi")
    return listed.where(F.col("line").contains(short_host(F.col("host"))))


def collect_compliance(output: DataFrame, day: dt.date) -> DataFrame:
    """Kept lines stamped with the run day."""
    return kept_lines(output).withColumn("day", F.lit(day))


def compliance_summary(output: DataFrame) -> DataFrame:
    """Per listed (job, host): kept lines and the sum of ``failed=N`` they report (0 when none)."""
    hosts = job_hosts(output)
    per_host = kept_lines(output, hosts).groupBy("job_id", "host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.regexp_extract(F.col("line"), FAILED_COUNT, 1).try_cast("long")).alias("failed"),
    )
    return hosts.join(per_host, ["job_id", "host"], "left").select(
        "job_id", "host",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
    )


def hosts_without_output(output: DataFrame) -> DataFrame:
    """Listed (job, host) pairs with no stdout row of exactly that host in that job."""
    stdout = output.where(F.col("stream") == F.lit("stdout")).select("job_id", "host")
    return job_hosts(output).join(stdout, ["job_id", "host"], "left_anti")


def run_collection(output: DataFrame, day: dt.date, current_path: str, history_path: str) -> DataFrame:
    """Write a day's collection as the current output and as that day's history copy."""
    write_with_history(collect_compliance(output, day), current_path, history_path, day)
    return output.sparkSession.read.parquet(current_path)


def hosts_in_text(text) -> F.Column:
    """All hosts listed in a multi-line text (``- Name: <host>`` at a line start), as an array."""
    return F.regexp_extract_all(text, F.lit(r"(?m)^- Name: ([^ \n]+)"), 1)


def collect_logs(spark: SparkSession, logs: str, day: dt.date, target: str) -> DataFrame:
    """Collect the listed hosts' own lines from the text logs below ``logs``, and keep a copy for each day.

    ``jobs`` holds the job list, one id a line; ``info`` what the jobs say about themselves, their hosts among it,
    each line after the job's id; ``output`` what the hosts wrote, each line after the job's id and the host. Below
    ``target``, the current output is replaced, and so are the day's copies of the output and of the job list.
    """
    jobs = read_log_lines(spark, f"{logs}/jobs").select(F.col("line").try_cast("long").alias("job_id")).where("job_id IS NOT NULL").distinct()
    info = read_log_lines(spark, f"{logs}/info", "job_id long").join(jobs, "job_id", "left_semi")
    output = read_log_lines(spark, f"{logs}/output", "job_id long, host string")
    both = info.withColumn("stream", F.lit("info")).unionByName(output.withColumn("stream", F.lit("stdout")), allowMissingColumns=True)
    kept = kept_lines(both.withColumn("line_no", F.lit(None).cast("int")))
    write_with_history(kept.select("job_id", "host", "line", F.lit(day).alias("day")), f"{target}/current", f"{target}/output_history", day)
    write_with_history(jobs.withColumn("day", F.lit(day)), f"{target}/jobs", f"{target}/job_history", day)
    return spark.read.parquet(f"{target}/current")
