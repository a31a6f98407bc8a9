"""Compliance jobs over ``automation_output``: listed hosts, kept lines, summaries and daily history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans import compliance as plan
from opsflow.session import run_dir
from opsflow.sources.tables import Tables

RUN_DAY = dt.date(2025, 6, 30)
PREVIOUS_DAY = dt.date(2025, 6, 29)

_HOSTS_SQL = """
hosts AS (SELECT DISTINCT job_id, regexp_extract(line, '^- Name: ([^ ]+)', 1) AS host FROM automation_output
          WHERE stream = 'info' AND regexp_extract(line, '^- Name: ([^ ]+)', 1) <> ''),
kept AS (SELECT o.job_id, o.host, o.line_no, o.line FROM automation_output o
         JOIN hosts h ON h.job_id = o.job_id AND h.host = o.host
         WHERE o.stream = 'stdout' AND contains(o.line, split_part(o.host, '.', 1)))
"""


def job_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts listed in each job's information lines."""
    return plan.job_hosts(Tables(spark, root).automation_output)


JOB_HOSTS_SQL = f"WITH {_HOSTS_SQL} SELECT job_id, host FROM hosts"


def compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job and listed host: kept lines and reported failures."""
    return plan.compliance_summary(Tables(spark, root).automation_output)


COMPLIANCE_SUMMARY_SQL = f"""
WITH {_HOSTS_SQL}
SELECT h.job_id, h.host, count(k.line) AS lines,
       COALESCE(sum(TRY_CAST(NULLIF(regexp_extract(k.line, 'failed=([0-9]+)', 1), '') AS BIGINT)), 0) AS failed
FROM hosts h LEFT JOIN kept k ON k.job_id = h.job_id AND k.host = h.host
GROUP BY h.job_id, h.host
"""


def hosts_without_output(spark: SparkSession, root: str) -> DataFrame:
    """Listed hosts that produced no output in their job."""
    return plan.hosts_without_output(Tables(spark, root).automation_output)


HOSTS_WITHOUT_OUTPUT_SQL = f"""
WITH {_HOSTS_SQL}
SELECT job_id, host FROM hosts h
WHERE NOT EXISTS (SELECT 1 FROM automation_output o WHERE o.stream = 'stdout' AND o.job_id = h.job_id AND o.host = h.host)
"""


def collect_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Each listed host's own lines for the run day, written as current output and daily history."""
    out = run_dir(spark, "collect_compliance")
    return plan.run_collection(Tables(spark, root).automation_output, RUN_DAY, f"{out}/current", f"{out}/history")


COLLECT_COMPLIANCE_SQL = f"WITH {_HOSTS_SQL} SELECT job_id, host, line_no, line, DATE '{RUN_DAY}' AS day FROM kept"


def compliance_history(spark: SparkSession, root: str) -> DataFrame:
    """History after runs for the previous day and twice for the run day: one copy per day."""
    out = run_dir(spark, "compliance_history")
    output = Tables(spark, root).automation_output
    for day in (PREVIOUS_DAY, RUN_DAY, RUN_DAY):
        plan.run_collection(output, day, f"{out}/current", f"{out}/history")
    return spark.read.parquet(f"{out}/history").select("job_id", "host", "line_no", "line", "day")


COMPLIANCE_HISTORY_SQL = f"""
WITH {_HOSTS_SQL}
SELECT job_id, host, line_no, line, DATE '{PREVIOUS_DAY}' AS day FROM kept
UNION ALL
SELECT job_id, host, line_no, line, DATE '{RUN_DAY}' AS day FROM kept
"""
