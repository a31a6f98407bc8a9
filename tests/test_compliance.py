import pytest

from table_checks import ODD, SF_SMALL, assert_same
from opsflow.jobs import compliance

CASES = [
    (compliance.job_hosts, compliance.JOB_HOSTS_SQL),
    (compliance.compliance_summary, compliance.COMPLIANCE_SUMMARY_SQL),
    (compliance.hosts_without_output, compliance.HOSTS_WITHOUT_OUTPUT_SQL),
    (compliance.collect_compliance, compliance.COLLECT_COMPLIANCE_SQL),
    (compliance.compliance_history, compliance.COMPLIANCE_HISTORY_SQL),
]


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def test_unanchored_short_name_match(spark):
    from opsflow.plans.compliance import kept_lines

    rows = [
        (1, "info", None, 0, "- Name: web1.a.test"),
        (1, "info", None, 1, "- Name:"),
        (1, "info", None, 2, "  - web1"),
        (1, "stdout", "web1.a.test", 0, "web1.b.test ok"),
        (1, "stdout", "web1.a.test", 1, "web10 ok"),
        (1, "stdout", "web1.a.test", 2, "done"),
        (1, "stdout", "web2.a.test", 0, "web2 ok"),
    ]
    df = spark.createDataFrame(rows, "job_id long, stream string, host string, line_no int, line string")
    kept = sorted((r.line_no, r.line) for r in kept_lines(df).collect())
    assert kept == [(0, "web1.b.test ok"), (1, "web10 ok")]
