"""Extract, backfill, merge and export jobs over the configuration and event tables.

The fixed run time of these jobs is 2025-06-30 12:00:00 UTC; windows and
checkpoints are stated relative to it.  Outputs go to a fresh folder below
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.alerts import parse_ticket_time
from opsflow.functions.times import as_datetime, replay_start, utc
from opsflow.operators import merge
from opsflow.plans import extracts as plan
from opsflow.plans.exports import export_indexes as export
from opsflow.operators.relational import select_configured
from opsflow.session import run_dir
from opsflow.sinks.files import batch_name, write_delimited
from opsflow.sources.delimited import read_delimited
from opsflow.sources.tables import Tables

AS_OF = as_datetime("2025-06-30 12:00:00")
MIDNIGHT_RUN = as_datetime("2025-06-30 00:00:00")
WINDOW_START = as_datetime("2025-06-23 00:00:00")
BACKFILL_START = as_datetime("2024-01-01 00:00:00")
TICKET_SPLIT = as_datetime("2025-06-15 00:00:00")

SOURCES = [
    plan.Source("itsm|config_items", plan.INCREMENTAL, initial_checkpoint=as_datetime("2025-06-23 00:00:00")),
    plan.Source("itsm|ci_relations", plan.INCREMENTAL, initial_checkpoint=as_datetime("2025-06-29 00:00:00")),
    plan.Source("itsm|offerings", plan.FULL),
]


def _resolver(spark: SparkSession, root: str):
    tables = Tables(spark, root)
    return lambda key: tables.get(key.split("|", 1)[1])


def changed_items(spark: SparkSession, root: str, keep_duplicates: bool = False) -> DataFrame:
    """Items created or updated in the window, once each (or once per matching column)."""
    items = Tables(spark, root).config_items.select("item_id", "created_at", "updated_at")
    rows = plan.changed_rows(items, "created_at", "updated_at", WINDOW_START, AS_OF, keep_duplicates)
    lo, hi = utc(WINDOW_START), utc(AS_OF)
    c_in = (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    u_in = (F.col("updated_at") >= lo) & (F.col("updated_at") < hi)
    matched = F.when(c_in & u_in, "both").when(c_in, "created").otherwise("updated")
    return rows.withColumn("matched", matched)


_CHANGED_WHERE = """
  (created_at >= TIMESTAMPTZ '{lo}+00' AND created_at < TIMESTAMPTZ '{hi}+00')
  OR (updated_at >= TIMESTAMPTZ '{lo}+00' AND updated_at < TIMESTAMPTZ '{hi}+00')
"""

CHANGED_ITEMS_SQL = f"""
SELECT item_id, created_at, updated_at,
  CASE WHEN (created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
        AND (updated_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
       THEN 'both'
       WHEN created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00'
       THEN 'created' ELSE 'updated' END AS matched
FROM config_items WHERE {_CHANGED_WHERE.format(lo='2025-06-23 00:00:00', hi='2025-06-30 12:00:00')}
"""


def replay_extract_window(spark: SparkSession, root: str) -> DataFrame:
    """Incremental rows for a Monday run whose window reaches back seven days for late changes."""
    start = replay_start(AS_OF, as_datetime("2025-06-29 00:00:00"), replay=True)
    items = Tables(spark, root).config_items.select("item_id", "created_at", "updated_at")
    return plan.changed_rows(items, "created_at", "updated_at", start, AS_OF)


REPLAY_EXTRACT_WINDOW_SQL = f"""
SELECT item_id, created_at, updated_at FROM config_items
WHERE {_CHANGED_WHERE.format(lo='2025-06-23 00:00:00', hi='2025-06-30 12:00:00')}
"""


def backfill_months(spark: SparkSession, root: str) -> DataFrame:
    """Item history loaded in calendar months (the last partial), one written partition per month."""
    path = f"{run_dir(spark, 'backfill_months')}/items_by_month"
    items = Tables(spark, root).config_items.select("item_id", "created_at")
    plan.backfill_months(items, "created_at", BACKFILL_START, AS_OF, path)
    return spark.read.parquet(path).select("item_id", "created_at", "month")


BACKFILL_MONTHS_SQL = """
SELECT item_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS month FROM config_items
WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00'
"""

BATCH_FIELDS = ("item_id", "name", "ip_address", "install_status", "updated_at")


def extract_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    """The batch an incremental extract writes: configured fields, batch id and load times."""
    items = Tables(spark, root).config_items
    rows = plan.changed_rows(items, "created_at", "updated_at", WINDOW_START, AS_OF)
    batch = plan.with_audit_columns(select_configured(rows, BATCH_FIELDS), "itsm|config_items", AS_OF)
    out = run_dir(spark, "extract_batch_rows")
    write_delimited(batch, f"{out}/{batch_name('config_items', AS_OF)}", sep="|")
    return batch


EXTRACT_BATCH_ROWS_SQL = f"""
SELECT item_id, name, ip_address, install_status, updated_at, 'itsm-config_items-20250630120000' AS batch_id,
       TIMESTAMPTZ '2025-06-30 12:00:00+00' AS loaded_at, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS refreshed_at
FROM config_items WHERE {_CHANGED_WHERE.format(lo='2025-06-23 00:00:00', hi='2025-06-30 12:00:00')}
"""


def run_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Extract every configured source since its checkpoint, write batches, advance checkpoints, log the run."""
    out = run_dir(spark, "run_extracts")
    log = plan.run_extracts(spark, SOURCES, _resolver(spark, root), f"{out}/state", f"{out}/batches", AS_OF)
    return log.select("source_key", "status", "row_count", "data_from", "data_to", "batch_id", "error")


RUN_EXTRACTS_SQL = """
SELECT 'itsm|config_items' AS source_key, 'succeeded' AS status, count(*) AS row_count,
       TIMESTAMPTZ '2025-06-23 00:00:00+00' AS data_from, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS data_to,
       'itsm-config_items-20250630120000' AS batch_id, CAST(NULL AS VARCHAR) AS error
FROM config_items WHERE (created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
   OR (updated_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
UNION ALL
SELECT 'itsm|ci_relations', 'succeeded', count(*), TIMESTAMPTZ '2025-06-29 00:00:00+00',
       TIMESTAMPTZ '2025-06-30 12:00:00+00', 'itsm-ci_relations-20250630120000', NULL
FROM ci_relations WHERE (created_at >= TIMESTAMPTZ '2025-06-29 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
   OR (updated_at >= TIMESTAMPTZ '2025-06-29 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
UNION ALL
SELECT 'itsm|offerings', 'succeeded', count(*), NULL, TIMESTAMPTZ '2025-06-30 12:00:00+00',
       'itsm-offerings-20250630120000', NULL FROM offerings
"""


def extract_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log after two consecutive runs: each run starts where the previous one ended."""
    out = run_dir(spark, "extract_run_log")
    resolve = _resolver(spark, root)
    for as_of in (MIDNIGHT_RUN, AS_OF):
        plan.run_extracts(spark, SOURCES, resolve, f"{out}/state", f"{out}/batches", as_of)
    log = plan.ExtractState(spark, f"{out}/state").run_log()
    return log.select("source_key", "run_at", "data_from", "data_to", "row_count", "status", "query")


def restart_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Batches written across a stop: run 1 writes and checkpoints but stops before logging; run 2 resumes."""
    out = run_dir(spark, "restart_extracts")
    source = SOURCES[0]
    resolve = _resolver(spark, root)
    state = plan.ExtractState(spark, f"{out}/state")
    plan.extract_source(spark, source, resolve, state, f"{out}/batches", MIDNIGHT_RUN)
    plan.run_extracts(spark, [source], resolve, f"{out}/state", f"{out}/batches", AS_OF)
    written = read_delimited(spark, f"{out}/batches/config_items/*", sep="|")
    return written.select("item_id", "batch_id")


RESTART_EXTRACTS_SQL = """
SELECT item_id, 'itsm-config_items-20250630000000' AS batch_id FROM config_items
WHERE (created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 00:00:00+00')
   OR (updated_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 00:00:00+00')
UNION
SELECT item_id, 'itsm-config_items-20250630120000' FROM config_items
WHERE (created_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
   OR (updated_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 12:00:00+00')
"""


def merge_item_changes(spark: SparkSession, root: str) -> DataFrame:
    """A week's changed items merged by key into a current-state table built from older items."""
    path = f"{run_dir(spark, 'merge_item_changes')}/items"
    items = Tables(spark, root).config_items.select("item_id", "name", "install_status", "created_at", "updated_at")
    target = items.where(F.col("created_at") < utc(WINDOW_START)).withColumn(
        "updated_at", F.lit(None).cast("timestamp"))
    merge.create_table(target, path, ["item_id"])
    batch = plan.changed_rows(items, "created_at", "updated_at", WINDOW_START, AS_OF)
    merge.merge_into(spark, path, batch, ["item_id"])
    merge.merge_into(spark, path, batch, ["item_id"])
    return merge.read_table(spark, path)


MERGE_ITEM_CHANGES_SQL = f"""
WITH batch AS (SELECT item_id, name, install_status, created_at, updated_at FROM config_items
               WHERE {_CHANGED_WHERE.format(lo='2025-06-23 00:00:00', hi='2025-06-30 12:00:00')})
SELECT * FROM batch
UNION ALL
SELECT item_id, name, install_status, created_at, CAST(NULL AS TIMESTAMPTZ) FROM config_items
WHERE created_at < TIMESTAMPTZ '2025-06-23 00:00:00+00' AND item_id NOT IN (SELECT item_id FROM batch)
"""


def merge_ticket_state(spark: SparkSession, root: str) -> DataFrame:
    """Tickets upserted into a state table keyed by alert identity: the newer half first, then the older
    half (which must not replace anything newer), then the newer half again (which must change nothing)."""
    path = f"{run_dir(spark, 'merge_ticket_state')}/tickets"
    tickets = Tables(spark, root).tickets.select(
        "node_identifier", "dv_sys_id", "dv_number", "dv_state",
        (F.col("dv_active") == F.lit("true")).alias("open"),
        parse_ticket_time(F.col("dv_sys_updated_on")).alias("updated"),
    )
    order = [F.col("updated").desc_nulls_last(), F.col("dv_sys_id").desc()]
    newer = F.coalesce(F.col("updated") >= utc(TICKET_SPLIT), F.lit(False))
    for batch in (tickets.where(newer), tickets.where(~newer), tickets.where(newer)):
        merge.merge_into(spark, path, batch, ["node_identifier"], order)
    return merge.read_table(spark, path).select("node_identifier", "dv_sys_id", "dv_number", "dv_state", "open")


MERGE_TICKET_STATE_SQL = """
SELECT node_identifier, dv_sys_id, dv_number, dv_state, dv_active = 'true' AS open FROM (
  SELECT *, row_number() OVER (PARTITION BY node_identifier
      ORDER BY try_strptime(dv_sys_updated_on, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, dv_sys_id DESC) AS rn
  FROM tickets) WHERE rn = 1
"""

EXPORT_INDEXES = ("os_metrics", "app_logs")


def export_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Every event of two indexes over a 15-day trailing window, written as one CSV per index."""
    out = run_dir(spark, "export_indexes")
    return export(Tables(spark, root).alert_events, EXPORT_INDEXES, AS_OF, out, days=15)


EXPORT_INDEXES_SQL = """
SELECT index_name, event_id, ts, host, source, sourcetype, attrs FROM alert_events
WHERE index_name IN ('os_metrics', 'app_logs')
  AND ts >= TIMESTAMPTZ '2025-06-15 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-30 12:00:00+00'
"""
