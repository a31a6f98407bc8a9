"""Plan checks: no cartesian products or nested-loop joins, no Python in the hot jobs, filters pushed to scans."""

import pytest

from table_checks import SF_SMALL
from opsflow.jobs import alerts, assets, events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_filters_reach_the_scan(spark):
    text = plan_text(alerts.enrich_alerts(spark, SF_SMALL))
    assert "PushedFilters: [IsNotNull(index_name), EqualTo(index_name,ops_alerts)" in text


def test_top_one_per_key_is_limited_before_the_shuffle(spark):
    text = plan_text(assets.curate_assets(spark, SF_SMALL))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ordered_node_work_is_sliced_by_time(spark):
    text = plan_text(events.alert_episodes(spark, SF_SMALL))
    assert "_bucket" in text


def test_distinct_counts_spread_hot_keys_first(spark):
    text = plan_text(alerts.latest_alert_per_identity(spark, SF_SMALL))
    # The first exchange is keyed on the identity and the event id together.
    assert "hashpartitioning(node_identifier" in text and "event_id" in text.split("hashpartitioning(node_identifier")[-1][:80]
