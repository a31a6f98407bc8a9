import pytest

from table_checks import ODD, SF_MEDIUM, SF_SMALL, assert_same
from opsflow.jobs import assets

CASES = [
    (assets.asset_register, assets.ASSET_REGISTER_SQL),
    (assets.scoped_items, assets.SCOPED_ITEMS_SQL),
    (assets.passing_offerings, assets.PASSING_OFFERINGS_SQL),
    (assets.app_criticality_rank, assets.APP_CRITICALITY_RANK_SQL),
    (assets.offering_tiers, assets.OFFERING_TIERS_SQL),
    (assets.criticality_labels, assets.CRITICALITY_LABELS_SQL),
    (assets.item_locations, assets.ITEM_LOCATIONS_SQL),
    (assets.item_services, assets.ITEM_SERVICES_SQL),
    (assets.item_applications, assets.ITEM_APPLICATIONS_SQL),
    (assets.item_offerings, assets.ITEM_OFFERINGS_SQL),
    (assets.item_groups, assets.ITEM_GROUPS_SQL),
    (assets.item_tiers, assets.ITEM_TIERS_SQL),
    (assets.item_candidates, assets.ITEM_CANDIDATES_SQL),
    (assets.most_critical_app, assets.MOST_CRITICAL_APP_SQL),
    (assets.curate_assets, assets.CURATE_ASSETS_SQL),
    (assets.item_servers, assets.ITEM_SERVERS_SQL),
    (assets.decode_service_level, assets.DECODE_SERVICE_LEVEL_SQL),
    (assets.stale_items, assets.STALE_ITEMS_SQL),
]


@pytest.mark.parametrize("root", [SF_SMALL, ODD, SF_MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)
