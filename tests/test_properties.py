import datetime as dt

import pytest
from hypothesis import strategies as st

from table_checks import ODD, SF_SMALL
from opsflow.jobs import assets
from opsflow.sources.tables import read_table

CANDIDATE_COLUMNS = ["item_id", "name", "service", "application", "environment", "offering", "criticality",
                     "support_group", "tier_name", "tier", "location", "service_window", "application_team",
                     "criticality_rank"]
def passes(name):
    return name is not None and ("SADM" in name or ("LNX7" in name and "[RESERVED - DO NOT USE]" not in name))


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_curated_rows_are_passing_candidates_with_the_minimum_rank(spark, root):
    candidates = [r for r in assets.item_candidates(spark, root).collect() if passes(r.offering)]
    as_tuples = {tuple(r[c] for c in CANDIDATE_COLUMNS) for r in candidates}
    best = {}
    for r in candidates:
        best[r.name] = min(best.get(r.name, "99"), r.criticality_rank)
    curated = assets.curate_assets(spark, root).collect()
    assert {r.name for r in curated} == set(best)
    for r in curated:
        assert tuple(r[c] for c in CANDIDATE_COLUMNS) in as_tuples
        assert r.criticality_rank == best[r.name]


BASE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


TEXT = st.text(alphabet=st.sampled_from(list('ab |"\\\n\r\t,é€ ')), max_size=12)
