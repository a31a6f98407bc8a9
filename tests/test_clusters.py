import random
import re
from collections import defaultdict

from table_checks import ODD, SF_MEDIUM
from opsflow.jobs import alerts
from opsflow.operators.similarity import candidate_pairs, similar_pairs, text_clusters


def test_made_up_near_copies_cluster_together(spark):
    # Made-up alert descriptions for the test.
    base = "disk usage on volume data exceeded the warning threshold after nightly backup job finished late"
    near = base.replace("nightly", "weekly")
    other = "service heartbeat missing from node since last restart of the monitoring agent process"
    other_near = other + " again"
    short = "timeout"
    df = spark.createDataFrame([(t,) for t in [base, near, other, other_near, short, None, ""]], "t string")
    got = {r.text: r.cluster for r in text_clusters(df, "t").collect()}
    assert got[base] == got[near]
    assert got[other] == got[other_near]
    assert got[base] != got[other]
    assert short in got and got[short] not in (got[base], got[other])
    assert None not in got and "" not in got


def test_alerts_with_equal_descriptions_share_a_cluster(spark):
    rows = alerts.alert_text_clusters(spark, ODD).collect()
    by_text = defaultdict(set)
    for r in rows:
        if r.description and r.cluster:
            by_text[r.description].add(r.cluster)
    assert by_text and all(len(c) == 1 for c in by_text.values())
    sizes = defaultdict(int)
    for r in rows:
        if r.cluster:
            sizes[r.cluster] += 1
    assert all(r.cluster_size == sizes[r.cluster] for r in rows if r.cluster)


def test_held_out_perturbations_land_with_their_source(spark):
    """Copies of real descriptions with one word dropped must join their source's cluster."""
    texts = [r.description for r in alerts.alert_text_clusters(spark, SF_MEDIUM).collect()
             if r.description and len(r.description.split()) >= 25]
    rng = random.Random(7)
    sample = rng.sample(sorted(set(texts)), 200)
    pairs = []
    for t in sample:
        words = t.split()
        del words[rng.randrange(len(words))]
        pairs.append((t, " ".join(words)))
    df = spark.createDataFrame([(x,) for p in pairs for x in p], "t string")
    got = {r.text: r.cluster for r in text_clusters(df, "t").collect()}
    joined = sum(1 for a, b in pairs if got[a] == got[b])
    assert joined >= 0.95 * len(pairs)
    distinct_clusters = len({got[a] for a, _ in pairs})
    assert distinct_clusters >= 0.9 * len(pairs)


def test_every_text_of_a_cluster_is_similar_to_another(spark):
    clusters = defaultdict(list)
    for r in text_clusters(spark.read.parquet(f"{SF_MEDIUM}/alert_events.parquet").selectExpr("fields.full_desc AS t"), "t").collect():
        words = re.sub(r"[\W_]+", " ", r.text.lower()).split()
        clusters[r.cluster].append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))})
    joined = [sets for sets in clusters.values() if len(sets) > 1]
    assert joined
    for sets in joined:
        for i, one in enumerate(sets):
            assert any(len(one & other) >= 0.5 * len(one | other) for j, other in enumerate(sets) if i != j)


def test_texts_that_meet_by_chance_are_ruled_out_before_their_sets_are_fetched(spark):
    rng = random.Random(3)
    sets = {i: frozenset(str(rng.randrange(60)) for _ in range(20)) for i in range(300)}
    for i in range(0, 300, 10):  # a near copy
        sets[1000 + i] = frozenset([*sorted(sets[i])[1:], "new"])
    table = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "text_id long, _sh array<string>")
    # One hash in each of many bands, so that nearly all pairs meet; the first texts of each band are compared.
    pairs = candidate_pairs(table, 64, 1, 0.5)
    found = {(r.text_id, r.rep) for r in pairs.collect()}
    similar = {(r.text_id, r.rep) for r in similar_pairs(pairs, table, 0.5).collect()}
    met = candidate_pairs(table, 64, 1, 0.0)
    assert similar == {(r.text_id, r.rep) for r in similar_pairs(met, table, 0.5).collect()}
    assert similar and len(found) < met.count() / 3
