from itertools import product

import numpy as np
import pytest

from tableaudit.plans.estimates.jobs import zone_behaviour_clusters
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import collect_by_key, sql_rows
from tests.support.stores import write_store

TYPES = (2, 6, 43, 48, 52)


def write_store_with_type_counts(store_dir, type_counts):
    """Write a store with the given number of sets per zone and record type."""
    sets = [
        (zone, rr_type)
        for zone, counts in enumerate(type_counts)
        for rr_type in np.repeat(TYPES, counts)
    ]
    rows = [
        dict(id=id_, zone_id=zone, rr_type=rr_type)
        for id_, (zone, rr_type) in enumerate(sets)
    ]
    return write_store(store_dir, rrset=rows)


def brute_force_min_cost(points):
    """Return the minimum within-cluster sum of squares over all assignments to four clusters."""
    assignments = np.eye(4)[np.array(list(product(range(4), repeat=len(points))))]
    sums = np.einsum("apg,pd->agd", assignments, points)
    return (points**2).sum() - (
        (sums**2).sum(axis=2) / np.maximum(assignments.sum(axis=1), 1)
    ).sum(axis=1).max()


def test_type_shares_distances_and_stored_profiles_are_consistent(
    spark, sample_dir, tmp_path
):
    share_exprs = ", ".join(f"avg((rr_type = {rr_type})::INT)" for rr_type in TYPES)
    shares_sql = f"""
        SELECT zone_id, count(*), [{share_exprs}] FROM (FROM rrset UNION ALL FROM exp_rrset)
        WHERE zone_id IS NOT NULL AND rr_type IN {TYPES} GROUP BY zone_id HAVING count(*) >= 10
    """
    rows = zone_behaviour_clusters(spark, sample_dir, out_dir=str(tmp_path)).collect()
    expected = {
        zone: (n_sets, pytest.approx(shares))
        for zone, n_sets, shares in sql_rows(sample_dir, shares_sql)
    }
    assert {row.zone_id: (row.n_sets, row.type_shares) for row in rows} == expected

    profiles_df = spark.read.parquet(get_latest_path(spark, str(tmp_path)))
    profiles = collect_by_key(profiles_df, "cluster", "n_zones", "mean_shares")
    assert profiles.keys() == {0, 1, 2, 3}
    for cluster, profile in profiles.items():
        members = [row for row in rows if row.cluster == cluster]
        points = np.array([row.type_shares for row in members])
        assert profile == (len(members), pytest.approx(list(points.mean(axis=0))))
        assert [row.distance for row in members] == pytest.approx(
            np.linalg.norm(points - points.mean(axis=0), axis=1)
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_cost_is_near_optimal(spark, tmp_path, seed):
    type_counts = np.random.default_rng(seed).integers(2, 30, size=(9, len(TYPES)))
    rows = zone_behaviour_clusters(
        spark, write_store_with_type_counts(tmp_path, type_counts)
    ).collect()
    assert sum(row.distance**2 for row in rows) <= 1.5 * brute_force_min_cost(
        type_counts / type_counts.sum(axis=1, keepdims=True)
    )


def test_each_type_distribution_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    type_counts = [
        (10, 0, 0, 0, 0),
        (30, 0, 0, 0, 0),
        (3, 3, 3, 3, 3),
        (7, 7, 7, 7, 7),
        (9, 0, 0, 0, 0),
    ]
    cluster_by_zone = collect_by_key(
        zone_behaviour_clusters(
            spark, write_store_with_type_counts(tmp_path, type_counts)
        ),
        "zone_id",
        "cluster",
    )
    assert cluster_by_zone in ({0: 0, 1: 0, 2: 1, 3: 1}, {0: 1, 1: 1, 2: 0, 3: 0})
