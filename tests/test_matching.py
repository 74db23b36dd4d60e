"""Test fuzzy matching of tenant master data against a brute-force pairwise comparison."""

import itertools
from collections import Counter

import pyarrow.parquet as pq

from meterhouse.plans.tenants.matching import (
    sector_typo_candidates,
    similar_tenant_names,
    tenant_name_groups,
)
from meterhouse.rules import UNKNOWN_TENANT
from meterhouse.sources.landing import landing_path
from tests.brute_force import edit_distance, label_connected_components
from tests.compare import assert_same_rows, run_sql, sql_records


def find_similar_pairs(data_dir):
    named_tenants = [
        (tenant_id, normalized_name, profile)
        for tenant_id, name, *profile in sorted(run_sql("dim_tenant", data_dir)[1])
        if name != UNKNOWN_TENANT
        and (
            normalized_name := "".join(
                c for c in name.lower() if c.isalpha() or c.isdecimal()
            )
        )
    ]
    return [
        (left[0], right[0], distance, left[2] == right[2])
        for left, right in itertools.combinations(named_tenants, 2)
        if (distance := edit_distance(left[1], right[1])) <= 1
    ]


def test_similar_names(spark, data_dir):
    expected = find_similar_pairs(data_dir)
    assert expected
    assert_same_rows(similar_tenant_names(spark, data_dir).collect(), expected)


def test_name_groups(spark, data_dir):
    tenant_ids = [row["id_tenant"] for row in sql_records("dim_tenant", data_dir)]
    root_by_tenant = label_connected_components(
        tenant_ids, [pair[:2] for pair in find_similar_pairs(data_dir)]
    )
    sizes = Counter(root_by_tenant.values())
    revenue = Counter()
    for fact in sql_records("dated_facts", data_dir):
        revenue[root_by_tenant[fact["id_tenant"]]] += fact["biaya_akhir"]
    expected = [
        (tenant_id, root, sizes[root], revenue[root])
        for tenant_id, root in root_by_tenant.items()
    ]
    assert_same_rows(tenant_name_groups(spark, data_dir).collect(), expected)


def test_sector_suggestions(spark, awkward_dir):
    approved = pq.read_table(landing_path(awkward_dir, "sectors"))[0].to_pylist()
    sector_counts = Counter(
        row["sektor_industri"] for row in sql_records("dim_tenant", awkward_dir)
    )
    expected = []
    for sector in sector_counts.keys() - approved:
        distance, best_match = min(
            (edit_distance(sector.lower(), w.lower()), w) for w in approved
        )
        expected.append(
            (
                sector,
                sector_counts[sector],
                distance,
                best_match if distance <= 2 else None,
            )
        )
    assert expected
    assert_same_rows(sector_typo_candidates(spark, awkward_dir).collect(), expected)
