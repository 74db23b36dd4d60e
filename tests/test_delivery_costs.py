"""Check that a small update to a large table shuffles only a small fraction of its rows."""

import pytest

from meterhouse.operators.joins import build_key_filter
from meterhouse.operators.screening import split_by_bloom_filter
from meterhouse.schemas import DIM_TENANT
from meterhouse.sources.warehouse import Warehouse
from tests.costs import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark):
    df = spark.range(-3000, 3000).selectExpr("nullif(id div 2, 7) AS key", "id")
    lookup_df = df.filter("key % 5 = 0 OR key IS NULL")
    candidates, unmatched = (
        part.collect() for part in split_by_bloom_filter(df, lookup_df, ["key"])
    )
    assert sorted(row.id for row in candidates + unmatched) == list(range(-3000, 3000))
    assert set(lookup_df.collect()) <= set(candidates) and len(candidates) < 1300


def test_key_filter_shuffles_only_matching_rows(spark):
    matched_df = build_key_filter(spark.range(0, 10_000, 100), "id")(
        spark.range(10_000)
    )
    assert count_shuffled_rows(matched_df) < 1000
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 10_000, 100))


def test_read_after_upsert_shuffles_only_superseded_rows(spark, tmp_path):
    def make_tenants(ids_df, name):
        return ids_df.selectExpr("id", f"'{name}'", "'s'", "'c'").toDF(
            *DIM_TENANT.columns
        )

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(DIM_TENANT.name, make_tenants(spark.range(10_000), "old"))
    draft = warehouse.draft()
    superseded_df = make_tenants(spark.range(9_990, 10_000), "old")
    draft.upsert(
        DIM_TENANT, make_tenants(spark.range(9_990, 10_005), "new"), superseded_df
    )

    current_df = draft.read(DIM_TENANT.name).select("id_tenant", "nama_perusahaan")
    assert count_shuffled_rows(current_df) < 1000
    assert sorted(current_df.collect()) == [
        (n, "old" if n < 9_990 else "new") for n in range(10_005)
    ]
    upserted_df = draft.written_since(warehouse.release(), DIM_TENANT.name)
    assert sorted(row.id_tenant for row in upserted_df.collect()) == list(
        range(9_990, 10_005)
    )
