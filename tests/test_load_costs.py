"""A load repartitions only the months that would otherwise be written as small files."""

from collections import Counter
from pathlib import Path

from meterhouse.plans.loading import reload
from meterhouse.plans.star.facts import as_stored
from tests.tables import make_bill, tenant, unit, write_landing_tables


def test_large_month_is_written_without_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    bills = [
        make_bill(n, "2024-06-21" if n < 2000 else "2024-07-21") for n in range(2020)
    ]
    landing_dir = write_landing_tables(
        tmp_path, raw_bills=bills, raw_tenants=[tenant(1)], property_units=[unit(1)]
    )
    repartitioned_counts = []

    def as_stored_spy(df, dim_time):
        repartitioned_counts.append(df.count())
        return as_stored(df, dim_time)

    monkeypatch.setattr(reload, "as_stored", as_stored_spy)
    monkeypatch.setattr(reload, "FEWEST_FACTS_PER_FILE", 100, raising=False)
    facts_df = reload.create_loaded_warehouse(spark, landing_dir).read("fact_bills")
    assert repartitioned_counts == [20]
    assert sorted(facts_df.select("trx_id", "id_waktu", "biaya_akhir").collect()) == [
        (n, 1 if n < 2000 else 2, 216_000) for n in range(2020)
    ]
    files_per_partition = Counter(
        Path(file).parent.name for file in facts_df.inputFiles()
    )
    assert files_per_partition["bill_month=2024-07-01"] == 1
