"""Check that distinct tenants are counted without aggregating to one row per tenant and period."""

from meterhouse.plans.revenue.charts import time_drilldown
from meterhouse.plans.star.build import Star
from tests.costs import max_aggregate_rows


def test_aggregate_size_does_not_exceed_fact_row_count(spark):
    facts_df = spark.range(3000).selectExpr(
        "id div 3 AS id_tenant",
        "array(date'2023-12-31', date'2024-01-01', date'2024-01-31')[id % 3] AS tanggal_tagihan",
        "1.00 AS pemakaian_listrik",
        "2.00 AS biaya_akhir",
    )
    drilldown_df = time_drilldown(Star(None, None, None, facts_df))
    assert max_aggregate_rows(drilldown_df) <= 3000
    bill_counts = dict.fromkeys(["2023", "2023-Q4", "2023-12", "2023-12-31"], 1000)
    bill_counts |= dict.fromkeys(["2024", "2024-Q1", "2024-01"], 2000)
    bill_counts |= {"all": 3000, "2024-01-01": 1000, "2024-01-31": 1000}
    expected = [(label, n, 1000, n, 2 * n) for label, n in bill_counts.items()]
    assert sorted(row[1:] for row in drilldown_df.collect()) == sorted(expected)
