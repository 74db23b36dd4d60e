"""Window functions over a unit's monthly readings share a single sort for both meters."""

import pytest

from meterhouse.plans.meters.series import estimate_gaps, find_spikes
from tests.costs import collect_operator_metrics


@pytest.mark.parametrize(("job", "found"), [(estimate_gaps, 50.0), (find_spikes, 1.0)])
def test_months_are_sorted_once_before_exploding_by_meter(spark, capsys, job, found):
    usage_df = spark.range(12).selectExpr(
        "id div 12 AS id_properti",
        "add_months(date'2024-01-01', int(id)) AS bill_month",
        "nullif(id, 5) * 10D AS kwh",
        "if(id = 11, 9D, 1D) AS water",
    )
    result_df = job(usage_df).filter("meter = 'water' OR bill_month = '2024-06-01'")
    result_df.explain()
    assert "Generate" not in capsys.readouterr().out.partition("- Sort ")[2]
    assert len(collect_operator_metrics(result_df, "Sort", "peakMemory")) == 1
    assert [row[4] for row in result_df.collect()] == [found]
