"""Tagging a few changed rows or looking up a few rejects does not shuffle the other bills."""

from collections import Counter

import pytest

from meterhouse.operators.constraints import Checked
from meterhouse.plans.cleaning.bills import RAW_VALUE_COLUMNS
from meterhouse.plans.deliveries.merge import with_merge_action
from meterhouse.plans.star.facts import get_raw_rejects
from tests.costs import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_unchanged_rows_are_tagged_without_shuffle(spark):
    changes_df = spark.range(0, 10_000, 100).selectExpr(
        "id", "'updated' AS change_kind"
    )
    tagged_df = with_merge_action(spark.range(10_000), changes_df, "id")
    assert count_shuffled_rows(tagged_df) < 1000
    action_counts = Counter(
        (row.id % 100 == 0, row.merge_action) for row in tagged_df.collect()
    )
    assert action_counts == {(True, "updated"): 100, (False, "unchanged"): 9900}


def test_raw_values_of_valid_bills_are_not_shuffled(spark):
    raw_value_exprs = [f"string(id) AS {name}" for name in RAW_VALUE_COLUMNS]
    raw_df = spark.range(10_000).selectExpr(
        "id AS src_pos", "id AS trx_id", *raw_value_exprs
    )
    reasons_expr = "if(src_pos % 100 = 0, 'id_waktu:not_null', '') AS reasons"
    rejects_df = get_raw_rejects(
        Checked(raw_df.selectExpr("src_pos", reasons_expr)), raw_df
    )
    assert count_shuffled_rows(rejects_df) < 1000
    assert sorted(row.trx_id for row in rejects_df.collect()) == list(
        range(0, 10_000, 100)
    )
