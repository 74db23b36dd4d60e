import pytest

from meterhouse.llm.queries import benchmark_overlap, repeated_lines
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "found"), [(benchmark_overlap, "n_hit"), (repeated_lines, "n_dropped")]
)
def test_query_matches_reference_sql(spark, medium_dir, query, found):
    result = query(spark, medium_dir)
    assert not result.filter(f"{found} > 0").isEmpty()
    assert_matches_sql(result, query.__name__, medium_dir)
