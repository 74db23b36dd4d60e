"""Reading a streaming keyed table shuffles full rows only for duplicate keys."""

from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.keyed_table import KeyedTable
from tests.costs import collect_operator_metrics


def test_only_duplicate_keys_are_merged(spark, tmp_path, as_if_large):
    table = KeyedTable("notes", ("id",))
    warehouse = Warehouse(spark, str(tmp_path))
    expected = {}
    for letter, start in zip("abc", (0, 990, 1980), strict=True):
        note_expr = f"repeat('{letter}', 999) AS note"
        batch_df = spark.range(start, start + 1000).selectExpr("id", note_expr)
        draft = warehouse.draft()
        table.upsert(draft, batch_df, removed=batch_df.id.isin(start, start + 500))
        draft.publish()
        expected |= dict.fromkeys(range(start, start + 1000), letter * 999)
        del expected[start], expected[start + 500]

    current_df = table.read(warehouse.release())
    assert (
        sum(collect_operator_metrics(current_df, "Exchange", "dataSize"))
        < 999 * len(expected) / 4
    )
    assert sorted(current_df.collect()) == sorted(expected.items())
