"""Stored tables take less space than Spark's default Parquet files."""

from meterhouse.sources.warehouse import Warehouse


def test_stored_table_is_smaller_than_default_parquet(spark, tmp_path):
    def get_parquet_size(subdir: str) -> int:
        return sum(
            file.stat().st_size for file in (tmp_path / subdir).rglob("*.parquet")
        )

    amount_expr = "CAST(pmod(hash(id), 10000000) / 100 AS decimal(15,2)) AS biaya_akhir"
    df = spark.range(0, 50_000, numPartitions=1).selectExpr("id AS trx_id", amount_expr)
    df.write.parquet(str(tmp_path / "default"))
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    warehouse.store("totals", df)
    assert get_parquet_size("stored") < 0.8 * get_parquet_size("default")
    assert sorted(warehouse.read("totals").collect()) == df.collect()
