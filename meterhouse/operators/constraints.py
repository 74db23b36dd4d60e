"""Row-level constraints. Parquet does not enforce any, so rows are validated before writing."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.staging import stage
from meterhouse.schemas import Field

_HALF_CENT = Decimal("0.005")


@dataclass(frozen=True)
class Checked:
    """Validated rows with `reasons`, a comma-separated list of `column:rule` violations."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reasons = ''").drop("reasons")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reasons <> ''")

    def violations(self) -> DataFrame:
        """Explode the rejected rows into one row per violated `column_name` and `rule_name`."""
        exploded = self.rejected.withColumn(
            "reason", F.explode(F.split("reasons", ","))
        )
        parts = F.split("reason", ":")
        return exploded.withColumns({"column_name": parts[0], "rule_name": parts[1]})

    def staged(self) -> "Checked":
        """Materialize the rows, so reading both `accepted` and `rejected` doesn't recompute them."""
        return Checked(stage(self.rows))


def build_violation_checks(fields: Iterable[Field]) -> dict[str, Column]:
    """Build a predicate for each declared row-level constraint that is true when it is violated.

    Amounts are validated as they would be stored: rounded to cents, half away from zero.
    """
    violation_checks = {}
    for field in fields:
        value = F.col(field.name)
        if field.required:
            violation_checks[f"{field.name}:not_null"] = value.isNull()
        if field.max_length:
            violation_checks[f"{field.name}:length"] = (
                F.length(value) > field.max_length
            )
        if field.digits:
            violation_checks[f"{field.name}:range"] = (
                F.abs(value) >= 10 ** (field.digits - 2) - _HALF_CENT
            )
        if field.non_negative:
            violation_checks[f"{field.name}:non_negative"] = value <= -_HALF_CENT
    return violation_checks


def check(df: DataFrame, violation_checks: Mapping[str, Column]) -> Checked:
    """Validate each row, appending violations to any existing `reasons`. A null result passes."""
    reasons = [
        F.when(is_violated, reason) for reason, is_violated in violation_checks.items()
    ]
    if "reasons" in df.columns:
        reasons.insert(0, F.when(F.col("reasons") != "", F.col("reasons")))
    return Checked(df.withColumn("reasons", F.concat_ws(",", *reasons)))


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with `violations`, the number of rows beyond the first for each key."""
    duplicate_count = F.zeroifnull(F.sum(F.col("count") - 1))
    return df.groupBy(key).count().agg(duplicate_count.alias("violations"))
