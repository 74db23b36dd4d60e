"""Decomposition of electricity usage into a tenancy level and a sector seasonal effect.

Usage scales with the size of a business, so all calculations use a log scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage
from meterhouse.rules import DEFAULT_RULES

# Larger log deviations from the median indicate a leak or an outage and are clipped to this limit.
USUAL_SPREAD = 0.5
# Pseudo-count that shrinks seasonal effects towards zero when they are based on few readings.
_PRIOR_READINGS = 3


def tenancy_window():
    """Return a window per unit and tenant. Partition size is bounded by the number of months."""
    return Window.partitionBy("id_properti", "id_tenant")


def clip_deviation(value: Column, limit: float = USUAL_SPREAD) -> Column:
    """Clip a deviation to `[-limit, limit]`, preserving nulls."""
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)


def log_to_kwh(log_kwh: Column) -> Column:
    """Convert a log1p value back to kWh, clipped between zero and the default billing cap."""
    return F.greatest(
        F.least(F.expm1(log_kwh), F.lit(float(DEFAULT_RULES.kwh_cap))), F.lit(0.0)
    )


def with_sector(usage: DataFrame, dim_tenant: DataFrame) -> DataFrame:
    """Add the tenant's `sector`, defaulting to an empty string for unknown tenants."""
    sectors = Lookup(
        dim_tenant.selectExpr("id_tenant", "sektor_industri AS sector"), "id_tenant"
    )
    return sectors.join(stage(usage), "left", spread_by="id_properti").fillna(
        {"sector": ""}
    )


class SeasonalProfile:
    """Seasonal effects on log electricity usage, by sector and month of year."""

    def __init__(self, usage: DataFrame):
        """Fit on the non-null `kwh` values of monthly rows with a `sector` column."""
        log_kwh = F.log1p("kwh")
        effect = F.sum(clip_deviation(F.col("swing"))) / (
            F.count("*") + _PRIOR_READINGS
        )
        effects = (
            usage.filter("kwh IS NOT NULL")
            .withColumn("swing", log_kwh - F.median(log_kwh).over(tenancy_window()))
            .groupBy("sector", F.month("bill_month").alias("month_of_year"))
            .agg(effect.alias("season"))
        )
        self._effects = Lookup(stage(effects), "sector", "month_of_year")

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add `season`, the seasonal effect for each row's `sector` and `bill_month`."""
        keyed = df.withColumn("month_of_year", F.month("bill_month"))
        return self._effects.join(keyed, "left", spread_by="id_properti").fillna(
            {"season": 0.0}
        )

    def steady_levels(self, usage: DataFrame) -> DataFrame:
        """Add `season` and `steady`, the seasonally adjusted log reading with outliers clipped."""
        adjusted_level = F.log1p("kwh") - F.col("season")
        median_level = F.col("usual")
        return (
            self.add_to(usage)
            .repartition("id_properti")
            .withColumn("usual", F.median(adjusted_level).over(tenancy_window()))
            .withColumn(
                "steady",
                median_level
                + clip_deviation(adjusted_level - median_level, USUAL_SPREAD / 2),
            )
            .drop("usual")
        )
