"""Electricity models for imputing missing readings and forecasting future usage."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.dates import month_number, explode_months
from meterhouse.operators.regression import fit_linear
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.meters.series import unit_month_usage
from meterhouse.plans.models.seasons import (
    USUAL_SPREAD,
    SeasonalProfile,
    log_to_kwh,
    tenancy_window,
    with_sector,
)
from meterhouse.plans.star.dimensions import (
    build_tenants_from_landing,
    build_units_from_landing,
)
from meterhouse.rules import DEFAULT_CALENDAR

# The last month of the billing calendar, preceded by a backtest origin six months earlier.
FORECAST_ORIGINS = (date(2025, 11, 1), DEFAULT_CALENDAR.last_month)


def _leave_one_out_mean(window) -> Column:
    """Average `steady` over the window, excluding the current row to avoid target leakage."""
    other_count = F.count("steady").over(window) - F.isnotnull("steady").cast("int")
    return F.try_divide(
        F.sum("steady").over(window) - F.zeroifnull("steady"), other_count
    )


def estimate_readings(
    usage: DataFrame, dim_tenant: DataFrame, dim_unit: DataFrame
) -> DataFrame:
    """Return the monthly rows with null `kwh`, adding a `predicted_kwh` learned from the rest.

    The baseline is the tenancy's mean level plus its sector's seasonal effect. A regression
    corrects it using nearby months and the month's deviation in water usage. Units with no
    readings are instead estimated from water usage, floor area and connection capacity.
    """
    readings = stage(with_sector(usage, dim_tenant))
    unit_attributes = dim_unit.select(
        "id_properti", "luas_bangunan", "kapasitas_listrik"
    )
    nearby_window = (
        tenancy_window().orderBy(month_number("bill_month")).rangeBetween(-4, 4)
    )
    adjusted_water = F.log1p("water") - F.col("season")
    readings = stage(
        SeasonalProfile(readings)
        .steady_levels(readings)
        .join(unit_attributes, "id_properti", "left")
        .withColumns(
            {
                "own": _leave_one_out_mean(tenancy_window()),
                "nearby": _leave_one_out_mean(nearby_window),
                "of_unit": _leave_one_out_mean(Window.partitionBy("id_properti")),
                "water_swing": adjusted_water
                - F.median(adjusted_water).over(tenancy_window()),
            }
        )
    )

    tenancy_mean = F.col("own")
    water_dev = F.col("water_swing")
    correction_features = [
        F.col("nearby") - tenancy_mean,
        F.when(F.abs(water_dev) <= USUAL_SPREAD, water_dev),
    ]
    log_features = [
        F.log(name) for name in ("water", "luas_bangunan", "kapasitas_listrik")
    ]
    no_water_features = [
        F.when(log_features[0].isNull(), col) for col in log_features[1:]
    ]
    cold_start_features = [
        *log_features,
        *no_water_features,
        *[col.isNull() for col in log_features],
    ]
    correction, cold_start_level = run_concurrently(
        readings.sparkSession,
        lambda: fit_linear(
            readings, correction_features, F.col("steady") - tenancy_mean
        ),
        lambda: fit_linear(readings, cold_start_features, F.col("steady")),
    )
    log_kwh = F.coalesce(
        tenancy_mean + correction, "of_unit", cold_start_level
    ) + F.col("season")
    return readings.filter("kwh IS NULL").select(
        *usage.columns, log_to_kwh(log_kwh).alias("predicted_kwh")
    )


def _forecast_from_origin(usage: DataFrame, origin: date, months: int) -> DataFrame:
    """Forecast from each tenancy's long-run and recent levels, with weights fitted on history."""
    history = usage.filter(F.isnotnull("kwh") & (F.col("bill_month") <= origin))
    seasonality = SeasonalProfile(history)
    ordered_window = tenancy_window().orderBy(month_number("bill_month"))

    def rolling_mean(start, end):
        return F.avg("steady").over(ordered_window.rangeBetween(start, end))

    latest_month = F.max("bill_month").over(Window.partitionBy("id_properti"))
    levels = stage(
        seasonality.steady_levels(history).select(
            "id_properti",
            "sector",
            F.col("kwh").alias("last_kwh"),
            (F.col("bill_month") == latest_month).alias("is_last"),
            rolling_mean(Window.unboundedPreceding, 0).alias("long_run"),
            rolling_mean(-11, 0).alias("past_year"),
            rolling_mean(-2, 0).alias("past_quarter"),
            rolling_mean(1, months).alias("ahead"),
        )
    )
    long_run = F.col("long_run")
    drift_features = [F.col("past_year") - long_run, F.col("past_quarter") - long_run]
    predicted_level = long_run + fit_linear(
        levels, drift_features, F.col("ahead") - long_run
    )

    origin_month = F.lit(origin)
    forecast_months = explode_months(
        F.add_months(origin_month, 1), F.add_months(origin_month, months)
    )
    return seasonality.add_to(
        levels.filter("is_last").select("*", forecast_months)
    ).select(
        "id_properti",
        origin_month.alias("origin_month"),
        "bill_month",
        log_to_kwh(predicted_level + F.col("season")).alias("forecast_kwh"),
        "last_kwh",
    )


def forecast_readings(
    usage: DataFrame,
    dim_tenant: DataFrame,
    origins: Sequence[date] = FORECAST_ORIGINS,
    months: int = 6,
) -> DataFrame:
    """Forecast each unit's electricity `months` ahead of each origin, ignoring later readings."""
    readings = stage(with_sector(usage.drop("trx_id", "water"), dim_tenant))
    tasks = [
        partial(_forecast_from_origin, readings, origin, months) for origin in origins
    ]
    forecasts = reduce(DataFrame.union, run_concurrently(readings.sparkSession, *tasks))
    actuals = readings.selectExpr("id_properti", "bill_month", "kwh AS actual_kwh")
    return forecasts.join(actuals, ["id_properti", "bill_month"], "left").select(
        "id_properti",
        "origin_month",
        "bill_month",
        "forecast_kwh",
        "actual_kwh",
        "last_kwh",
    )


def predict_missing_electricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing readings, holding out 10% of the observed ones for evaluation."""
    is_holdout = (F.col("id_properti") % 10 + F.month("bill_month")) % 10 == 0
    usage = unit_month_usage(spark, data_dir).withColumns(
        {"actual_kwh": F.col("kwh"), "kwh": F.when(~is_holdout, F.col("kwh"))}
    )
    dimensions = build_tenants_from_landing(spark, data_dir), build_units_from_landing(
        spark, data_dir
    )
    role = F.when(F.isnull("actual_kwh"), "fill").otherwise("test").alias("row_role")
    estimates = estimate_readings(usage, *dimensions)
    return estimates.select(
        "id_properti", "bill_month", role, "actual_kwh", "predicted_kwh"
    )


def forecast_unit_electricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each unit's electricity six months ahead; backtest on the last six billed months."""
    return forecast_readings(
        unit_month_usage(spark, data_dir), build_tenants_from_landing(spark, data_dir)
    )
