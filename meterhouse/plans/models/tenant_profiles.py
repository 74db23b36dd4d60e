"""Tenant sector classification and segmentation based on utility usage."""

import math
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.meters.series import unit_month_usage
from meterhouse.plans.models.seasons import clip_deviation, tenancy_window
from meterhouse.plans.star.build import build_star_from_landing
from meterhouse.plans.star.dimensions import validate_tenants, build_units_from_landing
from meterhouse.sources.landing import read_landing

_FEATURES = ["intensity", "water_per_kwh", "season_cos", "season_sin"]
_UNIT_TYPE_SLOTS = 128
_RESTARTS = 4


def build_usage_features(usage: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Build tenant features: kWh per area, water per kWh, annual seasonality and main unit type."""
    log_kwh, log_water = F.log("kwh"), F.log("water")
    deviation = F.coalesce(
        *[col - F.median(col).over(tenancy_window()) for col in (log_kwh, log_water)]
    )
    angle = F.month("bill_month") * (2 * math.pi / 12)
    return (
        usage.filter("id_tenant IS NOT NULL")
        .withColumn("swing", deviation)
        .groupBy("id_properti", "id_tenant")
        .agg(
            F.count("*").alias("months"),
            F.avg(log_kwh).alias("level"),
            F.avg(log_water - log_kwh).alias("water_per_kwh"),
            F.sum(clip_deviation(F.col("swing")) * F.cos(angle)).alias("season_cos"),
            F.sum(clip_deviation(F.col("swing")) * F.sin(angle)).alias("season_sin"),
        )
        .join(dim_unit, "id_properti", "left")
        .groupBy("id_tenant")
        .agg(
            F.avg(F.col("level") - F.log("luas_bangunan")).alias("intensity"),
            F.avg("water_per_kwh").alias("water_per_kwh"),
            (F.sum("season_cos") / F.sum("months")).alias("season_cos"),
            (F.sum("season_sin") / F.sum("months")).alias("season_sin"),
            F.max(F.struct("months", "tipe_unit")).tipe_unit.alias("tipe_unit"),
        )
    )


def classify_sectors(features: DataFrame) -> DataFrame:
    """Add `predicted_sector` to `build_usage_features` rows, training on those with a `sector`."""
    null_indicators = {f"no_{name}": F.isnull(name) for name in _FEATURES}
    imputed = stage(features.withColumns(null_indicators).fillna(0.0, _FEATURES))
    training = imputed.filter("sector IS NOT NULL")
    if training.isEmpty():
        return imputed.select(
            *features.columns, F.col("sector").alias("predicted_sector")
        )

    label_indexer = StringIndexer(inputCol="sector", outputCol="label").fit(training)
    stages = [
        FeatureHasher(
            numFeatures=_UNIT_TYPE_SLOTS, inputCols=["tipe_unit"], outputCol="unit_type"
        ),
        VectorAssembler(
            inputCols=[*_FEATURES, *null_indicators, "unit_type"], outputCol="features"
        ),
        LogisticRegression(family="multinomial", regParam=0.003, tol=1e-3),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(training))
    predicted = F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int"))
    return model.transform(imputed).select(
        *features.columns, predicted.alias("predicted_sector")
    )


def segment_tenants(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster tenants on their standardised log electricity, water and number of units.

    K-means can converge to a poor local optimum, so the lowest-cost of several restarts is kept.
    """
    features = {
        "z_kwh": F.log1p(F.sum("pemakaian_listrik") / F.count("*")),
        "z_water": F.log1p(F.sum("pemakaian_air") / F.count("*")),
        "z_units": F.log(F.count_distinct("id_properti")),
    }
    tenants = stage(
        facts.groupBy("id_tenant").agg(*[c.alias(n) for n, c in features.items()])
    )
    moments = tenants.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, moments, strict=True)
    }
    tenants = tenants.withColumns(z_scores)
    if not any(stddev for _, stddev in moments):
        return tenants.withColumn("segment", F.lit(0))

    points = tenants.withColumn("features", array_to_vector(F.array(*features)))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=3,
            maxIter=300,
            tol=1e-3,
            predictionCol="segment",
        )
        for seed in range(_RESTARTS)
    ]
    models = run_concurrently(
        facts.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def predict_tenant_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from usage, holding out 20% of the labelled tenants for evaluation."""
    current_tenants = validate_tenants(
        read_landing(spark, data_dir, "raw_tenants")
    ).rows
    approved_sectors = Lookup(
        read_landing(spark, data_dir, "sectors"), "sektor_industri"
    )
    known_sector = F.col("sektor_industri").alias("known_sector")
    tenant_labels = approved_sectors.join(
        current_tenants, "left", [known_sector], spread_by="id_tenant"
    )
    role = (
        F.when(F.isnull("known_sector"), "fill")
        .when(F.col("id_tenant") % 5 == 0, "test")
        .otherwise("train")
    )
    tenants = (
        build_usage_features(
            unit_month_usage(spark, data_dir), build_units_from_landing(spark, data_dir)
        )
        .join(tenant_labels.select("id_tenant", "known_sector"), "id_tenant")
        .withColumns(
            {"row_role": role, "sector": F.when(role == "train", F.col("known_sector"))}
        )
    )
    predictions = classify_sectors(tenants)
    return predictions.select(
        "id_tenant", "row_role", "known_sector", "predicted_sector"
    )


def tenant_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the billed tenants into five segments by usage."""
    return segment_tenants(build_star_from_landing(spark, data_dir).fact_bills)
