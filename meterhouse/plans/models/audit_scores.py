"""Anomaly scoring to rank bills for audit.

Each bill's raw electricity, water and service charge, before cleaning, are compared with its
tenancy's medians, and its unit is compared with others of the same type. The score is the
Mahalanobis distance of those four deviations, so an electricity spike with normal water usage
scores higher than a busy month in which both rise.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.running import running_totals
from meterhouse.operators.staging import stage
from meterhouse.plans.star.build import build_from_landing

_TENANCY_KEYS = ["id_tenant", "id_properti"]
_AMOUNTS = ["electricity", "water", "service_charge"]
_FEATURES = [*_AMOUNTS, "unit"]

_MEDIAN_ACCURACY = 1000
# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_SIGMA_PER_MAD = 1.4826
# Fixed charges barely vary, so floor sigma to keep a difference of a few percent from being flagged.
_MIN_SIGMA = 0.05
_INLIER_SIGMAS = 4


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _compute_log_deviations(
    accepted_bills: DataFrame, dim_unit: DataFrame
) -> DataFrame:
    """Compute each bill's log deviation per feature; null where the raw value is missing."""

    def signed_log(amount):
        return F.signum(amount) * F.log1p(F.abs(amount))

    bills = stage(
        accepted_bills.select(
            "trx_id",
            "tanggal_tagihan",
            *_TENANCY_KEYS,
            F.log1p(F.abs("as_read.pemakaian_listrik")).alias("electricity"),
            signed_log(F.col("as_read.pemakaian_air")).alias("water"),
            signed_log(F.col("as_read.service_charge_base")).alias("service_charge"),
        )
    )
    tenancy_medians = stage(
        bills.groupBy(*_TENANCY_KEYS)
        .agg(*[_median(name).alias(f"usual_{name}") for name in _AMOUNTS])
        .join(
            dim_unit.select("id_properti", "tipe_unit", "luas_bangunan"), "id_properti"
        )
        .withColumn("unit", F.col("usual_electricity") - F.log("luas_bangunan"))
    )
    type_medians = stage(
        tenancy_medians.groupBy("tipe_unit").agg(_median("unit").alias("usual_unit"))
    )
    baselines = Lookup(type_medians, "tipe_unit").join(
        tenancy_medians, "inner", spread_by="id_properti"
    )
    joined = Lookup(baselines, *_TENANCY_KEYS).join(bills, "inner", spread_by="trx_id")
    deviations = [
        (F.col(name) - F.col(f"usual_{name}")).alias(name) for name in _FEATURES
    ]
    return stage(
        joined.select("trx_id", "tanggal_tagihan", *_TENANCY_KEYS, *deviations)
    )


def score_bills(accepted_bills: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Return each bill's robust z-scores, anomaly score, most anomalous feature and audit rank."""
    deviations = _compute_log_deviations(accepted_bills, dim_unit)
    mads = deviations.agg(*[_median(F.abs(name)) for name in _FEATURES]).first()
    z_scores = {
        f"z_{name}": F.zeroifnull(name) / max((mad or 0) * _SIGMA_PER_MAD, _MIN_SIGMA)
        for name, mad in zip(_FEATURES, mads, strict=True)
    }
    deviations = deviations.withColumns(z_scores).drop(*_FEATURES)
    z_cols = [F.col(name) for name in z_scores]

    inliers = deviations.filter(F.greatest(*map(F.abs, z_cols)) <= _INLIER_SIGMAS)
    second_moments = inliers.agg(
        *[F.zeroifnull(F.avg(z_i * z_j)) for z_i in z_cols for z_j in z_cols]
    ).first()
    covariance = np.reshape(second_moments, (len(z_cols), len(z_cols)))
    np.fill_diagonal(covariance, np.maximum(covariance.diagonal() * 1.01, 1))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(x * weight for x, weight in zip(z_cols, axis, strict=True))
        for axis in whitening
    ]

    magnitudes = [
        F.struct(F.abs(f"z_{n}").alias("size"), F.lit(n).alias("aspect"))
        for n in _FEATURES
    ]
    scored = deviations.withColumns(
        {
            "main_cause": F.greatest(*magnitudes).aspect,
            "anomaly_score": F.sqrt(
                sum(component * component for component in whitened)
            ),
        }
    )
    return running_totals(
        scored, [], [F.desc("anomaly_score"), "trx_id"], {"audit_rank": F.lit(1)}
    )


def bill_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every accepted bill and rank by descending anomaly score."""
    build = build_from_landing(spark, data_dir)
    return score_bills(build.bills.accepted, build.star.dim_unit)
