"""Unsupervised models over readings: an anomaly scorer and operating modes.

Both train with distributed Spark jobs over the stored tables. The anomaly
model's parameters are a handful of numbers per measure (their count is
fixed by the schema, not the data), so scoring is a plain column
expression that stays in generated code; clustering uses Spark ML's
k-means, whose centres are broadcast to every iteration.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import KINDS, Kind
from plantflow.operators import readings
from plantflow.plans.plant import Plant

# The interquartile range of a normal distribution is 1.349 standard deviations.
IQR_PER_SD = 1.349


def _finite(kind: Kind) -> Column:
    cond = F.lit(True)
    for m in kind.measure_names:
        c = F.col(m).cast("double")
        cond = cond & ~F.isnan(c) & ~c.isin(float("inf"), float("-inf")) & c.isNotNull()
    return cond


def fit_robust_scales(stored: DataFrame, kind: Kind, accuracy: int = 2000) -> dict[str, tuple[float, float]]:
    """Per measure: (median, robust scale) from finite stored readings, in one pass."""
    aggs = []
    for m in kind.measure_names:
        aggs.append(F.percentile_approx(F.col(m).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(m))
        aggs.append(F.stddev_pop(F.col(m).cast("double")).alias(f"{m}_sd"))
    row = stored.where(_finite(kind)).agg(*aggs).first()
    params = {}
    for m in kind.measure_names:
        q = row[m]
        if q is None:
            params[m] = (0.0, 1.0)
            continue
        scale = (q[2] - q[0]) / IQR_PER_SD
        if not scale or scale <= 0:
            scale = row[f"{m}_sd"] or 1.0
        params[m] = (float(q[1]), float(scale))
    return params


def robust_score(kind: Kind, params: dict[str, tuple[float, float]]) -> Column:
    """Largest robust z-score over the measures; any non-finite measure scores +inf."""
    parts = [F.abs(F.col(m).cast("double") - F.lit(c)) / F.lit(s) for m, (c, s) in params.items()]
    score = F.greatest(*parts) if len(parts) > 1 else parts[0]
    return F.when(_finite(kind), score).otherwise(F.lit(float("inf")))


def reading_anomaly_model(
    spark: SparkSession, tables_dir: str, quantile: float = 0.999
) -> DataFrame:
    """Train a robust-z anomaly scorer per kind on stored readings; score arriving valid readings.

    The threshold is the ``quantile`` of the training readings' own scores,
    so about one stored reading in a thousand would be flagged.
    """
    plant = Plant(spark, tables_dir)
    parts = []
    for kind in KINDS:
        stored = plant.stored(kind)
        params = fit_robust_scales(stored, kind)
        score = robust_score(kind, params)
        threshold = stored.select(score.alias("s")).where(~F.col("s").isin(float("inf"))).agg(
            F.percentile_approx("s", quantile, 10000).alias("t")
        ).first()["t"]
        threshold = float(threshold) if threshold is not None else float("inf")
        arriving = readings.valid_readings(plant.messages(kind), kind)
        parts.append(
            arriving.select(
                F.lit(kind.name).alias("kind"),
                "topic",
                "partition",
                "offset",
                "uuid",
                "timestamp",
                score.alias("score"),
                F.lit(threshold).alias("threshold"),
                (score > F.lit(threshold)).alias("is_anomaly"),
            )
        )
    return parts[0].unionByName(parts[1])


def operating_mode_clusters(
    spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 100, tol: float = 1e-6, seed: int = 17
) -> DataFrame:
    """Cluster each kind's stored readings into ``k`` operating modes with k-means.

    Measures are standardised first so that no unit of measure dominates;
    k-means iterates until the centres stop moving (``tol``), i.e. until the
    assignment settles. Readings with a non-finite measure get no mode.
    """
    plant = Plant(spark, tables_dir)
    parts = []
    for kind in KINDS:
        stored = plant.stored(kind)
        usable = stored.where(_finite(kind))
        features = VectorAssembler(inputCols=kind.measure_names, outputCol="_raw").transform(usable)
        scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(features)
        scaled = scaler.transform(features)
        model = KMeans(
            k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="_features", predictionCol="mode"
        ).fit(scaled)
        assigned = model.transform(scaled).select("uuid", "timestamp", "mode")
        others = stored.where(~_finite(kind)).select("uuid", "timestamp", F.lit(None).cast("int").alias("mode"))
        parts.append(assigned.unionByName(others).select(F.lit(kind.name).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])
