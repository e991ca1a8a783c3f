"""Learned views of the fleet, trained with Spark ML on the whole tables.

* satellite behaviour clusters: k-means over each satellite's mean and
  spread of the five readings;
* WARNING classifier: gradient-boosted trees predicting the on-board
  WARNING flag from the readings, scored on held-out satellites;
* anomaly scores: each sample's robust distance from its own satellite's
  typical readings, catching joint oddities the fixed limits miss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.sources import tables


def _clean(name: str) -> Column:
    """The reading, with NaN treated as missing."""
    c = F.col(f"metrics.{name}")
    return F.when(~F.isnan(c), c)


def satellite_profiles(canonical: DataFrame) -> DataFrame:
    """Per satellite: sample count and the mean and standard deviation of each reading."""
    aggs = [F.count(F.lit(1)).alias("samples")]
    for name in METRIC_FIELDS:
        aggs.append(F.avg(_clean(name)).alias(f"mean_{name}"))
        aggs.append(F.coalesce(F.stddev_samp(_clean(name)), F.lit(0.0)).alias(f"std_{name}"))
    return canonical.where(F.col("satellite_id").isNotNull()).groupBy("satellite_id").agg(*aggs)


def cluster_satellites(profiles: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 50) -> DataFrame:
    """Assign each satellite profile to one of ``k`` behaviour groups (k-means on scaled features)."""
    features = [c for c in profiles.columns if c.startswith(("mean_", "std_"))]
    filled = [f"{c}_filled" for c in features]
    estimator = Pipeline(
        stages=[
            Imputer(inputCols=features, outputCols=filled),
            VectorAssembler(inputCols=filled, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    usable = profiles.where(F.col("samples") > 0)
    model = estimator.fit(usable)
    return model.transform(usable).select("satellite_id", F.col("cluster").cast("int"), "samples", *features)


_SAT_NUMBER = r"^SAT-(\d+)$"


def warning_training_rows(canonical: DataFrame) -> DataFrame:
    """Rows usable for the WARNING model, with label, satellite number and held-out flag.

    Usable: status NOMINAL or WARNING, an id ``SAT-<digits>``, a parsed ts
    and all five readings present and not NaN.  Satellites whose number is
    divisible by 5 are held out of training.
    """
    present = F.col("metrics").isNotNull()
    for name in METRIC_FIELDS:
        c = F.col(f"metrics.{name}")
        present = present & c.isNotNull() & ~F.isnan(c)
    number = F.regexp_extract(F.col("satellite_id"), _SAT_NUMBER, 1)
    usable = canonical.where(
        F.col("status").isin("NOMINAL", "WARNING")
        & F.col("satellite_id").rlike(_SAT_NUMBER)
        & F.col("ts").isNotNull()
        & present
    )
    return usable.select(
        "satellite_id",
        "ts",
        "status",
        *[F.col(f"metrics.{n}").alias(n) for n in METRIC_FIELDS],
        (F.col("status") == "WARNING").cast("double").alias("label"),
        F.substring(number, -1, 1).isin("0", "5").alias("held_out"),
    )


def warning_estimator(max_iter: int = 30, max_depth: int = 5, seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(METRIC_FIELDS), outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )


def train_warning_model(rows: DataFrame) -> PipelineModel:
    """Fit the WARNING model on the satellites that are not held out."""
    return warning_estimator().fit(rows.where(~F.col("held_out")))


def score_warnings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Warning probability for every held-out row, repeats included."""
    scored = model.transform(rows.where(F.col("held_out")))
    return scored.select("satellite_id", "ts", "status", vector_to_array("probability")[1].alias("p_warning"))


# A robust z-score above this marks a sample as anomalous.
ANOMALY_THRESHOLD = 6.0
# Readings scored for anomalies.  Solar flux is left out: it swings between
# orbit day and eclipse by design, so its spread says nothing about health.
SCORED_READINGS = ("altitude_km", "speed_km_s", "battery_voltage", "temperature_c")
# Smallest spread, relative to the median, used as a reading's scale.
_MIN_RELATIVE_SPREAD = 1e-3
# Interquartile range of a normal distribution, in standard deviations.
_IQR_TO_SIGMA = 1.349


def anomaly_scores(
    canonical: DataFrame, threshold: float = ANOMALY_THRESHOLD, steady_samples: float = 30, accuracy: int = 1000
) -> DataFrame:
    """Each sample's robust distance from its satellite's typical readings.

    Per satellite and reading, the quartiles come from mergeable percentile
    sketches in one aggregate; a reading's robust z-score is its distance
    from the median over the interquartile range scaled to a normal standard
    deviation (at least a thousandth of the median).  A sample's score is
    the root mean square of its readings' z-scores; NULL or NaN readings are
    skipped.  The median and variance of a satellite with n samples are blended
    with the whole fleet's at a weight of n / (n + ``steady_samples``), so a
    satellite heard a few times is compared mostly with the fleet, and a
    sample without an id only with the fleet.  The baseline is stored before it is joined back to the samples; adaptive
    execution broadcasts it when small and splits a hot satellite otherwise.
    """
    readings = canonical.where(F.col("metrics").isNotNull()).select(
        "satellite_id", "ts", *[_clean(n).alias(n) for n in METRIC_FIELDS]
    )
    rows = readings.where(F.col("satellite_id").isNotNull())
    baseline = rows.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("baseline_samples"),
        *[F.percentile_approx(n, [0.25, 0.5, 0.75], accuracy).alias(f"q_{n}") for n in SCORED_READINGS],
    )
    baseline = tables.materialize(baseline, "anomaly-baseline")
    spread = {n: (F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / F.lit(_IQR_TO_SIGMA) for n in SCORED_READINGS}
    fleet = baseline.agg(
        *[F.avg(F.col(f"q_{n}")[1]).alias(f"median_{n}") for n in SCORED_READINGS],
        # Spread within satellites, and between them.
        *[(F.avg(s * s) + F.var_pop(F.col(f"q_{n}")[1])).alias(f"variance_{n}") for n, s in spread.items()],
    )
    nameless = readings.where(F.col("satellite_id").isNull())
    compared = rows.join(baseline, "satellite_id").unionByName(nameless, allowMissingColumns=True)
    joined = compared.crossJoin(F.broadcast(fleet))  # one row
    own = F.col("baseline_samples") / (F.col("baseline_samples") + steady_samples)
    squares, counts = [], []
    for n in SCORED_READINGS:
        median, variance = F.col(f"median_{n}"), F.col(f"variance_{n}")
        median = F.coalesce(own * F.col(f"q_{n}")[1] + (1 - own) * median, median)
        variance = F.coalesce(own * spread[n] * spread[n] + (1 - own) * variance, variance)
        floor = F.abs(median) * F.lit(_MIN_RELATIVE_SPREAD)
        sigma = F.greatest(F.sqrt(variance), floor, F.lit(1e-9))
        z = (F.col(n) - median) / sigma
        squares.append(F.coalesce(z * z, F.lit(0.0)))
        counts.append(F.when(z.isNotNull(), 1).otherwise(0))
    total = squares[0]
    for sq in squares[1:]:
        total = total + sq
    n_used = counts[0]
    for c in counts[1:]:
        n_used = n_used + c
    score = F.when(n_used > 0, F.sqrt(total / n_used))
    return joined.select(
        "satellite_id",
        "ts",
        *METRIC_FIELDS,
        score.alias("anomaly_score"),
        F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
