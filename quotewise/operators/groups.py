"""Groups of instruments with similar return and risk."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from quotewise.schemas import INSTRUMENT

FIGURES = ["mean_return", "volatility"]


def return_and_risk(returns: DataFrame) -> DataFrame:
    """Mean and standard deviation of each instrument's daily returns, given two or more."""
    return returns.groupBy(*INSTRUMENT).agg(
        F.avg("daily_return").alias("mean_return"), F.stddev_samp("daily_return").alias("volatility"),
        F.count("daily_return").alias("_n")).where("_n >= 2").drop("_n")


def group_similar(figures: DataFrame, groups: int = 8, tries: int = 5) -> DataFrame:
    """Add ``group_id``: k-means over both figures, each in units of its own standard deviation.

    While a group stays empty, the search starts again from other centres, up
    to ``tries`` times.  Fewer different points than ``groups`` give fewer groups.
    """
    spread = figures.agg(*[F.coalesce(F.nullif(F.stddev_samp(name), F.lit(0.0)), F.lit(1.0)).alias(name) for name in FIGURES]).first()
    scaled = figures.select("*", *[(F.col(name) / spread[name]).alias(f"_{name}") for name in FIGURES])
    points = VectorAssembler(inputCols=[f"_{name}" for name in FIGURES], outputCol="_point").transform(scaled).cache()
    try:
        if points.limit(2).count() < 2:
            return figures.withColumn("group_id", F.lit(0))
        for seed in range(tries):
            model = KMeans(k=groups, seed=seed, maxIter=300, tol=1e-9, featuresCol="_point", predictionCol="group_id").fit(points)
            if all(model.summary.clusterSizes):
                break
        return model.transform(points).select(*figures.columns, "group_id")
    finally:
        points.unpersist()
