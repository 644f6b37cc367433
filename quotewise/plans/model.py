"""Learn whether an instrument's next close rises, from its current bars."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotewise.operators import quotes as q
from quotewise.sources.tables import read_table

FEATURES = ["ret_1", "ret_2", "ret_5", "range_pct", "body_pct", "volume_ratio"]


def direction_features(bars: DataFrame) -> DataFrame:
    """Per current bar: recent returns, range, body and volume ratio; label is
    1 when the next trading day's close is higher.  Windows partition by
    instrument and hold one row per trading day."""
    w = Window.partitionBy("symbol", "country").orderBy("trade_date")
    c = F.col("close")
    df = bars.where((c > 0) & F.col("high").isNotNull() & F.col("low").isNotNull()
                    & F.col("open").isNotNull() & F.col("volume").isNotNull())
    df = df.select(
        "symbol", "country", "trade_date",
        (c / F.lag(c, 1).over(w) - 1).alias("ret_1"),
        (c / F.lag(c, 2).over(w) - 1).alias("ret_2"),
        (c / F.lag(c, 5).over(w) - 1).alias("ret_5"),
        ((F.col("high") - F.col("low")) / c).alias("range_pct"),
        ((c - F.col("open")) / c).alias("body_pct"),
        (F.col("volume") / F.avg("volume").over(w.rowsBetween(-5, -1))).alias("volume_ratio"),
        F.when(F.lead(c, 1).over(w) > c, 1.0).when(F.lead(c, 1).over(w).isNotNull(), 0.0)
        .alias("label"))
    return df.dropna()


def train_direction_model(features: DataFrame, split_date: str):
    """Fit on bars before ``split_date``; return (model, held-out predictions)."""
    train = features.where(F.col("trade_date") < F.to_date(F.lit(split_date)))
    test = features.where(F.col("trade_date") >= F.to_date(F.lit(split_date)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipeline.fit(train)
    return model, model.transform(test)


def close_direction_model(spark: SparkSession, base_dir: str,
                          split_date: str = "2026-05-01") -> DataFrame:
    """Held-out quality of a next-close direction classifier.

    One row: training and test sizes, test accuracy, the accuracy of always
    predicting the majority class of the training set, and ROC AUC.
    """
    bars = q.current_bars(read_table(spark, base_dir, "quote_history"))
    features = direction_features(bars).cache()
    try:
        model, predictions = train_direction_model(features, split_date)
        predictions = predictions.cache()
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(predictions)
        train = features.where(F.col("trade_date") < F.to_date(F.lit(split_date)))
        stats = train.agg(F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("up_rate")).first()
        majority = 1.0 if stats["up_rate"] >= 0.5 else 0.0
        summary = predictions.agg(
            F.lit(stats["n_train"]).alias("n_train"),
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("baseline_accuracy"),
            F.lit(auc).alias("auc"))
        return spark.createDataFrame(summary.collect(), summary.schema)
    finally:
        features.unpersist()
