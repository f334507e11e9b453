"""The learned estimates on held-out rows of the test tables."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loomstar.plans import models


def test_cancellation_scores_rank_cancelled_orders_first(spark, sf001):
    scored = models.order_cancellation_model_job(spark, sf001).withColumn("label", F.col("label").cast("double"))
    assert scored.filter("score < 0 OR score > 1").count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) >= 0.60


def test_training_rates_leave_out_the_own_fold(spark):
    # Made-up orders of one craftsman, all cancelled: rates from other folds can't tell which row they are for.
    rows = spark.range(100).select(F.col("id").alias("order_id"), F.lit(1).alias("label"),
                                   *[F.lit(1).alias(k) for k in models.RISK_KEYS])
    rates = models._rate_features(rows, rows, 0.0, training=True).withColumn("fold", F.expr("pmod(xxhash64(order_id), 5)"))
    sizes = {r.fold: r["count"] for r in rates.groupBy("fold").count().collect()}
    assert all(abs(r.rate_customer_id - (100 - sizes[r.fold]) / (120 - sizes[r.fold])) < 1e-9 for r in rates.collect())


def test_categories_of_held_out_products(spark, sf001):
    right = F.avg((F.col("product_type") == F.col("predicted_type")).cast("int"))
    assert models.product_type_classifier_job(spark, sf001).agg(right).first()[0] >= 0.8


def test_completion_times_beat_the_overall_median(spark, sf001):
    scored = models.completion_time_model_job(spark, sf001)
    median = scored.agg(F.percentile("actual_days", F.lit(0.5))).first()[0]
    row = scored.agg(F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias("model"),
                     F.avg(F.abs(F.col("actual_days") - F.lit(median))).alias("plain")).first()
    assert row.model <= 0.85 * row.plain
