"""Learned estimates over the star: completion time, cancellation risk, category.

Training statistics are group aggregations over the training rows (medians and
label rates per craftsman, product and category), joined back to the rows to
score, so the work is ordinary shuffles and no row leaves the executors. The
category classifier is a Spark ML pipeline (name-ending terms weighted above
other words, term counts, multinomial logistic regression), trained
and applied in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import status_is
from ..sources import read_warehouse, read_warehouse_table
from ..session import new_work_dir
from .star import order_detail, star_rows

# Orders created before this date train the models; later ones test them.
SPLIT_DATE = dt.date(2026, 1, 1)

# Completion-time groups, most specific first, with the training rows a group
# needs before its median is trusted.
COMPLETION_LEVELS = (
    (("product_id",), 5),
    (("product_type", "craftsman_id"), 5),
    (("craftsman_id",), 3),
    (("product_type",), 1),
)

# Label rates used as cancellation features, per grouping column.
RISK_KEYS = ("craftsman_id", "product_id", "product_type", "customer_id")
# Weight of the overall rate when smoothing a group's rate (in pseudo-rows).
RISK_PRIOR_ROWS = 20.0
# Parts of the training orders; a row's rates come from the other parts.
RISK_FOLDS = 5

# Most frequent training terms that the category classifier looks at.
CATEGORY_TERMS = 1 << 15

# Category labels that carry no information.
UNSORTED = "UNSORTED"


def completion_examples(detail: DataFrame) -> DataFrame:
    """Finished orders with a known, non-negative completion time."""
    return detail.filter(status_is("done") & (F.col("days_to_complete") >= 0))


def completion_model(train: DataFrame) -> tuple[list[tuple[tuple[str, ...], DataFrame]], DataFrame]:
    """Median days per group at each level, and the overall median as fallback."""
    levels = []
    for keys, min_rows in COMPLETION_LEVELS:
        stats = (train.groupBy(*keys)
                 .agg(F.percentile("days_to_complete", 0.5).alias("m"), F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= min_rows).select(*keys, "m"))
        levels.append((keys, stats))
    overall = train.agg(F.percentile("days_to_complete", 0.5).alias("overall"))
    return levels, overall


def predict_completion(rows: DataFrame, levels, overall: DataFrame) -> DataFrame:
    """Each row's prediction: the median of its most specific trusted group."""
    scored = rows
    names = []
    for i, (keys, stats) in enumerate(levels):
        name = f"_m{i}"
        scored = scored.join(stats.withColumnRenamed("m", name), list(keys), "left")
        names.append(F.col(name))
    fallback = F.lit(overall.first()["overall"])
    return scored.withColumn("predicted_days", F.coalesce(*names, fallback).cast("double"))


def completion_time_model(detail: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Test rows with actual and predicted days to completion."""
    examples = completion_examples(detail)
    train = examples.filter(F.col("order_created_date") < F.lit(split))
    test = examples.filter(F.col("order_created_date") >= F.lit(split))
    levels, overall = completion_model(train)
    return predict_completion(test, levels, overall).select(
        "order_id", F.col("days_to_complete").cast("int").alias("actual_days"), "predicted_days")


def cancellation_examples(detail: DataFrame) -> DataFrame:
    """Orders that ended 'done' (label 0) or 'not done' (label 1)."""
    return (detail.filter(status_is("done") | status_is("not done"))
            .withColumn("label", F.when(status_is("not done"), 1).otherwise(0)))


def _rate_features(train: DataFrame, rows: DataFrame, prior: float, training: bool) -> DataFrame:
    """Smoothed label rate of each row's craftsman, product, category and customer.

    A training row's rates leave out its whole fold. Leaving out only its own label
    would give it away: the rate would be lower for exactly the cancelled orders.
    """
    fold = F.pmod(F.xxhash64("order_id"), F.lit(RISK_FOLDS))
    out = rows.withColumn("_fold", fold)
    for key in RISK_KEYS:
        by_fold = (train.groupBy(key, fold.alias("_fold"))
                   .agg(F.sum("label").alias("_fold_s"), F.count(F.lit(1)).alias("_fold_n")))
        stats = by_fold.groupBy(key).agg(F.sum("_fold_s").alias("_s"), F.sum("_fold_n").alias("_n"))
        out = out.join(stats, key, "left")
        s, n = F.coalesce("_s", F.lit(0)), F.coalesce("_n", F.lit(0))
        if training:
            out = out.join(by_fold, [key, "_fold"], "left")
            s, n = s - F.coalesce("_fold_s", F.lit(0)), n - F.coalesce("_fold_n", F.lit(0))
        out = (out.withColumn(f"rate_{key}", (s + F.lit(prior * RISK_PRIOR_ROWS)) / (n + F.lit(RISK_PRIOR_ROWS)))
               .drop("_s", "_n", "_fold_s", "_fold_n"))
    return out


def order_cancellation_model(detail: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Test rows with label and a risk score in [0, 1]."""
    examples = cancellation_examples(detail)
    train = examples.filter(F.col("order_created_date") < F.lit(split))
    test = examples.filter(F.col("order_created_date") >= F.lit(split))
    prior = float(train.agg(F.avg("label")).first()[0] or 0.0)
    features = [f"rate_{k}" for k in RISK_KEYS]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    fitted = LogisticRegression(maxIter=50, regParam=0.01).fit(
        assembler.transform(_rate_features(train, train, prior, training=True)))
    scored = fitted.transform(assembler.transform(_rate_features(train, test, prior, training=False)))
    from pyspark.ml.functions import vector_to_array
    return scored.select("order_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("score"))


def product_text(df: DataFrame) -> DataFrame:
    """Terms that name what a product is: the last word and last two words of
    its name (the noun, such as 'Vase' or 'Coaster Set'), weighted above the
    other words of the name and of the description."""
    words = F.split(F.lower(F.trim(F.coalesce("product_name", F.lit("")))), r"\s+")
    n = F.size(words)
    last = F.element_at(words, -1)
    last_two = F.when(n >= 2, F.concat_ws(" ", F.element_at(words, -2), last))
    desc = F.split(F.lower(F.coalesce("product_description", F.lit(""))), r"[^\p{L}\p{N}]+")
    terms = F.concat(
        F.array(F.concat(F.lit("end:"), last), F.concat(F.lit("end:"), last)),
        F.array_compact(F.array(F.concat(F.lit("end2:"), last_two), F.concat(F.lit("end2:"), last_two))),
        F.transform(words, lambda w: F.concat(F.lit("name:"), w)),
        F.transform(F.filter(desc, lambda w: F.length(w) > 0), lambda w: F.concat(F.lit("desc:"), w)))
    return df.withColumn("_tokens", terms)


def category_pipeline() -> Pipeline:
    """Counts of the terms seen in training into a multinomial logistic
    regression over the training labels."""
    return Pipeline(stages=[
        StringIndexer(inputCol="product_type", outputCol="_label"),
        CountVectorizer(inputCol="_tokens", outputCol="_features", vocabSize=CATEGORY_TERMS),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.05),
    ])


def fit_category_model(products: DataFrame):
    """Train on labelled products (category known and not 'UNSORTED')."""
    model = category_pipeline().fit(product_text(products))
    labels = model.stages[0].labels
    return model, labels


def predict_category(model, labels, products: DataFrame) -> DataFrame:
    """Products with ``predicted_type``, one of the training labels."""
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    scored = model.transform(product_text(products).withColumn("product_type", F.lit(labels[0])))
    return to_label.transform(scored)


def labelled(products: DataFrame) -> DataFrame:
    return products.filter(F.col("product_type").isNotNull() & (F.col("product_type") != UNSORTED))


def product_type_classifier(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(test rows with predictions, predictions for NULL or 'UNSORTED' rows).

    Labelled rows with an even id train, odd ids test.
    """
    known = labelled(products)
    train = known.filter(F.col("product_id") % 2 == 0)
    test = known.filter(F.col("product_id") % 2 == 1)
    model, labels = fit_category_model(train)
    scored_test = predict_category(model, labels, test.withColumnRenamed("product_type", "_stored")) \
        .select("product_id", F.col("_stored").alias("product_type"), "predicted_type")
    unknown = products.filter(F.col("product_type").isNull() | (F.col("product_type") == UNSORTED))
    filled = predict_category(model, labels, unknown.withColumnRenamed("product_type", "_stored")) \
        .select("product_id", F.col("_stored").alias("product_type"), "predicted_type")
    return scored_test, filled


# Jobs over a folder of warehouse tables.

def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_detail(star_rows(read_warehouse(spark, data_dir)))


def completion_time_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted days to completion for orders from the test period."""
    return completion_time_model(_detail(spark, data_dir))


def order_cancellation_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of ending 'not done' for orders from the test period."""
    return order_cancellation_model(_detail(spark, data_dir))


def product_type_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories of held-out products; categories for products
    without one are written beside, as the table that fills them."""
    test, filled = product_type_classifier(read_warehouse_table(spark, data_dir, "d_product"))
    filled.write.parquet(new_work_dir(spark, "filled-categories"))
    return test
