"""Predict order line cancellations using logistic regression on hashed categorical features.

Only features available at order time may be used. Status, courier status, quantity, amount and
currency are all overwritten by a cancellation and would cause target leakage.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.dates import date_literal
from tallyloom.functions.text import label_key, null_if_missing
from tallyloom.operators.columns import alias_columns
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.plans.models.convergence import MAX_ITERATIONS, require_convergence
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import materialize, resolve_output_folder

FEATURES = ("fulfilment", "service_level", "category", "ship_state", "b2b", "promoted")


def build_labelled_lines(raw_sales: DataFrame) -> DataFrame:
    """Return the latest version of each dated line with its `FEATURES` and `cancelled` label."""
    extra_features = {
        "service_level": null_if_missing(F.col("service_level")),
        "ship_state": null_if_missing(F.col("ship_state")),
        "promoted": null_if_missing(F.col("promotion_ids")).isNotNull(),
    }
    lines = clean_warehouse_sales(
        dedupe_sales(raw_sales), keep=["line_id", *alias_columns(extra_features)]
    )
    return drop_unparsed(lines, "date").select(
        "line_id",
        F.col("date").cast("date"),
        label_key(F.col("status")).eqNullSafe("CANCELLED").alias("cancelled"),
        *[label_key(F.col(name).cast("string")).alias(name) for name in FEATURES],
    )


def train_cancellation_model(lines: DataFrame) -> PipelineModel:
    """Fit the model to the output of `build_labelled_lines`.

    Lines with the same features and label are aggregated into one weighted example, so the
    optimizer iterates over a small table regardless of input size. One example per class with null
    features keeps the model defined when the training set is empty.
    """
    prior = lines.sparkSession.range(2).select(
        (F.col("id") == 1).alias("cancelled"), F.lit(1).alias("count")
    )
    examples = lines.groupBy("cancelled", *FEATURES).count()
    examples = examples.unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 13
        ),
        LogisticRegression(
            weightCol="count", regParam=0.002, maxIter=MAX_ITERATIONS, tol=1e-5
        ),
    ]
    training_data = examples.withColumn("label", F.col("cancelled").cast("double"))
    model = Pipeline(stages=stages).fit(materialize(training_data))
    require_convergence("cancellation", model.stages[-1].summary.totalIterations)
    return model


def score_cancellations(lines: DataFrame, model_path: str) -> DataFrame:
    """Predict the cancellation `risk` of each `build_labelled_lines` row using a saved model."""
    scored = PipelineModel.load(model_path).transform(lines)
    return scored.select(
        "line_id", "cancelled", vector_to_array("probability")[1].alias("risk")
    )


def predict_cancellations(
    raw_sales: DataFrame, model_path: str, train_before: date
) -> DataFrame:
    """Train on lines dated before `train_before`, save the model and score the remaining lines."""
    lines = materialize(build_labelled_lines(raw_sales))
    is_training = F.col("date") < date_literal(train_before)
    train_cancellation_model(lines.filter(is_training)).write().overwrite().save(
        model_path
    )
    return score_cancellations(lines.filter(~is_training), model_path)


def run_predict_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    train_before: date = date(2022, 10, 1),
) -> DataFrame:
    """Train on earlier order lines and predict the cancellation probability of later ones."""
    path = resolve_output_folder(spark, output_root, "cancellation_model")
    return predict_cancellations(
        read_feed(spark, data_dir, DOMESTIC_SALES), path, train_before
    )
