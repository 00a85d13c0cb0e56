"""Predict from discount and sub-category whether an order line will lose money."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.measures import line_count
from ordermart.operators.reshape import unpivot_entries
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = "loss_model_quality"
INPUT_COLUMNS = ("category", "sub_category", "discount")

_FEATURES_SQL = f"""
SELECT *, concat(category, '/', sub_category) AS product_group,
       double(if({rules.DISCOUNT_OUT_OF_RANGE}, 0, discount)) AS plausible_discount,
       double({rules.DISCOUNT_OUT_OF_RANGE}) AS implausible_discount
FROM __THIS__
"""
# Feature hashing keeps the model size fixed regardless of sub-category cardinality.
_NUM_FEATURES = 1 << 12
_REG_PARAM = 0.001


def loss_line_classifier(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Score each line of the latest order year with a model trained on prior years.

    The model is saved in the warehouse; use ``load_model`` to score later loads with it. The
    ``loss_model_quality`` table compares it with discount-only and base-rate baselines.
    """
    star = Star(spark, source)
    warehouse = Warehouse(spark, target)
    is_loss = (F.col("profit") < 0).alias("is_loss")
    with Scratch(spark) as scratch, warehouse.update() as draft:
        # Aggregate lines with the same features and label into one weighted example, so the fact
        # table is scanned once regardless of the number of training iterations.
        group_columns = "year_number", "product_key", "discount", is_loss
        by_product = (
            star.lines("year_number").groupBy(*group_columns).agg(line_count("lines"))
        )
        examples = scratch.keep(
            star.roll_up(by_product, ["year_number", *INPUT_COLUMNS, "is_loss"])
        )
        (latest_year,) = examples.agg(F.max("year_number")).first()
        train_df = examples.filter(F.col("year_number") < latest_year).drop(
            "year_number"
        )
        test_df = examples.filter(F.col("year_number") == latest_year)

        path = f"{warehouse.location('loss_model')}/{uuid4().hex}"
        train(train_df).save(path)
        # Reload the saved model to evaluate the same artifact that will score later loads.
        model = PipelineModel.load(path)
        metrics_df = _evaluate_model(score(model, test_df), train_df)
        draft.write(MODEL_QUALITY, metrics_df.withColumn("model_path", F.lit(path)))
    for row in draft[MODEL_QUALITY].collect():
        log.info(
            "%s: area under ROC %s, squared error %s",
            row.scorer,
            row.auc,
            row.squared_error,
        )

    lines = star.lines("category", "sub_category", of=star.fact_of_years([latest_year]))
    return score(model, lines).select("sales_key", is_loss, "loss_probability")


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``is_loss`` on the input columns, weighted by ``lines``."""
    # One pseudo-observation per class keeps the odds finite, and 50/50 without training data.
    prior_df = examples.sparkSession.range(2).selectExpr(
        "'' AS category",
        "'' AS sub_category",
        "0 AS discount",
        "id = 1 AS is_loss",
        "1 AS lines",
    )
    # Sort so that floating-point sums, and therefore the model, are deterministic.
    sorted_df = examples.unionByName(prior_df).orderBy(*INPUT_COLUMNS, "is_loss")
    stages = [
        SQLTransformer(statement=_FEATURES_SQL),
        FeatureHasher(
            inputCols=["product_group", "plausible_discount", "implausible_discount"],
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        ),
        LogisticRegression(weightCol="lines", regParam=_REG_PARAM, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        sorted_df.withColumn("label", F.col("is_loss").cast("double"))
    )


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``loss_probability`` to ``lines``, which must contain the ``INPUT_COLUMNS``."""
    probability = vector_to_array(F.col("probability"))[1].alias("loss_probability")
    return model.transform(lines).select(*lines.columns, probability)


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the warehouse's most recently trained model."""
    return PipelineModel.load(warehouse.current()[MODEL_QUALITY].first().model_path)


def _evaluate_model(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines."""
    loss_count = F.expr("sum(double(lines * int(is_loss)))")
    base_rate = train_df.agg(
        F.coalesce(loss_count / F.sum("lines"), F.lit(0.5))
    ).scalar()
    scorers = {
        "model": [F.col("loss_probability").alias("score")],
        "discount alone": [F.col("discount").cast("double").alias("score")],
        "usual loss rate": [F.col("usual_rate").alias("score")],
    }
    by_score = (
        scored_df.withColumn("usual_rate", base_rate)
        .select("is_loss", "lines", unpivot_entries("scorer", scorers))
        .groupBy("scorer", "score")
        .agg(loss_count.alias("losses"), (F.sum("lines") - loss_count).alias("gains"))
    )
    # Rank-based AUC: for each positive (loss), count the lower-scored negatives. Ties count half.
    cumulative_negatives = F.sum("gains").over(
        Window.partitionBy("scorer").orderBy("score")
    )
    ranked_df = by_score.withColumn(
        "outranked", cumulative_negatives - F.col("gains") / 2
    )
    squared_error_sql = "sum(losses * pow(1 - score, 2) + gains * pow(score, 2))"
    return ranked_df.groupBy("scorer").agg(
        F.expr("try_divide(sum(losses * outranked), sum(losses) * sum(gains)) AS auc"),
        F.expr(f"{squared_error_sql} / sum(losses + gains) AS squared_error"),
    )
