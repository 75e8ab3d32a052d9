"""Estimate a school's expected yearly spend from its size, type and grade band."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import ratio
from spendlens.learning.folds import predict_out_of_fold
from spendlens.operators.attribution import Books
from spendlens.operators.roster import has_positive_headcount
from spendlens.plans.scratch import materialize

CATEGORICAL_FEATURES = ["entity_type", "band"]
NUM_HASH_FEATURES = 256
RIDGE_REG_PARAM = 0.01


def expected_spend(books: Books, folds: int = 5) -> DataFrame:
    """Return each school's yearly spend, its out-of-fold prediction and their ratio as ``spend_index``.

    The model is a ridge regression of log spend per head on log headcount, type and band.
    """
    schools = materialize(
        books.spend("year")
        .where(has_positive_headcount())
        .groupBy("entity_id", "headcount", *CATEGORICAL_FEATURES)
        .agg(ratio(F.sum("total"), F.count("*")).alias("yearly_spend"))
        .where(F.col("yearly_spend") > 0)
    )
    spend = F.col("yearly_spend")
    headcount = F.col("headcount")
    log_scaled = schools.withColumns(
        {"log_size": F.log(headcount), "label": F.log(spend / headcount)}
    )
    hashed = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES,
        outputCol="traits",
        numFeatures=NUM_HASH_FEATURES,
    ).transform(log_scaled)
    examples = VectorAssembler(
        inputCols=["log_size", "traits"], outputCol="features"
    ).transform(hashed)

    predictions = predict_out_of_fold(examples, "entity_id", _fit_and_predict, folds)
    expected = F.exp(F.round("prediction", 8)) * headcount
    return predictions.select(
        "entity_id",
        spend,
        expected.alias("expected_spend"),
        (spend / expected).alias("spend_index"),
    )


def _fit_and_predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Fit a ridge regression and score ``held_out``, clipping predictions to the training label range.

    With no training data, the predicted spend per head is 1.
    """
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return held_out.withColumn("prediction", F.lit(min_label or 0.0))
    model = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM).fit(training)
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(held_out).withColumn("prediction", clipped)
