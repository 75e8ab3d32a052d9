"""Out-of-fold prediction: score each row with a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.plans.concurrency import map_concurrently


def predict_out_of_fold(
    rows: DataFrame,
    key: str,
    fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
    folds: int,
) -> DataFrame:
    """Split ``rows`` into folds by a hash of ``key`` and union each fold's ``fit_and_predict(training, held_out)``."""
    fold = F.pmod(F.xxhash64(key), F.lit(folds))

    def predict_fold(fold_index: int) -> DataFrame:
        return fit_and_predict(
            rows.where(fold != fold_index), rows.where(fold == fold_index)
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(rows.sparkSession, predict_fold, range(folds)),
    )
