"""Compare category spend with the amount predicted by an entity's overall spending level.

The expected total is an entity factor times a category factor, fitted to match the observed marginal
totals of every entity and category. Entity factors have a closed form given the category factors, so
only the category factors are optimized, using Newton's method with a conjugate gradient solver.
Hessian-vector products run in Spark, and only one value per category is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import ratio
from spendlens.plans.joins import lookup_join, lookup_join_null_safe
from spendlens.plans.ordering import add_row_numbers
from spendlens.plans.scratch import materialize, self_tidying, tidied
from spendlens.plans.shipping import ship_package

TOLERANCE = 1e-11

# Relative residual tolerance for each Newton step; the next step corrects the remaining error.
STEP_TOLERANCE = 1e-6

# Keeps the Hessian invertible, since the fit is invariant to scaling all factors of connected categories.
RIDGE = 1e-13


@self_tidying
def size_adjusted_ratios(totals: DataFrame, block_size: int = 1024) -> DataFrame:
    """Return each positive category total with its ``expected`` total and observed-to-expected ``ratio``.

    The conjugate gradient solver uses a block Jacobi preconditioner with ``block_size`` categories
    per block. The block size affects only the number of iterations.
    """
    ship_package(totals.sparkSession)
    positive_totals = materialize(
        totals.where(F.col("total") > 0).select("entity_id", "category", "total")
    )
    total = F.col("total")
    marginals = positive_totals.groupBy("category").agg(
        F.sum(total).cast("double").alias("observed"), F.count("*").alias("peers")
    )
    category_index = materialize(
        add_row_numbers(marginals, ["category"], "slot", start=0)
    )
    category_stats = (
        category_index.select("slot", "observed", "peers").toArrow().sort_by("slot")
    )
    indexed_totals = lookup_join_null_safe(
        positive_totals, category_index.select("category", "slot"), ["category"]
    )

    # Entities with the same set of categories (a pattern) have the same expected shares, so only their sum matters.
    patterns = materialize(
        indexed_totals.groupBy("entity_id")
        .agg(
            F.sort_array(F.collect_list("slot")).alias("slots"),
            F.sum(total).alias("spend"),
        )
        .groupBy("slots")
        .agg(F.sum("spend").cast("double").alias("spend"))
    )
    observed = category_stats["observed"].to_numpy()
    factors = _fit_factors(
        patterns, observed, observed / category_stats["peers"].to_numpy(), block_size
    )

    category_factors = positive_totals.sparkSession.createDataFrame(
        pa.table({"slot": category_stats["slot"], "factor": factors})
    )
    with_factors = lookup_join(indexed_totals, category_factors, ["slot"])
    entity_factors = with_factors.groupBy("entity_id").agg(
        ratio(F.sum(total), F.sum("factor")).alias("level")
    )
    expected = (F.col("level") * F.col("factor")).alias("expected")
    return with_factors.join(entity_factors, "entity_id").select(
        *positive_totals.columns, expected, ratio(total, expected).alias("ratio")
    )


class _PatternBatch:
    """A batch of patterns flattened into arrays with one entry per pattern and category.

    Each entry has a pattern index (``owner``), a category index (``slot``), a ``share`` and an ``expected`` spend.
    """

    def __init__(self, patterns: pd.DataFrame, factors: np.ndarray):
        lengths = patterns["slots"].map(len).to_numpy()
        self._starts = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(patterns)), lengths)
        self.slot = np.concatenate(list(patterns["slots"]))
        self.share = factors[self.slot] / self.over_pattern(np.add, factors[self.slot])
        self.expected = self.share * patterns["spend"].to_numpy()[self.owner]

    def over_pattern(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` within each pattern and repeat the result for each of its entries."""
        return ufunc.reduceat(values, self._starts)[self.owner]


def _fit_factors(
    patterns: DataFrame, observed: np.ndarray, factors: np.ndarray, block_size: int
) -> np.ndarray:
    """Fit the category factors with damped Newton steps in log space.

    This needs few passes even where iterative proportional fitting converges slowly.
    """
    prev_error = np.inf
    while len(factors):
        fitted = _aggregate_by_category(patterns, factors, lambda batch: batch.expected)
        step = _newton_step(patterns, factors, fitted, observed - fitted, block_size)
        # Damping by the largest step difference between two categories of one entity guarantees progress
        # (Sun and Tran-Dinh, "Generalized Self-Concordant Functions", 2019).
        max_deviation = max(_max_step_deviation(patterns, factors, step), 1e-300)
        factors = factors * np.exp(
            (step - step.mean()) * np.log1p(max_deviation) / max_deviation
        )
        error = np.abs(fitted / observed - 1).max()
        if not np.isfinite(factors).all():
            raise ArithmeticError(
                "The category factors span more than a double can hold"
            )
        # The error after a step is about its square. Once the marginals stop improving, only rounding error remains.
        if max_deviation**2 <= TOLERANCE or prev_error <= error <= TOLERANCE:
            break
        prev_error = error
    return factors


def _newton_step(
    patterns: DataFrame,
    factors: np.ndarray,
    fitted: np.ndarray,
    residual: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Solve ``hessian @ step = residual`` with the preconditioned conjugate gradient method.

    In exact arithmetic this takes at most one iteration per category.
    """

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        def compute_contributions(batch: _PatternBatch) -> np.ndarray:
            deltas = direction[batch.slot]
            return batch.expected * (
                deltas - batch.over_pattern(np.add, batch.share * deltas)
            )

        return (
            _aggregate_by_category(patterns, factors, compute_contributions)
            + RIDGE * fitted * direction
        )

    step, direction, prev_rho = np.zeros_like(residual), np.zeros_like(residual), 1.0
    stop_threshold = STEP_TOLERANCE**2 * (residual**2 / fitted).sum()
    with tidied(patterns.sparkSession):
        moments = materialize(_block_moments(patterns, factors, block_size))
        for _ in residual:
            if (residual**2 / fitted).sum() <= stop_threshold:
                break
            preconditioned_residual = _solve_blocks(
                moments, fitted, residual, block_size
            )
            rho = residual @ preconditioned_residual
            direction, prev_rho = (
                preconditioned_residual + rho / prev_rho * direction,
                rho,
            )
            hessian_product = apply_hessian(direction)
            step_size = rho / (direction @ hessian_product)
            step, residual = (
                step + step_size * direction,
                residual - step_size * hessian_product,
            )
    return step


def _max_step_deviation(
    patterns: DataFrame, factors: np.ndarray, step: np.ndarray
) -> float:
    def compute_deviations(batch: _PatternBatch) -> np.ndarray:
        return step[batch.slot] - batch.over_pattern(np.minimum, step[batch.slot])

    return _aggregate_by_category(patterns, factors, compute_deviations, "max").max()


def _aggregate_by_category(
    patterns: DataFrame,
    factors: np.ndarray,
    value_func: Callable[[_PatternBatch], np.ndarray],
    agg_func: str = "sum",
) -> np.ndarray:
    """Aggregate the per-entry results of ``value_func`` by category in one pass over the patterns."""

    def aggregate_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (_PatternBatch(pdf, factors) for pdf in pdfs):
            entries = pd.DataFrame({"slot": batch.slot, "value": value_func(batch)})
            yield entries.groupby("slot", as_index=False).agg(agg_func)

    return _collect_vector(
        patterns.mapInPandas(aggregate_batches, "slot bigint, value double")
        .groupBy("slot")
        .agg({"value": agg_func})
    )


def _collect_vector(df: DataFrame) -> np.ndarray:
    return df.toArrow().sort_by("slot")[1].to_numpy()


def _block_moments(
    patterns: DataFrame, factors: np.ndarray, block_size: int
) -> DataFrame:
    """For each pair of categories in a block, sum spend times both expected shares over all entities."""

    def compute_partial_moments(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (_PatternBatch(pdf, factors) for pdf in pdfs):
            for block, entry_idx in (
                pd.Series(batch.slot).groupby(batch.slot // block_size).indices.items()
            ):
                slots, col_idx = np.unique(batch.slot[entry_idx], return_inverse=True)
                pattern_ids, row_idx = np.unique(
                    batch.owner[entry_idx], return_inverse=True
                )
                weighted_shares = np.zeros((len(pattern_ids), len(slots)))
                weighted_shares[row_idx, col_idx] = np.sqrt(
                    batch.share[entry_idx] * batch.expected[entry_idx]
                )
                moments = weighted_shares.T @ weighted_shares
                a, b = np.nonzero(moments)
                yield pd.DataFrame(
                    {
                        "block": block,
                        "a": slots[a],
                        "b": slots[b],
                        "moment": moments[a, b],
                    }
                )

    partial_moments = patterns.mapInPandas(
        compute_partial_moments, "block bigint, a bigint, b bigint, moment double"
    )
    return partial_moments.groupBy("block", "a", "b").agg(
        F.sum("moment").alias("moment")
    )


def _solve_blocks(
    moments: DataFrame, fitted: np.ndarray, residual: np.ndarray, block_size: int
) -> np.ndarray:
    """Precondition ``residual`` by solving each diagonal block of the Hessian independently."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        slots = np.unique(block["a"])
        hessian = np.diag(fitted[slots] * (1 + RIDGE))
        scale = np.sqrt(fitted[slots])
        hessian[block["a"] % block_size, block["b"] % block_size] -= block["moment"]
        step = (
            np.linalg.solve(hessian / np.outer(scale, scale), residual[slots] / scale)
            / scale
        )
        return pd.DataFrame({"slot": slots, "step": step})

    return _collect_vector(
        moments.groupBy("block").applyInPandas(solve_block, "slot bigint, step double")
    )
