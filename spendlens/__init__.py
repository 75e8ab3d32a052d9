"""Spending analytics on Spark: from raw payment exports to per-school reports."""

from spendlens.operators.attribution import Books, Scope

__all__ = ["Books", "Scope"]
