"""Identify school payments in the ledger and attribute them to entities."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.names import any_of
from spendlens.operators.roster import clean_roster
from spendlens.plans.joins import lookup_join
from spendlens.sources.tables import read_table

# Programs whose names contain any of these terms are central offices, not schools.
CENTRAL_OFFICE_TERMS = ("AcadSup", "HQ", "Superintendent", "Officer")

# Spark session config key that overrides the scope of the built-in queries.
SCOPE_CONFIG_KEY = "spark.spendlens.scope"


@dataclass(frozen=True)
class Scope:
    """Ledger filter for school spending: a single department, excluding its central offices."""

    department: str = "Education"
    blocked_terms: tuple[str, ...] = CENTRAL_OFFICE_TERMS

    @classmethod
    def of(cls, spark: SparkSession) -> Scope:
        """Read the session's scope, a JSON list of the department and blocked terms, or use the default if unset."""
        department, *blocked_terms = json.loads(
            spark.conf.get(SCOPE_CONFIG_KEY, cls().as_setting())
        )
        return cls(department, tuple(blocked_terms))

    def as_setting(self) -> str:
        """Serialize the scope to the JSON config value that :meth:`of` reads."""
        return json.dumps([self.department, *self.blocked_terms])

    def in_department(self) -> Column:
        """Return a null-safe predicate for ledger rows whose department matches exactly."""
        return F.col("dept_name").eqNullSafe(self.department)

    def blocks(self, name: Column) -> Column:
        """Return whether ``name`` contains a blocked term (literal, case-sensitive match). Nulls are not blocked."""
        return name.isNotNull() & any_of(
            name.contains(term) for term in self.blocked_terms
        )

    def narrow(self, ledger: DataFrame) -> DataFrame:
        """Filter the ledger to in-scope rows. Supports streaming DataFrames."""
        return ledger.where(self.in_department() & ~self.blocks(F.col("program")))


SCHOOLS_SCOPE = Scope()


def aggregate_payments(payments: DataFrame, *grain: str | Column) -> DataFrame:
    """Compute the payment count (``payments``) and exact sum of amounts (``total``) per group."""
    return payments.groupBy(*grain).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("total")
    )


def roll_up(aggregates: DataFrame, *grain: str | Column) -> DataFrame:
    """Roll up the output of :func:`aggregate_payments` to a coarser grain."""
    return aggregates.groupBy(*grain).agg(
        F.sum("payments").alias("payments"), F.sum("total").alias("total")
    )


def deduplicate_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate the crosswalk to one ``entity_id`` per ``program``.

    An alias mapped to multiple entities fails the job, since its payments would be double-counted.
    """
    error_message = F.concat(
        F.lit("The crosswalk gives two entities to the alias '"),
        F.col("program"),
        F.lit("'"),
    )
    entity_id = F.when(
        F.col("least") != F.col("greatest"), F.raise_error(error_message)
    ).otherwise(F.col("least"))
    return (
        crosswalk.groupBy(F.col("alias").alias("program"))
        .agg(F.min("entity_id").alias("least"), F.max("entity_id").alias("greatest"))
        .select("program", entity_id.alias("entity_id"))
    )


def resolve_aliases(
    ledger: DataFrame, crosswalk: DataFrame, scope: Scope = SCHOOLS_SCOPE
) -> DataFrame:
    """Left join in-scope ledger rows to the crosswalk. ``entity_id`` is null for unmatched programs."""
    return lookup_join(
        scope.narrow(ledger), deduplicate_crosswalk(crosswalk), ["program"], "left"
    )


def match_by_name(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Join each ledger row to every building whose cleaned name exactly matches its program."""
    return lookup_join(
        ledger,
        clean_roster(entities).withColumn("program", F.col("entity")),
        ["program"],
    )


@dataclass(frozen=True)
class Books:
    """A ledger with the crosswalk and roster that map its programs to buildings."""

    ledger: DataFrame
    crosswalk: DataFrame
    entities: DataFrame
    scope: Scope = SCHOOLS_SCOPE

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, scope: Scope | None = None
    ) -> Books:
        """Read the three input tables from ``data_dir``. ``scope`` defaults to the session's scope."""
        tables = (
            read_table(spark, data_dir, name)
            for name in ("ledger", "crosswalk", "entities")
        )
        return cls(*tables, scope or Scope.of(spark))

    def with_ledger(self, ledger: DataFrame) -> Books:
        """Return a copy with the given ledger and the same crosswalk, roster and scope."""
        return replace(self, ledger=ledger)

    def where(self, condition: Column) -> Books:
        """Return a copy with the ledger filtered by ``condition``."""
        return self.with_ledger(self.ledger.where(condition))

    def roster(self) -> DataFrame:
        """Return the building roster with cleaned names."""
        return clean_roster(self.entities)

    def in_scope(self) -> DataFrame:
        """Return the ledger rows of school programs, including those not mapped to a building."""
        return self.scope.narrow(self.ledger)

    def payments(self, *attributes: str) -> DataFrame:
        """Return one row per school payment, with its ``entity_id`` and the requested roster attributes."""
        entity_lookup = deduplicate_crosswalk(self.crosswalk).join(
            self.roster().select("entity_id", *attributes), "entity_id"
        )
        return lookup_join(self.in_scope(), entity_lookup, ["program"])

    def spend(self, *grain: str | Column) -> DataFrame:
        """Aggregate ``payments`` and ``total`` by entity and ``grain``, and add the entity's roster attributes.

        The ledger is pre-aggregated by program before the crosswalk join, so even a very large
        program contributes only one row per period or category. For a high-cardinality grain that
        grows with the ledger, such as vendors or vouchers, aggregate :meth:`payments` instead.
        """
        by_program = aggregate_payments(self.in_scope(), "program", *grain)
        grain_columns = by_program.columns[1 : len(grain) + 1]
        by_entity = roll_up(
            by_program.join(deduplicate_crosswalk(self.crosswalk), "program"),
            "entity_id",
            *grain_columns,
        )
        return by_entity.join(self.roster(), "entity_id")

    def trace(self, programs: DataFrame) -> DataFrame:
        """Add the crosswalk's ``entity_id`` and the roster's ``entity`` to per-program rows, each null if unmatched."""
        entity_names = self.roster().select("entity_id", "entity")
        return programs.join(
            deduplicate_crosswalk(self.crosswalk).join(
                entity_names, "entity_id", "left"
            ),
            "program",
            "left",
        )
