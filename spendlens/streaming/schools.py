"""Streaming jobs over school payments. The crosswalk, roster and scope come from static ``Books``.

Each micro-batch uses the same attribution logic as the batch reports, including its handling of a skewed program key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero, rounded_quotient, sum_if
from spendlens.functions.names import any_of
from spendlens.operators.attribution import Books, roll_up, aggregate_payments
from spendlens.operators.matching import unmatched_reason
from spendlens.operators.roster import has_positive_headcount
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_preceding_sum
from spendlens.plans.scratch import materialize
from spendlens.schemas import MONEY_TOTAL
from spendlens.sources.stored_tables import AppendTable, KeyedTable, empty_table
from spendlens.streaming.job import StreamingJob, upsert_aggregates

ATTRIBUTION_COLUMNS = ("dept_name", "program", "amount")


class SchoolReportJob(StreamingJob):
    """A job that maintains one keyed report, defined by ``KEY`` and ``SCHEMA``, from the ledger rows in scope."""

    KEY: tuple[str, ...]
    SCHEMA: str
    INPUT_COLUMNS: tuple[str, ...]

    def __init__(self, books: Books, folder: str):
        super().__init__(folder)
        self.books = books
        self.report = KeyedTable(
            f"{folder}/report",
            self.KEY,
            empty_table(books.entities.sparkSession, self.SCHEMA),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.books.scope.narrow(stream).select(*self.INPUT_COLUMNS)

    def read(self) -> DataFrame:
        return self.report.read()


class MonthlyTotals(SchoolReportJob):
    """Maintains payment counts and totals per entity and month."""

    KEY = ("entity_id", "year", "month_num")
    SCHEMA = f"entity_id bigint, year int, month_num int, payments bigint, total {MONEY_TOTAL}"
    INPUT_COLUMNS = (*ATTRIBUTION_COLUMNS, "year", "month_num")

    def store(self, batch: DataFrame, tag: str) -> None:
        partial_aggs = (
            self.books.with_ledger(batch)
            .spend("year", "month_num")
            .select(*self.KEY, "payments", "total")
        )
        upsert_aggregates(
            self.report, partial_aggs, lambda df: roll_up(df, *self.KEY), tag
        )


class EntitySummary(SchoolReportJob):
    """Maintains a summary per entity. Rows store the payment count and years, so one upsert updates all metrics."""

    KEY = ("entity_id",)
    SCHEMA = (
        f"entity_id bigint, total {MONEY_TOTAL}, per_head bigint, per_payment bigint, per_year bigint, "
        "payments bigint, years array<int>"
    )
    INPUT_COLUMNS = (*ATTRIBUTION_COLUMNS, "year")

    def store(self, batch: DataFrame, tag: str) -> None:
        spend = self.books.with_ledger(batch).spend("year")
        partial_aggs = spend.select(
            "entity_id", "payments", "total", F.array("year").alias("years")
        )
        upsert_aggregates(self.report, partial_aggs, self._combine, tag)

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        merged = partial_aggs.groupBy("entity_id").agg(
            F.sum("payments").alias("payments"),
            F.sum("total").alias("total"),
            F.array_distinct(F.flatten(F.collect_list("years"))).alias("years"),
        )
        divisors = {
            "per_head": F.col("headcount"),
            "per_payment": F.col("payments"),
            "per_year": F.size("years"),
        }
        return merged.join(
            self.books.entities.select("entity_id", "headcount"), "entity_id"
        ).withColumns(
            {
                name: rounded_quotient(F.col("total"), divisor)
                for name, divisor in divisors.items()
            }
        )

    def read(self) -> DataFrame:
        return self.report.read().drop("payments", "years")


class UnmatchedPrograms(SchoolReportJob):
    """Maintains a worklist of programs whose payments are not attributed to any school.

    The state store tracks every program. One that gains or loses its alias is therefore removed from
    or added to the list on its next payment, with aggregates covering its full history.
    """

    KEY = ("program",)
    SCHEMA = (
        f"program string, reason string, payments bigint, total {MONEY_TOTAL}, "
        "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
    )
    INPUT_COLUMNS = (*ATTRIBUTION_COLUMNS, "loaded_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_program = super().prepare(stream).dropna(subset="program").groupBy("program")
        return by_program.agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("total"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        match_results = self.books.trace(batch).withColumn("reason", unmatched_reason())
        self.report.upsert(match_results, remove_if=F.col("reason").isNull(), tag=tag)


class SpendAlerts(SchoolReportJob):
    """Maintains one alert per entity and fiscal year whose running total has ever exceeded a per-head limit.

    State is stored for every entity-year and updated incrementally by in-order rows. An out-of-order row
    can move or retract an alert, so totals per load timestamp are also stored, partitioned by fiscal
    year and entity bucket. Only the partitions of the affected entity-years are read again.
    """

    KEY = ("entity_id", "fiscal_year")
    SCHEMA = (
        f"entity_id bigint, fiscal_year int, crossed_at timestamp_ntz, crossing_total {MONEY_TOTAL}, "
        f"final_total {MONEY_TOTAL}, gains {MONEY_TOTAL}, last_at timestamp_ntz"
    )
    INPUT_COLUMNS = (*ATTRIBUTION_COLUMNS, "fiscal_year", "loaded_at")
    ENTITY_BUCKETS = 8

    def __init__(self, books: Books, folder: str, limit_per_head: int = 40):
        super().__init__(books, folder)
        self.limit_per_head = limit_per_head
        schema = f"entity_id bigint, loaded_at timestamp_ntz, limit bigint, total {MONEY_TOTAL}"
        self.moments = AppendTable(
            self.report.spark,
            f"{folder}/moments",
            f"{schema}, fiscal_year int, bucket int",
            ["fiscal_year", "bucket"],
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        if self.report.folder.has(tag):
            return
        payments = (
            self.books.with_ledger(batch)
            .payments("headcount")
            .where(has_positive_headcount())
        )
        limit = (F.col("headcount").cast("bigint") * self.limit_per_head).alias("limit")
        bucket = F.pmod(F.xxhash64("entity_id"), F.lit(self.ENTITY_BUCKETS))
        self.moments.append(
            aggregate_payments(payments, *self.KEY, "loaded_at", limit).withColumn(
                "bucket", bucket
            ),
            tag,
        )

        batch_totals = self.moments.read(tag)
        alert_state = materialize(self._standings(batch_totals))
        with_crossings = alert_state.join(
            self._crossings(alert_state, batch_totals), list(self.KEY), "left"
        )
        crossing = F.when(
            F.col("review").isNull(), F.struct("crossed_at", "crossing_total")
        ).otherwise(F.col("found"))
        updated = with_crossings.withColumn("crossing", crossing)
        self.report.upsert(
            updated.select(*self.KEY, "crossing.*", "final_total", "gains", "last_at"),
            tag=tag,
        )

    def read(self) -> DataFrame:
        return self.report.read().dropna(subset="crossed_at").drop("gains", "last_at")

    def _standings(self, batch_totals: DataFrame) -> DataFrame:
        """Return updated state for the batch's entity-years, and which timestamps to ``review``: all, new or none."""
        batch_stats = batch_totals.groupBy(*self.KEY, "bucket").agg(
            F.max("limit").alias("limit"),
            F.sum("total").alias("added"),
            sum_if(F.col("total") > 0, "total").alias("gained"),
            F.min("loaded_at").alias("earliest"),
            F.max("loaded_at").alias("latest"),
        )
        positive_sum = or_zero("gains") + F.col("gained")
        # The sum of positive totals is an upper bound on the running total, so most entity-years can skip the sort.
        review_scope = (
            F.when(positive_sum <= F.col("limit"), None)
            .when(F.col("earliest") <= F.col("last_at"), "all")
            .when(F.col("crossed_at").isNull(), "new")
        )
        return (
            batch_stats.join(
                self.report.read(only=batch_totals), list(self.KEY), "left"
            )
            .withColumns(
                {
                    "review": review_scope,
                    "opening": or_zero(
                        F.when(review_scope == "new", F.col("final_total"))
                    ),
                }
            )
            .withColumns(
                {
                    "gains": positive_sum,
                    "final_total": or_zero("final_total") + F.col("added"),
                }
            )
            .withColumn("last_at", F.greatest("last_at", "latest"))
        )

    def history(self, alert_state: DataFrame) -> DataFrame:
        """Read the per-timestamp totals from the partitions of entity-years that need a full recomputation."""
        partitions = (
            alert_state.where(F.col("review") == "all")
            .groupBy("fiscal_year")
            .agg(F.collect_set("bucket"))
        )
        predicates = (
            (F.col("fiscal_year") == year) & F.col("bucket").isin(buckets)
            for year, buckets in partitions.collect()
        )
        return self.moments.read().where(any_of(predicates))

    def _crossings(self, alert_state: DataFrame, batch_totals: DataFrame) -> DataFrame:
        """Return the first limit crossing, as ``found``, for each entity-year under review that has one."""
        historical, incremental = (
            lookup_join(
                df.drop("limit", "bucket"),
                alert_state.where(F.col("review") == review_scope),
                self.KEY,
            )
            for df, review_scope in (
                (self.history(alert_state), "all"),
                (batch_totals, "new"),
            )
        )
        candidates = historical.unionByName(incremental)
        total = F.col("total")
        totals = candidates.groupBy(*self.KEY, "limit", "opening", "loaded_at").agg(
            F.sum(total).alias("total")
        )
        running_total = (F.col("opening") + F.col("before") + total).alias(
            "crossing_total"
        )
        return (
            add_preceding_sum(
                totals, self.KEY, ["loaded_at"], total, "before", probe=candidates
            )
            .where(running_total > F.col("limit"))
            .groupBy(*self.KEY)
            .agg(
                F.min(
                    F.struct(F.col("loaded_at").alias("crossed_at"), running_total)
                ).alias("found")
            )
        )
