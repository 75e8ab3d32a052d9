"""Streaming jobs over the whole ledger, across all departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.dates import week_start
from spendlens.functions.money import sum_if
from spendlens.operators import ingest
from spendlens.operators.audits import with_entry_date
from spendlens.schemas import (
    LEDGER_COLUMNS,
    LEDGER_FIELDS,
    LINE_KEY_COLUMNS,
    LINE_POSITION_COLUMNS,
    MONEY_TOTAL,
    TEXT_LINES_SCHEMA,
    to_ddl,
)
from spendlens.sources.stored_tables import AppendTable, KeyedTable, empty_table
from spendlens.streaming.job import StreamingJob, upsert_aggregates


def _ledger_schema(columns: tuple[str, ...]) -> str:
    return to_ddl({name: LEDGER_COLUMNS[name] for name in columns})


class LedgerIngest(StreamingJob):
    """Routes each export line exactly once to either the typed table or the quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        typed_schema = f"file_name string, line_no bigint, {to_ddl(LEDGER_FIELDS)}, repaired boolean"
        self.typed = AppendTable(spark, f"{folder}/ledger", typed_schema)
        quarantine_schema = (
            f"{TEXT_LINES_SCHEMA}, field_count int, reason string, bad_column string"
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def store(self, batch: DataFrame, tag: str) -> None:
        validated = ingest.validate_ledger_lines(batch).persist()
        try:
            self.typed.append(ingest.accepted(validated), tag)
            self.quarantine.append(ingest.rejected(validated), tag)
        finally:
            validated.unpersist()

    def read(self) -> DataFrame:
        """Return every ingested line with its ``status``, plus the main ledger columns for accepted lines."""
        value_cols = ["voucher", "year", "vendor", "program", "amount"]
        accepted = self.typed.read().select(
            *LINE_POSITION_COLUMNS, F.lit("accepted").alias("status"), *value_cols
        )
        quarantined = self.quarantine.read().select(
            *LINE_POSITION_COLUMNS, F.col("reason").alias("status")
        )
        return accepted.unionByName(quarantined, allowMissingColumns=True)


class LatestLines(StreamingJob):
    """Maintains the latest version of each ledger line as duplicates and corrections arrive.

    The result is as large as the ledger, so earlier versions are looked up in Spark's state store.
    Each batch therefore writes only its own keys, and occasionally compacts the table's newest layers.
    """

    INPUT_COLUMNS = (*LINE_KEY_COLUMNS, "loaded_at", "amount")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = f"{_ledger_schema(self.INPUT_COLUMNS)}, deliveries bigint, corrected boolean"
        self.lines = KeyedTable(
            f"{folder}/lines", LINE_KEY_COLUMNS, empty_table(spark, schema)
        )

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. A new table gets at least ``partitions`` buckets, as it holds as many keys as the state."""
        if partitions is not None:
            self.lines.reserve(partitions)
        return super().start(stream, interval, partitions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        aggregated = stream.groupBy(*LINE_KEY_COLUMNS).agg(
            F.max(F.struct("loaded_at", "amount")).alias("latest"),
            F.count("*").alias("deliveries"),
            (F.min("amount") != F.max("amount")).alias("corrected"),
        )
        return aggregated.select(
            *LINE_KEY_COLUMNS, "latest.*", "deliveries", "corrected"
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        self.lines.upsert(batch, tag=tag)

    def read(self) -> DataFrame:
        return self.lines.read()


class WeeklySpend(StreamingJob):
    """Aggregates spend by department and entry week, split by whether a row was loaded before its week closed.

    Lateness is based on the row's load timestamp, so it does not depend on when the job runs.
    Rows without a valid entry date are written to ``undated``.
    """

    KEY = ("dept_name", "week_start")
    INPUT_COLUMNS = (*LINE_KEY_COLUMNS, "entered", "dept_name", "amount", "loaded_at")
    FIGURES = {
        "on_time_rows": "bigint",
        "on_time_total": MONEY_TOTAL,
        "late_rows": "bigint",
        "late_total": MONEY_TOTAL,
    }

    def __init__(self, spark: SparkSession, folder: str, days_open: int = 21):
        super().__init__(folder)
        self.days_open = days_open
        schema = f"dept_name string, week_start string, {to_ddl(self.FIGURES)}"
        self.weeks = KeyedTable(f"{folder}/weeks", self.KEY, empty_table(spark, schema))
        self.undated = AppendTable(
            spark, f"{folder}/undated", _ledger_schema(self.INPUT_COLUMNS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_entry_date(stream.select(*self.INPUT_COLUMNS))

    def store(self, batch: DataFrame, tag: str) -> None:
        self.undated.append(batch.where(F.col("entered_on").isNull()), tag)
        entry_week = week_start(F.col("entered_on"))
        is_late = (
            F.datediff(F.col("loaded_at").cast("date"), entry_week) >= self.days_open
        )
        partial_aggs = (
            batch.dropna(subset="entered_on")
            .groupBy("dept_name", entry_week.alias("week_start"))
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                sum_if(~is_late, "amount").alias("on_time_total"),
                F.count_if(is_late).alias("late_rows"),
                sum_if(is_late, "amount").alias("late_total"),
            )
            .withColumn("week_start", F.col("week_start").cast("string"))
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.FIGURES]
        upsert_aggregates(
            self.weeks,
            partial_aggs,
            lambda df: df.groupBy(*self.KEY).agg(*sum_exprs),
            tag,
        )

    def read(self) -> DataFrame:
        return self.weeks.read()
