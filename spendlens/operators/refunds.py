"""Match each refund to the most recent payment it could reverse.

A vendor and program can have any number of payments and refunds, so matching avoids a many-to-many join.
It first finds the latest candidate day from daily aggregates, then sorts that day's rows by amount
to find the closest payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.audits import with_entry_date
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_last_preceding_value, top_n_per_group
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.schemas import LINE_KEY_COLUMNS

ACCOUNT = ["vendor", "program"]
ACCOUNT_DAY = [*ACCOUNT, "day"]
CLAIM = ["row_id", *LINE_KEY_COLUMNS, *ACCOUNT, "refund_day", "size"]


@self_tidying
def match_refunds(ledger: DataFrame, max_days: int = 180) -> DataFrame:
    """Match each refund to the latest payment of at least the refunded amount, or null if there is none.

    The payment must have the same vendor and program, a different voucher, and be at most ``max_days``
    older. Same-day ties are broken by smallest amount, then lowest voucher.
    """
    refunds = materialize(
        _add_matching_columns(ledger.where(F.col("amount") < 0))
        .withColumnRenamed("day", "refund_day")
        .select(CLAIM)
    )
    payments = materialize(_filter_candidate_payments(refunds, ledger, max_days))
    return _match_closest_payments(
        materialize(_find_latest_candidate_days(refunds, payments, max_days)), payments
    )


def _add_matching_columns(rows: DataFrame) -> DataFrame:
    """Add the entry ``day``, the absolute amount as ``size`` and a ``row_id`` to distinguish duplicate rows."""
    return with_entry_date(rows).withColumns(
        {
            "day": F.unix_date("entered_on"),
            "size": F.abs("amount"),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def _hashed(keys: list[str]) -> Column:
    """Build a compact join key for prefiltering payments. Collisions only add candidates; matching uses the full keys."""
    return F.hash(*keys).alias("_hash")


def _filter_candidate_payments(
    refunds: DataFrame, ledger: DataFrame, max_days: int
) -> DataFrame:
    """Return payments for accounts with refunds, from ``max_days`` before the first refund through the last."""
    date_ranges = (
        refunds.dropna(subset=[*ACCOUNT, "refund_day"])
        .groupBy(_hashed(ACCOUNT))
        .agg(
            (F.min("refund_day") - max_days).alias("_from"),
            F.max("refund_day").alias("_until"),
        )
    )
    payments = (
        ledger.where(F.col("amount") > 0)
        .select(_hashed(ACCOUNT), *ACCOUNT, "voucher", "entered", "amount")
        .dropna()
    )
    candidates = _add_matching_columns(
        lookup_join(payments, materialize(date_ranges), ["_hash"])
    )
    in_date_range = F.col("day").between(F.col("_from"), F.col("_until"))
    return candidates.where(in_date_range).select(
        "row_id", *ACCOUNT_DAY, "voucher", "size"
    )


def _find_latest_candidate_days(
    refunds: DataFrame, payments: DataFrame, max_days: int
) -> DataFrame:
    """Return each refund with the latest ``day`` that has a candidate payment, or null if there is none."""

    def time_bucket(day: Column) -> Column:
        return F.floor(day / (max_days + 1))

    # A refund excludes only its own voucher, so a day's top two vouchers by amount determine if it has a candidate.
    vouchers = payments.groupBy(*ACCOUNT_DAY, "voucher").agg(
        F.max("size").alias("size")
    )
    top_vouchers = top_n_per_group(
        vouchers, ACCOUNT_DAY, [F.desc("size"), "voucher"], 2, "_place"
    )
    candidates_by_bucket = top_vouchers.groupBy(
        *ACCOUNT, time_bucket(F.col("day")).alias("period")
    ).agg(F.collect_list(F.struct("day", "voucher", "size")).alias("peaks"))

    refund_day = F.col("refund_day")

    def is_candidate(payment: Column) -> Column:
        in_date_range = payment["day"].between(refund_day - max_days, refund_day)
        return (
            in_date_range
            & (payment["size"] >= F.col("size"))
            & (payment["voucher"] != F.col("voucher"))
        )

    buckets = F.sequence(time_bucket(refund_day - max_days), time_bucket(refund_day))
    refund_buckets = refunds.withColumn("period", F.explode_outer(buckets))
    joined = lookup_join(
        refund_buckets, materialize(candidates_by_bucket), [*ACCOUNT, "period"], "left"
    )
    return joined.groupBy(*CLAIM).agg(
        F.max(F.array_max(F.filter("peaks", is_candidate)["day"])).alias("day")
    )


def _match_closest_payments(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Match each refund to the smallest sufficient payment on ``day`` with a different voucher; null if ``day`` is null."""
    day_keys = refunds.dropna(subset="day").select(_hashed(ACCOUNT_DAY))
    candidates = lookup_join(
        payments.select("*", _hashed(ACCOUNT_DAY)), day_keys, ["_hash"], "left_semi"
    ).drop("_hash")
    combined = materialize(refunds.unionByName(candidates, allowMissingColumns=True))
    is_payment = F.col("refund_day").isNull() & F.col("day").isNotNull()
    sort_order = [F.desc("size"), is_payment.desc(), F.desc("voucher"), "row_id"]
    is_other_voucher = F.col("nearest.voucher") != F.col("voucher")

    payment = F.when(is_payment, F.struct("voucher", "size"))
    # Track the payment before each run of the same voucher as a fallback for refunds with that voucher.
    fallback = F.when(is_payment & is_other_voucher, F.col("nearest"))
    filled = add_last_preceding_value(
        combined,
        ACCOUNT_DAY,
        sort_order,
        payment,
        "nearest",
        combined,
        then={"runner_up": fallback},
    )

    match = F.when(is_other_voucher, F.col("nearest")).otherwise(F.col("runner_up"))
    return filled.where(~is_payment).select(
        *LINE_KEY_COLUMNS,
        (-F.col("size")).alias("amount"),
        match["voucher"].alias("paid_voucher"),
        match["size"].alias("paid_amount"),
        (F.col("refund_day") - F.col("day")).alias("days_apart"),
    )
