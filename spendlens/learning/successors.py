"""Infer which current school succeeded a program that stopped spending.

A successor typically starts paying the closed program's vendors soon after the closure and pays more
bills than before. Each vendor is weighted by how unlikely the school was to start paying it at that time
by chance, so a local caterer is strong evidence and a widely used supplier is weak evidence.
The same search is run on false (placebo) closure dates to calibrate the decision threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    is_calendar_month,
    month_index,
    month_from_index,
    year_from_index,
)
from spendlens.functions.money import or_zero
from spendlens.functions.names import normalize_match_key
from spendlens.operators.attribution import Books, aggregate_payments
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.shipping import ship_package

# A program is closed after this many inactive months, during which at least this many payments were expected.
SILENT_MONTHS = 12
MISSED_PAYMENTS = 8
MIN_ACTIVE_MONTHS = 4

# Window, in months relative to the closure, in which a school's first payment to a vendor counts as a takeover.
HANDOVER_MONTHS = (-2, 18)

# A false closure is dated this many months before the true one, so that their handover windows do not overlap.
FALSE_CLOSURE_MONTHS = 21

# Target false positive rate: the "no successor" odds are set so that only this share of false closures exceed them.
FALSE_ALARM_SHARE = 0.03

# The probability that a true successor takes over a given vendor, and the cap on log odds from an increase in bills.
TAKEOVER_RATE = 0.6
MAX_RISE_EVIDENCE = 1.5

# Support is summed in fixed point (billionths), so that equal scores tie regardless of summation order.
SUPPORT_UNITS = 1e9

# Each task scores a block of schools against a block of trials, with about this many vendor entries per block.
VENDORS_PER_BLOCK = 2_000_000

TAKEOVER = pa.schema(
    {
        "row": pa.int64(),
        "entity_id": pa.int64(),
        "shared_vendors": pa.int64(),
        "log_odds": "f8",
        "crowd": "f8",
    }
)


@self_tidying
def infer_successors(books: Books) -> DataFrame:
    """Return each closed program with its successor and ``probability``, both null if "no successor" is most likely.

    ``basis`` is ``crosswalk`` when the program's own building continues under another name, and
    ``vendors`` when the successor is inferred.
    """
    payments = (
        books.in_scope()
        .where(is_calendar_month(F.col("month_num")))
        .dropna(subset="program")
    )
    payments = payments.withColumn(
        "month", month_index(F.col("year"), F.col("month_num"))
    )
    months = materialize(aggregate_payments(payments, "program", "month").drop("total"))
    programs = materialize(books.trace(_program_lifespans(months)))
    closed = programs.where(F.col("is_closed"))
    current = programs.where(F.col("is_current") & F.col("entity").isNotNull()).select(
        "program", "entity_id"
    )

    vendor_spans = payments.groupBy("program", "vendor").agg(
        F.min("month").alias("since"), F.max("month").alias("until")
    )
    vendor_key = F.xxhash64(normalize_match_key(F.coalesce("vendor", F.lit(""))))
    program_vendors = materialize(vendor_spans.withColumn("vendor", vendor_key)).where(
        F.col("vendor") != F.xxhash64(F.lit(""))
    )
    first_payments = materialize(
        lookup_join(program_vendors, current, ["program"])
        .groupBy("vendor", "entity_id")
        .agg(F.min("since").alias("month"))
    )
    active_entities = current.select(
        "entity_id", F.lit(True).alias("continues")
    ).distinct()
    prior = math.log(max(active_entities.count(), 1))
    bills = _collect_monthly_counts(
        lookup_join(months, current, ["program"]),
        "entity_id",
        F.sum("payments"),
        "bills",
    )
    takeovers = _score_takeovers(
        _closed_program_vendors(program_vendors, closed), first_payments, bills, prior
    )
    inferred = _likeliest(materialize(takeovers), closed, prior)

    is_renamed = F.col("continues").isNotNull()
    return materialize(
        closed.join(active_entities, "entity_id", "left")
        .join(inferred, "program", "left")
        .select(
            "program",
            year_from_index(F.col("last_month")).alias("last_year"),
            month_from_index(F.col("last_month")).alias("last_month_num"),
            "payments",
            F.when(is_renamed, F.col("entity_id"))
            .otherwise(F.col("candidate_id"))
            .alias("successor_entity_id"),
            F.when(is_renamed, "crosswalk")
            .when(F.col("candidate_id").isNotNull(), "vendors")
            .alias("basis"),
            *(
                F.when(~is_renamed, F.col(name)).alias(name)
                for name in ("shared_vendors", "vendor_share")
            ),
            F.when(is_renamed, 1.0)
            .otherwise(F.col("probability"))
            .alias("probability"),
        )
    )


def extend_crosswalk(
    crosswalk: DataFrame, successors: DataFrame, min_probability: float = 0.95
) -> DataFrame:
    """Upsert crosswalk rows that map closed programs to their high-confidence successors, merging their histories."""
    high_confidence = successors.where(F.col("probability") >= min_probability)
    updates = high_confidence.select("program", "successor_entity_id").toDF(
        "alias", "entity_id"
    )
    return crosswalk.join(updates, "alias", "left_anti").unionByName(updates)


def _program_lifespans(months: DataFrame) -> DataFrame:
    """Return each program's active period with ``is_current`` and ``is_closed`` flags; a sporadic one is neither."""
    # End the ledger at its last well-populated month, so that a mistyped year does not mark every program closed.
    programs_per_month = months.groupBy("month").count()
    populated_months = programs_per_month.where(
        F.col("count") * 20 >= programs_per_month.agg(F.max("count")).scalar()
    )
    inactive_months = F.lit(populated_months.agg(F.max("month")).first()[0]) - F.col(
        "last_month"
    )
    missed_payments = (
        inactive_months
        * F.col("payments")
        / (F.col("last_month") - F.col("first_month") + 1)
    )
    has_missed_payments = (missed_payments >= MISSED_PAYMENTS) & (
        F.col("active_months") >= MIN_ACTIVE_MONTHS
    )
    return (
        months.groupBy("program")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("active_months"),
            F.sum("payments").alias("payments"),
        )
        .withColumns(
            {
                "is_current": inactive_months < SILENT_MONTHS,
                "is_closed": (inactive_months >= SILENT_MONTHS) & has_missed_payments,
            }
        )
    )


def _closed_program_vendors(ties: DataFrame, closed: DataFrame) -> DataFrame:
    """Return each closed program's final-year vendors, once per ``trial``: the true closure and a false one."""
    last_month = F.col("last_month")
    yearly_bills = (
        F.col("payments")
        * 12
        / F.greatest(last_month - F.col("first_month") + 1, F.lit(12))
    )
    trials = [
        F.struct("program", F.lit(shift == 0), last_month - shift, yearly_bills).cast(
            "struct<program: string, is_true: boolean, closure: bigint, yearly_bills: double>"
        )
        for shift in (0, FALSE_CLOSURE_MONTHS)
    ]
    recent_vendors = lookup_join(ties, closed, ["program"]).where(
        F.col("until") > last_month - 12
    )
    return recent_vendors.select(
        "vendor", F.explode(F.array(*trials)).alias("trial")
    ).distinct()


def _collect_monthly_counts(
    rows: DataFrame, key: str, count_expr: Column, name: str
) -> DataFrame:
    """Collect an array of (month, count) structs per key. Its length is bounded by the number of months."""
    monthly = rows.groupBy(key, "month").agg(count_expr.alias("count"))
    return monthly.groupBy(key).agg(
        F.collect_list(F.struct("month", "count")).alias(name)
    )


def _sum_around_closure(monthly_counts: Column | str, first: int, last: int) -> Column:
    """Sum the monthly counts from ``first`` to ``last`` months after the trial's closure, inclusive."""
    in_window = F.filter(
        monthly_counts,
        lambda entry: (entry["month"] - F.col("trial.closure")).between(first, last),
    )
    return or_zero(
        F.aggregate(in_window, F.lit(0.0), lambda acc, entry: acc + entry["count"])
    )


def _takeover_log_odds(new_vendor_count: Column | int) -> Column:
    """Return the log odds added by one vendor takeover, given the school's number of new vendors in the window."""
    chance_prob = -F.expm1(
        -F.col("new_customers") * new_vendor_count / F.col("all_starts")
    )
    return F.log1p(TAKEOVER_RATE / (1 - TAKEOVER_RATE) / chance_prob).cast(
        "decimal(20,9)"
    )


def _transferred_vendors(
    trial_vendors: DataFrame, first_payments: DataFrame, prior: float
) -> DataFrame:
    """Return each trial's vendors that gained a new customer, with the trial's total vendor count as ``vendors``.

    A trial is pruned if its upper bound, where the least likely school takes over every vendor, does not exceed
    the ``prior`` log odds of no successor. Such a trial can neither yield a successor nor raise the threshold.
    """
    global_counts = (
        _collect_monthly_counts(
            first_payments.withColumn("all", F.lit(0)), "all", F.count("*"), "starts"
        )
        .select("starts")
        .scalar()
    )
    window_counts = materialize(
        lookup_join(
            trial_vendors,
            materialize(
                _collect_monthly_counts(
                    first_payments, "vendor", F.count("*"), "starts"
                )
            ),
            ["vendor"],
            "left",
        )
        .withColumn("everyone", global_counts)
        .select(
            "trial",
            "vendor",
            *(
                _sum_around_closure(name, *HANDOVER_MONTHS)
                for name in ("starts", "everyone")
            ),
        )
        .toDF("trial", "vendor", "new_customers", "all_starts")
    )
    has_new_customers = F.col("new_customers") > 0
    upper_bound = (
        F.sum(F.when(has_new_customers, _takeover_log_odds(1)))
        + F.count("*") * math.log(1 - TAKEOVER_RATE)
        + MAX_RISE_EVIDENCE
    )
    trial_stats = window_counts.groupBy("trial").agg(
        F.count("*").alias("vendors"), (upper_bound > prior).alias("is_promising")
    )
    return lookup_join(
        window_counts.where(has_new_customers),
        materialize(trial_stats.where("is_promising")),
        ["trial"],
    )


def _score_takeovers(
    trial_vendors: DataFrame, first_payments: DataFrame, bills: DataFrame, prior: float
) -> DataFrame:
    """Return the best candidate per trial and school block, with its ``log_odds`` relative to chance.

    Candidates are schools that took over at least one vendor. ``crowd`` is the total odds of the block's
    candidates divided by the best one's. A widely used supplier pairs most trials with most schools, so
    pairs are aggregated within each task and never materialized as rows.
    """
    spark = first_payments.sparkSession
    ship_package(spark)
    trials = materialize(
        _transferred_vendors(trial_vendors, first_payments, prior)
        .groupBy("trial", "vendors", "all_starts")
        .agg(F.collect_list(F.struct("vendor", "new_customers")).alias("taken"))
    )
    vendor_entry_count = trials.agg(F.sum(F.size("taken"))).first()[0] or 0
    trial_blocks, school_blocks = (
        1 + count // VENDORS_PER_BLOCK
        for count in (vendor_entry_count, first_payments.count())
    )
    school_blocks = max(
        school_blocks, spark.sparkContext.defaultParallelism // trial_blocks
    )

    def partition_by_tile(
        rows: DataFrame, trial_block: Column, school_block: Column
    ) -> DataFrame:
        with_blocks = rows.select(
            "*", trial_block.alias("across"), school_block.alias("down")
        )
        tile = (F.col("across") * school_blocks + F.col("down")).cast("int")
        return with_blocks.select(*rows.columns, tile.alias("tile")).repartitionById(
            trial_blocks * school_blocks, "tile"
        )

    def hash_to_block(num_blocks: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_blocks))

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def score_tile(trials: pa.Table, schools: pa.Table) -> pa.Table:
        results = (
            _score_block(trials, schools.sort_by("entity_id"), prior)
            if len(trials) and len(schools)
            else ()
        )
        best = pa.Table.from_struct_array(pa.array(list(results), pa.struct(TAKEOVER)))
        trial_info = trials.select(["trial", "vendors"]).take(best["row"])
        return pa.table(
            [*trial_info.columns, *best.columns[1:]],
            [*trial_info.column_names, *best.column_names[1:]],
        )

    school_vendors = first_payments.groupBy("entity_id").agg(
        F.collect_list(F.struct("vendor", "month")).alias("starts")
    )
    tiled_schools = partition_by_tile(
        school_vendors.join(bills, "entity_id"),
        replicate_to_blocks(trial_blocks),
        hash_to_block(school_blocks, "entity_id"),
    )
    tiled_trials = partition_by_tile(
        trials, hash_to_block(trial_blocks, "trial"), replicate_to_blocks(school_blocks)
    )
    score_fields = "vendors bigint, entity_id bigint, shared_vendors bigint, log_odds double, crowd double"
    schema = f"trial {trials.schema['trial'].dataType.simpleString()}, {score_fields}"
    return (
        tiled_trials.groupBy("tile")
        .cogroup(tiled_schools.groupBy("tile"))
        .applyInArrow(score_tile, schema)
    )


def _flatten_struct_lists(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per field."""
    combined = lists.combine_chunks()
    parent_indices = np.repeat(
        np.arange(len(combined)), combined.value_lengths().to_numpy()
    )
    return [
        parent_indices,
        *(field.to_numpy(False) for field in combined.flatten().flatten()),
    ]


def _score_block(trials: pa.Table, schools: pa.Table, prior: float) -> Iterator[tuple]:
    """Yield a ``TAKEOVER`` row per trial with a candidate, skipping false closures that cannot exceed ``prior``."""
    first_payments = _flatten_struct_lists(schools["starts"])
    entity_ids = schools["entity_id"].to_pylist()
    vendor_order = np.argsort(first_payments[1], kind="stable")
    school, vendor, month = (values[vendor_order] for values in first_payments)
    bill_school, bill_month, bill_counts = _flatten_struct_lists(schools["bills"])
    trial_info, (window_start, window_end) = (
        trials["trial"].combine_chunks(),
        HANDOVER_MONTHS,
    )
    closures, is_true, yearly_bills = (
        trial_info.field(name).to_numpy(False)
        for name in ("closure", "is_true", "yearly_bills")
    )
    penalties = trials["vendors"].to_numpy() * math.log(1 - TAKEOVER_RATE)
    min_support = np.where(
        is_true,
        0,
        np.maximum((prior - penalties - MAX_RISE_EVIDENCE) * SUPPORT_UNITS - 1, 0),
    )

    for closure in np.unique(closures):
        rows = np.flatnonzero(closures == closure)
        in_handover = (month >= closure + window_start) & (
            month <= closure + window_end
        )
        window_schools, window_vendors = school[in_handover], vendor[in_handover]
        trial_idx, trial_vendors, new_customers = _flatten_struct_lists(
            trials["taken"].take(rows)
        )
        lows = np.searchsorted(window_vendors, trial_vendors)
        highs = np.searchsorted(window_vendors, trial_vendors, "right")
        has_match = highs > lows
        trial_idx = trial_idx[has_match]
        lows = lows[has_match]
        highs = highs[has_match]

        customer_counts = np.ones(len(window_vendors))
        customer_counts[lows] = new_customers[has_match]
        marginal_products = (
            customer_counts[np.searchsorted(window_vendors, window_vendors)]
            * np.bincount(window_schools)[window_schools]
        )
        chance_prob = -np.expm1(
            -marginal_products / trials["all_starts"][rows[0]].as_py()
        )
        support = np.rint(
            np.log1p(TAKEOVER_RATE / (1 - TAKEOVER_RATE) / chance_prob) * SUPPORT_UNITS
        )
        relative_year = (bill_month - closure - 1) // 12
        before, after = (
            np.bincount(
                bill_school, bill_counts * (relative_year == offset), len(entity_ids)
            )
            for offset in (-1, 0)
        )
        bill_increase = after - before
        bill_volume = before + after

        vendor_slices = list(map(slice, lows.tolist(), highs.tolist()))
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(trial_idx, prepend=-1)).tolist(), len(trial_idx)]
        ):
            row, trial_slices = rows[trial_idx[start]], vendor_slices[start:end]
            matched_schools = np.concatenate(
                [window_schools[span] for span in trial_slices]
            )
            total_support = np.bincount(
                matched_schools,
                np.concatenate([support[span] for span in trial_slices]),
            )
            if not len(candidates := np.flatnonzero(total_support > min_support[row])):
                continue
            # Model bills as Poisson counts whose rate either increases by the inherited share or stays the same.
            expected_increase = yearly_bills[row] * TAKEOVER_RATE
            bill_evidence = (
                expected_increase
                * (bill_increase[candidates] - expected_increase / 2)
                / (bill_volume[candidates] + expected_increase)
            )
            vendor_evidence = total_support[candidates] / SUPPORT_UNITS + penalties[row]
            log_odds = vendor_evidence + MAX_RISE_EVIDENCE * np.tanh(
                bill_evidence / MAX_RISE_EVIDENCE
            )
            best = log_odds.argmax()
            relative_odds_sum = np.exp(log_odds - log_odds[best]).sum()
            yield row, entity_ids[candidates[best]], np.count_nonzero(
                matched_schools == candidates[best]
            ), log_odds[best], relative_odds_sum


def _likeliest(takeovers: DataFrame, closed: DataFrame, prior: float) -> DataFrame:
    """Return each program's best candidate and its posterior probability, if it is more likely than no successor.

    The prior gives "no successor" the same weight as all schools combined. When schools share
    vendors for other reasons, such as being in the same town, the false closures raise that weight.
    """
    log_odds = F.col("log_odds")
    program = F.col("trial.program").alias("program")
    placebo_scores = takeovers.where(~F.col("trial.is_true")).select(program, log_odds)
    max_scores = (
        closed.select("program", F.lit(prior))
        .union(placebo_scores)
        .toDF("program", "log_odds")
        .groupBy("program")
        .max()
    )
    threshold = max_scores.agg(
        F.percentile_approx(F.round("max(log_odds)", 1), 1 - FALSE_ALARM_SHARE)
    ).first()[0]
    no_successor_log_odds = max(prior, threshold or prior)

    true_scores = takeovers.where(F.col("trial.is_true")).withColumn("program", program)
    candidate = F.struct(
        F.col("entity_id").alias("candidate_id"),
        "shared_vendors",
        "vendors",
        log_odds.alias("best"),
    )
    best = true_scores.groupBy("program").agg(
        F.min_by(candidate, F.struct(-log_odds, "entity_id")).alias("choice")
    )
    relative_odds_sum = F.sum(F.col("crowd") * F.exp(log_odds - F.col("best"))) + F.exp(
        no_successor_log_odds - F.col("best")
    )
    return (
        lookup_join(
            true_scores.select("program", log_odds, "crowd"),
            materialize(best.select("program", "choice.*")),
            ["program"],
        )
        .where(F.col("best") > no_successor_log_odds)
        .groupBy("program", "candidate_id", "shared_vendors", "vendors", "best")
        .agg(F.round(1 / relative_odds_sum, 6).alias("probability"))
        .withColumn("vendor_share", F.col("shared_vendors") / F.col("vendors"))
    )
