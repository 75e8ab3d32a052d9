"""Audit the crosswalk from ledger programs to the roster and suggest matches for unmapped programs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero, rounded_quotient, sum_if
from spendlens.functions.names import (
    BUILDING_LABEL_PATTERN,
    fold_accents,
    lower_ascii,
    school_name,
    trigrams,
    words,
)
from spendlens.operators.attribution import (
    SCHOOLS_SCOPE,
    Books,
    Scope,
    roll_up,
    aggregate_payments,
)
from spendlens.operators.profiling import program_totals
from spendlens.operators.roster import clean_roster, has_positive_headcount
from spendlens.plans.joins import lookup_join, lookup_join_many
from spendlens.plans.projection import with_columns_once
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.set_similarity import nearest_sets
from spendlens.plans.sizing import spread

MIN_SIMILARITY = Fraction(2, 5)


def unmatched_reason() -> Column:
    """Return the reason a program from :meth:`Books.trace` matches no building, or null if it matches one."""
    return F.when(F.col("entity_id").isNull(), "no_alias").when(
        F.col("entity").isNull(), "no_entity"
    )


def reconcile_names(books: Books) -> DataFrame:
    """Label every program and building as ``matched``, ``ledger_only`` or ``roster_only``."""
    programs = books.trace(
        program_totals(books.in_scope().where(F.col("program").isNotNull()))
    )
    is_matched = unmatched_reason().isNull()
    ledger_side = materialize(
        programs.select(
            "program",
            F.when(is_matched, F.col("entity_id")).alias("entity_id"),
            "entity",
            F.when(is_matched, "matched").otherwise("ledger_only").alias("status"),
            "payments",
            "total",
        )
    )
    matched_ids = ledger_side.select("entity_id").dropna().distinct()
    roster_side = books.roster().select(
        "entity_id", "entity", F.lit("roster_only").alias("status")
    )
    return ledger_side.unionByName(
        roster_side.join(matched_ids, "entity_id", "left_anti"),
        allowMissingColumns=True,
    )


def match_coverage(books: Books) -> DataFrame:
    """Return each entity with payments, its first program by name, and the total count of matched entities."""
    programs = books.trace(books.in_scope().select("program").distinct()).where(
        F.col("entity").isNotNull()
    )
    matched = materialize(
        programs.groupBy("entity_id", "entity").agg(F.min("program").alias("program"))
    )
    return matched.withColumn("matched_entities", matched.agg(F.count("*")).scalar())


def attribution_funnel(books: Books) -> DataFrame:
    """Aggregate row counts and amounts by year and outcome: attributed to a school, or the reason for exclusion."""
    drop_reason = F.when(~books.scope.in_department(), "other_department").when(
        books.scope.blocks(F.col("program")), "blocked"
    )
    programs = books.trace(
        aggregate_payments(
            books.ledger, "year", drop_reason.alias("dropped"), "program"
        )
    )
    outcome = F.coalesce("dropped", unmatched_reason(), F.lit("attributed")).alias(
        "outcome"
    )
    return (
        programs.groupBy("year", outcome)
        .agg(
            F.sum("payments").alias("payments"),
            F.count("program").alias("programs"),
            F.sum("total").alias("total"),
        )
        .withColumn(
            "row_share",
            F.col("payments") / F.sum("payments").over(Window.partitionBy("year")),
        )
    )


def audit_crosswalk(books: Books) -> DataFrame:
    """Flag dangling and blocked aliases, and count exact matches and near matches differing only in case or spacing."""

    def normalized_key(name: str) -> Column:
        return lower_ascii(F.replace(F.col(name), F.lit(" "))).alias("loose")

    aliases = books.crosswalk.select("alias", "entity_id", normalized_key("alias"))
    payments = books.ledger.where(
        books.scope.in_department() & F.col("program").isNotNull()
    )
    programs = materialize(
        aggregate_payments(payments, F.col("program").alias("alias"))
    )
    unmatched = programs.join(aliases, "alias", "left_anti")
    near_matches = roll_up(unmatched, normalized_key("alias")).toDF(
        "loose", "near_rows", "near_total"
    )
    targets = (
        aliases.groupBy("entity_id")
        .agg((F.count("*") - 1).alias("siblings"))
        .join(
            books.entities.select("entity_id", F.lit(True).alias("in_roster")),
            "entity_id",
            "left",
        )
    )
    audited = lookup_join_many(
        aliases, {"entity_id": targets, "loose": near_matches}, "left"
    ).join(programs, "alias", "left")
    return audited.select(
        "alias",
        "entity_id",
        F.col("in_roster").isNull().alias("dangling"),
        books.scope.blocks(F.col("alias")).alias("blocked"),
        "siblings",
        or_zero("payments").alias("exact_rows"),
        or_zero("near_rows").alias("near_rows"),
        or_zero("near_total").alias("near_total"),
    )


def programs_without_alias(books: Books) -> DataFrame:
    """Return the distinct in-scope programs missing from the crosswalk."""
    programs = books.in_scope().select("program").dropna().distinct()
    return programs.join(
        books.crosswalk.select(F.col("alias").alias("program")), "program", "left_anti"
    )


@self_tidying
def closest_entities(
    programs: DataFrame,
    entities: DataFrame,
    choices: int = 3,
    threshold: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Return the top entity matches for each distinct ``program`` by trigram similarity. The search is exact."""
    queries = materialize(
        programs.select("program", trigrams(F.col("program")).alias("members"))
    )
    candidates = spread(entities).select(
        F.col("entity_id").alias("id"), trigrams(F.col("entity")).alias("members")
    )
    top_matches = materialize(nearest_sets(queries, candidates, threshold, choices))
    matched = lookup_join(queries, top_matches, ["members"])
    return matched.select(
        "program",
        F.col("place").alias("choice"),
        F.col("id").alias("entity_id"),
        "similarity",
    )


@self_tidying
def suspect_aliases(
    crosswalk: DataFrame, entities: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find aliases that are dissimilar to their target building's name and suggest the closest match, if any.

    A mistyped target silently attributes spending to the wrong school, which totals cannot detect.
    Matching ignores accents. An alias matches a name if their ``similarity`` (the trigram overlap
    coefficient, which tolerates abbreviations) meets ``threshold``, or if its first word is within a
    small edit distance of a word in the name.
    """
    aliases = lookup_join(
        spread(crosswalk), entities.select("entity_id", "entity"), ["entity_id"]
    )
    alias = fold_accents(F.col("alias"))
    entity = fold_accents(F.col("entity"))
    features = {
        "own": trigrams(alias),
        "target": trigrams(entity),
        "lead": F.get(words(alias), 0),
        "words": words(entity),
    }
    overlap = F.size(F.array_intersect("own", "target"))
    min_size = F.least(F.size("own"), F.size("target"))
    has_first_word = F.exists(
        "words",
        lambda word: F.levenshtein(word, "lead") * 3
        <= F.least(F.length("lead"), F.lit(6)),
    )
    is_dissimilar = (
        overlap * threshold.denominator < min_size * threshold.numerator
    ) & ~has_first_word
    dissimilar = materialize(
        with_columns_once(aliases, features)
        .where(is_dissimilar)
        .withColumn("program", alias)
    )

    closest = closest_entities(
        dissimilar.select("program").distinct(),
        entities.withColumn("entity", entity),
        1,
        threshold,
    )
    suggestions = closest.drop("choice").toDF(
        "program", "likelier_entity_id", "likelier_similarity"
    )
    suspects = (
        clean_roster(dissimilar)
        .withColumn("similarity", overlap / min_size)
        .join(suggestions, "program", "left")
    )
    return suspects.select(
        "alias", "entity_id", "entity", "similarity", *suggestions.columns[1:]
    )


def multi_building_summary(
    ledger: DataFrame, entities: DataFrame, scope: Scope = SCHOOLS_SCOPE
) -> DataFrame:
    """Compute spend per head for multi-building schools, whose payments are booked under the school name."""
    schools = (
        clean_roster(entities)
        .where(F.col("entity").rlike(BUILDING_LABEL_PATTERN))
        .groupBy(school_name(F.col("entity")).alias("school"))
        .agg(
            F.count("*").alias("buildings"),
            sum_if(has_positive_headcount(), "headcount").alias("headcount"),
        )
        .where(F.col("buildings") >= 2)
    )
    return (
        schools.join(
            aggregate_payments(scope.narrow(ledger), F.col("program").alias("school")),
            "school",
            "left",
        )
        .withColumns({"payments": or_zero("payments"), "total": or_zero("total")})
        .withColumn("per_head", rounded_quotient(F.col("total"), F.col("headcount")))
    )
