"""Record linkage between a new roster edition and known buildings, without relying on ids.

A building may be renamed, moved or resized, but rarely all at once. Candidate pairs are therefore
blocked on name, address or location, then scored on each attribute that is non-null on both sides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.functions.names import any_of, clean_name, fold_accents
from spendlens.operators.roster import has_coordinates
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_last_preceding_value
from spendlens.plans.scratch import materialize, self_tidying

# Per attribute: (points added for a match, points subtracted for a mismatch).
MATCH_WEIGHTS = {
    "name": (6, 3),
    "street": (4, 1),
    "spot": (3, 1),
    "entity_type": (1, 3),
    "band": (1, 3),
    "size": (1, 2),
}
MIN_SCORE = 3

PRIMARY_ATTRIBUTES = ("name", "street", "spot")
SECONDARY_ATTRIBUTES = ("entity_type", "band")

# Headcounts match within this fraction of the larger; coordinates match if equal when rounded to this many decimals.
SIZE_TOLERANCE = 0.25
COORDINATE_DECIMALS = 4


@self_tidying
def link_buildings(edition: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``linked_entity_id`` to ``edition``: the id of the matching building in ``entities``, or null if it is new.

    Only roster attributes are compared, and nulls do not affect the score. Ties are broken by
    closest headcount, then by lowest id.
    """
    new_records = materialize(edition.withColumn("new", _normalized_attributes()))
    known_records = materialize(
        entities.select("entity_id", _normalized_attributes().alias("old"))
    )
    candidates = _candidate_pairs(new_records.select("new").distinct(), known_records)
    headcount_diff = F.abs(F.col("new.headcount") - F.col("old.headcount"))
    links = (
        lookup_join(materialize(candidates), known_records, ["entity_id"])
        .withColumn("score", _match_score(headcount_diff))
        .where(F.col("score") >= MIN_SCORE)
        .groupBy("new")
        .agg(
            F.min_by(
                "entity_id",
                F.struct(
                    -F.col("score"),
                    headcount_diff.isNull(),
                    headcount_diff,
                    "entity_id",
                ),
            ).alias("linked_entity_id")
        )
    )
    return lookup_join(new_records, materialize(links), ["new"], "left").select(
        *edition.columns, "linked_entity_id"
    )


def _candidate_pairs(new_records: DataFrame, known_records: DataFrame) -> DataFrame:
    """Generate (``new``, ``entity_id``) candidate pairs that always include each record's best match.

    Buildings are grouped by blocking key and by which attributes are null. For the key made of all attributes
    that a record shares with its best match, others in the group can only score lower because of headcount.
    Each group therefore contributes the nearest headcount above and below, plus its lowest id for when
    headcounts cannot be compared.
    """
    group_cols = ["key", "lacking"]
    min_entity_id = F.min("entity_id").alias("entity_id")
    null_attributes = F.concat_ws(
        " ",
        *(
            F.when(F.col("old")[name].isNull(), name)
            for name in PRIMARY_ATTRIBUTES + SECONDARY_ATTRIBUTES
        ),
    )
    keyed = known_records.select(
        "entity_id",
        "old.headcount",
        null_attributes.alias("lacking"),
        _blocking_keys("old"),
    )
    headcounts = materialize(keyed.groupBy(*group_cols, "headcount").agg(min_entity_id))
    has_headcount = F.col("headcount").isNotNull().alias("is_sized")
    groups = materialize(
        headcounts.groupBy(*group_cols, has_headcount).agg(
            min_entity_id, F.count("*").alias("sizes")
        )
    )
    key_matches = materialize(
        lookup_join(new_records.select("new", _blocking_keys("new")), groups, ["key"])
    )

    ambiguous = key_matches.where(F.col("sizes") > 1).select(
        *group_cols, "new.headcount", "new"
    )
    combined = materialize(
        ambiguous.unionByName(headcounts, allowMissingColumns=True).dropna(
            subset="headcount"
        )
    )
    is_new_record = F.col("new").isNotNull()
    candidates = key_matches.select("new", "entity_id")
    for direction in (F.asc, F.desc):
        with_nearest = add_last_preceding_value(
            combined,
            group_cols,
            [direction("headcount"), is_new_record],
            F.col("entity_id"),
            "near",
            combined,
        )
        candidates = candidates.union(
            with_nearest.where(is_new_record & F.col("near").isNotNull()).select(
                "new", "near"
            )
        )
    return candidates.distinct()


def _normalized_attributes() -> Column:
    """Normalize building attributes for differences between editions: case, punctuation, accents, coordinate signs."""

    def normalize_text(text: Column) -> Column:
        return F.nullif(
            F.regexp_replace(F.lower(fold_accents(text)), r"[^\p{L}\p{N}]+", ""),
            F.lit(""),
        )

    headcount = F.col("headcount").cast("bigint")
    coordinates = F.array(
        *(
            F.round(F.abs(name), COORDINATE_DECIMALS)
            for name in ("latitude", "longitude")
        )
    )
    return F.struct(
        normalize_text(clean_name(F.col("entity"))).alias("name"),
        normalize_text(F.col("address")).alias("street"),
        F.when(has_coordinates(), coordinates).alias("spot"),
        "entity_type",
        "band",
        headcount.alias("headcount"),
    )


def _blocking_keys(side: str) -> Column:
    """Explode into one hashed blocking key per combination of non-null attributes that includes a primary one."""

    def powerset(names: tuple[str, ...]) -> list[tuple[str, ...]]:
        return [
            subset
            for size in range(len(names) + 1)
            for subset in combinations(names, size)
        ]

    def build_key(names: tuple[str, ...]) -> Column:
        values = [F.col(f"{side}.{name}") for name in names]
        return F.when(
            ~any_of(value.isNull() for value in values),
            F.xxhash64(F.lit(" ".join(names)), *values),
        )

    keys = (
        build_key(primary + secondary)
        for primary in powerset(PRIMARY_ATTRIBUTES)[1:]
        for secondary in powerset(SECONDARY_ATTRIBUTES)
    )
    return F.explode(F.array_compact(F.array(*keys))).alias("key")


def _match_score(headcount_diff: Column) -> Column:
    matches = {
        name: F.col("new")[name] == F.col("old")[name]
        for name in PRIMARY_ATTRIBUTES + SECONDARY_ATTRIBUTES
    }
    matches["size"] = headcount_diff <= SIZE_TOLERANCE * F.greatest(
        "new.headcount", "old.headcount"
    )
    points = (
        F.when(matches[name], reward).when(~matches[name], -penalty)
        for name, (reward, penalty) in MATCH_WEIGHTS.items()
    )
    return sum(map(or_zero, points))
