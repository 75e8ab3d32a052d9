"""Match program names to buildings with a model trained on the manually curated crosswalk.

Candidates come from three exact searches over the distinct roster names: name equality, trigram
overlap, and word overlap after typo correction. A logistic regression, trained on positive and
negative candidates labelled by the crosswalk, then scores every candidate.

High-frequency words such as "elementary school" do not identify a building. A building with such words
becomes a candidate through its other words or its trigrams, or if it has no other non-generic word.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.functions.names import GENERIC_WORDS, clean_name, fold_accents
from spendlens.learning.folds import predict_out_of_fold
from spendlens.operators.attribution import Books, deduplicate_crosswalk
from spendlens.operators.matching import closest_entities, programs_without_alias
from spendlens.plans.joins import lookup_join, lookup_join_many
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.sizing import spread

MIN_WORD_SIMILARITY = Fraction(1, 8)
MIN_LENGTH_FOR_SLIPS = 5
MIN_CONFIDENCE = 0.25

# A word or word combination is frequent if it occurs in more than this many distinct roster names.
CROWD_NAMES = 256


@self_tidying
def match_names(
    books: Books, folds: int = 3, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Predict the building for every alias (out of fold) and for every program without an alias.

    An exact match on the cleaned name always takes precedence. Ties are broken by lowest id.
    """
    labelled = deduplicate_crosswalk(books.crosswalk).join(
        books.entities, "entity_id", "left_semi"
    )
    names = materialize(
        labelled.withColumnRenamed("entity_id", "known_entity_id")
        .unionByName(programs_without_alias(books), allowMissingColumns=True)
        .withColumn("name_words", _words(F.col("program")))
    )
    roster = materialize(
        books.roster().select(
            "entity_id", "entity", _words(F.col("entity")).alias("entity_words")
        )
    )
    targets = roster.select("entity_id", "entity").toDF(
        "known_entity_id", "known_entity"
    )
    programs = materialize(
        lookup_join(names, targets, ["known_entity_id"], "left")
        .join(_match_roster_words(names, roster), "program", "left")
        .withColumn("name_trigrams", _trigrams("name_words"))
    )
    # Deduplicate by name, keeping the lowest id: identical names get the same score, and ties go to the lowest id.
    deduplicated_roster = roster.groupBy("entity", "entity_words").agg(
        F.min("entity_id").alias("entity_id")
    )
    entities = materialize(
        deduplicated_roster.withColumn("entity_trigrams", _trigrams("entity_words"))
    )
    pairs = spread(materialize(_candidate_pairs(programs, entities)))

    is_exact = clean_name(F.col("program")) == F.col("entity")
    examples = materialize(
        lookup_join_many(pairs, {"program": programs, "entity_id": entities}).select(
            "program",
            "entity_id",
            is_exact.alias("is_exact"),
            (F.col("entity") == F.col("known_entity")).cast("double").alias("label"),
            _similarity_features(
                F.col("name_words"), F.col("entity_words"), F.col("reading"), is_exact
            ).alias("likeness"),
        )
    )
    sort_key = F.struct(~F.col("is_exact"), -F.col("confidence"), "entity_id")
    best_matches = (
        predict_out_of_fold(examples, "program", _fit_and_predict, folds)
        .where(F.col("is_exact") | (F.col("confidence") >= min_confidence))
        .groupBy("program")
        .agg(F.min_by("entity_id", sort_key), F.min_by("confidence", sort_key))
        .toDF("program", "predicted_entity_id", "confidence")
    )
    return materialize(
        names.select("program", "known_entity_id").join(best_matches, "program", "left")
    )


def _words(name: Column) -> Column:
    """Tokenize a name into lowercase, accent-folded runs of Unicode letters and digits."""
    return F.regexp_extract_all(
        F.lower(fold_accents(name)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _remove_generic_words(words: Column | str) -> Column:
    return F.array_except(words, F.lit(list(GENERIC_WORDS)))


def _trigrams(words: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            F.array_join(_remove_generic_words(words), " "), F.lit(r"(?=(\S{3}))")
        )
    )


def _deletion_variants(word: Column) -> Column:
    """Explode a word into itself and, if it is long enough, its single-character deletions.

    Words that are one typo apart share a variant.
    """
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda pos: F.overlay(word, F.lit(""), pos, 1),
    )
    variants = F.when(F.length(word) >= MIN_LENGTH_FOR_SLIPS, deletions).otherwise(
        F.array()
    )
    return F.explode(F.array_union(F.array(word), variants))


def _match_roster_words(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Find the roster words in each program name, tolerating a typo or an extra space.

    The ``reading`` column lists the matched words with their roster frequencies (``holders``).
    """
    vocabulary = (
        roster.select(F.explode(_remove_generic_words("entity_words")).alias("word"))
        .groupBy("word")
        .count()
    )
    variant_index = materialize(
        vocabulary.withColumn("spelling", _deletion_variants(F.col("word")))
    )
    words = F.col("name_words")
    bigrams = F.array_compact(
        F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, b))
    )
    program_words = spread(names).select(
        "program",
        F.explode(_remove_generic_words(F.concat(words, bigrams))).alias("written"),
    )
    matches = lookup_join(
        program_words.withColumn("spelling", _deletion_variants(F.col("written"))),
        variant_index,
        ["spelling"],
    )
    entry = F.struct("word", F.col("count").alias("holders"))
    return matches.groupBy("program").agg(F.collect_set(entry).alias("reading"))


def _candidate_pairs(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the distinct (``program``, ``entity_id``) pairs whose names are equal or meet a similarity threshold."""
    exact_matches = lookup_join(
        names.withColumn("entity", clean_name(F.col("program"))), roster, ["entity"]
    )
    trigram_matches = closest_entities(names, roster, choices=max(roster.count(), 1))
    word_matches = _pairs_by_word_overlap(names, roster)
    pair_columns = ["program", "entity_id"]
    return (
        exact_matches.select(*pair_columns)
        .union(word_matches.select(*pair_columns))
        .union(trigram_matches.select(*pair_columns))
        .distinct()
    )


def _pairs_by_word_overlap(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Return pairs that meet the Jaccard similarity threshold on either all words or non-generic words only."""
    generic_words = F.array_intersect("name_words", F.lit(list(GENERIC_WORDS)))
    program_words = spread(names).select(
        "program",
        F.array_union(generic_words, F.coalesce("reading.word", F.array())).alias(
            "read"
        ),
    )
    entity_words = roster.select(
        "entity_id", F.array_distinct("entity_words").alias("held")
    )
    word_counts = (
        entity_words.select(F.explode("held").alias("word")).groupBy("word").count()
    )
    frequent_words = materialize(word_counts.where(F.col("count") > CROWD_NAMES))
    program_words, entity_words = (
        materialize(
            lookup_join(
                df.withColumn("word", F.explode(words_column)),
                frequent_words,
                ["word"],
                "left",
            )
        )
        for df, words_column in ((program_words, "read"), (entity_words, "held"))
    )

    def is_similar(left: Column, right: Column) -> Column:
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = F.size(F.array_union(left, right))
        return (intersection_size > 0) & (
            intersection_size * MIN_WORD_SIMILARITY.denominator
            >= union_size * MIN_WORD_SIMILARITY.numerator
        )

    is_rare = F.col("count").isNull()
    pair_columns = ["program", "entity_id", "read", "held"]
    rare_word_pairs = lookup_join(
        program_words.where(is_rare),
        entity_words.where(is_rare).drop("count"),
        ["word"],
    ).select(*pair_columns)
    frequent_word_pairs = _pairs_by_frequent_words(
        program_words.where(~is_rare), entity_words.where(~is_rare)
    ).select(*pair_columns)
    left, right = F.col("read"), F.col("held")
    return rare_word_pairs.union(frequent_word_pairs).where(
        is_similar(left, right)
        | is_similar(_remove_generic_words(left), _remove_generic_words(right))
    )


def _pairs_by_frequent_words(
    program_words: DataFrame, entity_words: DataFrame
) -> DataFrame:
    """Return pairs whose shared frequent words are rare in combination or cover all the building's non-generic words.

    Names are grouped by their set of frequent words, and the groups are compared instead of individual names.
    """
    word_set = F.sort_array(F.collect_set("word"))
    programs = materialize(
        program_words.groupBy("program", "read").agg(word_set.alias("name_family"))
    )
    entities = entity_words.groupBy("entity_id", "held").agg(word_set.alias("words"))
    has_only_common_words = (
        F.size(F.array_except(_remove_generic_words("held"), "words")) == 0
    )
    entities = materialize(
        entities.withColumn(
            "family", F.struct("words", has_only_common_words.alias("is_plain"))
        )
    )

    program_groups = (
        programs.select("name_family")
        .distinct()
        .withColumn("word", F.explode("name_family"))
    )
    entity_groups = (
        entities.groupBy("family").count().withColumn("word", F.explode("family.words"))
    )
    group_pairs = materialize(
        lookup_join(
            spread(materialize(program_groups)), materialize(entity_groups), ["word"]
        )
        .withColumn("shared", F.array_intersect("name_family", "family.words"))
        .where(F.col("word") == F.array_min("shared"))
    )
    overlaps = group_pairs.groupBy("name_family", "shared").agg(
        F.sum("count").alias("holders")
    )
    support_counts = (
        overlaps.drop("holders")
        .join(overlaps.toDF("name_family", "wider", "members"), "name_family")
        .where(F.size(F.array_except("shared", "wider")) == 0)
        .groupBy("name_family", "shared")
        .agg(F.sum("members").alias("holders"))
    )
    is_fully_covered = F.col("family.is_plain") & (
        F.size(F.array_except(_remove_generic_words("family.words"), "shared")) == 0
    )
    candidate_groups = group_pairs.join(
        support_counts, ["name_family", "shared"]
    ).where((F.col("holders") <= CROWD_NAMES) | is_fully_covered)
    candidates = lookup_join(
        entities,
        materialize(candidate_groups.select("name_family", "family")),
        ["family"],
    )
    return lookup_join(
        programs,
        materialize(candidates.select("name_family", "entity_id", "held")),
        ["name_family"],
    )


def _similarity_features(
    name_words: Column, entity_words: Column, matched_words: Column, is_exact: Column
) -> Column:
    """Build a candidate pair's feature array. Each feature ranges from 0 (dissimilar) to 1 (similar)."""

    def edit_similarity(left: Column, right: Column) -> Column:
        return 1 - F.levenshtein(left, right) / F.greatest(
            F.length(left), F.length(right), F.lit(1)
        )

    def overlap_ratios(left: Column, right: Column) -> list[Column]:
        intersection_size = F.size(F.array_intersect(left, right))
        return [
            intersection_size / F.greatest(F.size(side), F.lit(1))
            for side in (left, right)
        ]

    def first_word_similarity(left: Column, right: Column) -> Column:
        return or_zero(
            F.array_max(
                F.transform(right, lambda word: edit_similarity(F.get(left, 0), word))
            )
        )

    shared_words = F.filter(
        matched_words, lambda entry: F.array_contains(entity_words, entry["word"])
    )
    return F.array(
        *overlap_ratios(F.col("name_trigrams"), F.col("entity_trigrams")),
        *overlap_ratios(name_words, entity_words),
        edit_similarity(F.array_join(name_words, " "), F.array_join(entity_words, " ")),
        first_word_similarity(name_words, entity_words),
        first_word_similarity(entity_words, name_words),
        or_zero(1 / F.array_min(shared_words["holders"])),
        is_exact.cast("double"),
    )


def _fit_and_predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Score ``held_out`` with logistic regression, or with the feature mean if ``training`` lacks either class."""
    training = training.dropna(subset="label")
    if training.select("label").distinct().count() < 2:
        confidence = F.aggregate(
            "likeness", F.lit(0.0), lambda total, value: total + value
        ) / F.size("likeness")
    else:
        features = array_to_vector("likeness")
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
            training.withColumn("features", features)
        )
        held_out = model.transform(held_out.withColumn("features", features))
        confidence = vector_to_array("probability")[1]
    return held_out.select(
        "program", "entity_id", "is_exact", F.round(confidence, 6).alias("confidence")
    )
