"""Toxicity scoring with a factorization machine over hashed words and stems.

In addition to a weight per term, the model learns pairwise interactions that a linear model cannot
express, such as an insult co-occurring with the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from spendlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    slice_batches,
    sanitize_text,
)
from spendlens.llm.words import Words
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, tidied

HASH_BITS = 22
STEM_LENGTHS = (3, 4, 5, 6, 7)
THRESHOLD = 0.5

# Abusive terms are bursty, so a term's first few occurrences in a text each count as evidence.
INFORMATIVE_TERM_REPEATS = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Up to ``examples_per_class`` labelled texts are sampled by a hash of their ids.

    The model keeps the ``telling_terms`` most associated with toxic texts and the ``common_terms``
    that occur most often, since these may matter only in interactions. Each has ``rank`` latent factors.
    """

    examples_per_class: int = 10_000
    telling_terms: int = 2048
    common_terms: int = 256
    rank: int = 4
    steps: int = 600


class Vocabulary:
    """The hash slots of a model's terms. A slot's position in ``slots`` is its feature index."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.slots,)

    @cached_property
    def _columns(self) -> np.ndarray:
        """Lookup table from hash slot to 1-based feature index, with 0 for out-of-vocabulary slots."""
        columns = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.slots)))
        columns[self.slots] = np.arange(1, len(self.slots) + 1)
        return columns

    def rows(self, texts: Sequence[str]) -> SparseRows:
        """Vectorize texts into log-scaled, length-normalized frequencies of in-vocabulary terms."""
        words = Words(texts)
        keys = [np.zeros(0, np.int64)]
        for text_indices, slots in _hash_terms(words):
            columns = self._columns.take(slots)
            in_vocab = np.flatnonzero(columns)
            keys.append(text_indices[in_vocab] << HASH_BITS | columns[in_vocab] - 1)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices, columns = np.divmod(unique_keys, 1 << HASH_BITS)
        values = (1 + np.log(counts)) / (1 + words.counts[text_indices] / 50) ** 0.5
        return SparseRows(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), columns, values
        )


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text_indices, hashes in words.terms(STEM_LENGTHS):
        yield text_indices, (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by :class:`TrainingSettings`, not by the data."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(self.vocabulary.rows(texts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text, without a shuffle.

    Null and empty texts are scored as having no terms, and long texts are not truncated. Every row is
    scored, including duplicates and rows with null ids. Empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        map_text_column(docs.sparkSession, model.scores, "double").alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        map_text_column(docs.sparkSession, model.scores, "double") < threshold
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Sampling, term counting, feature selection and vectorization run in Spark. Only the resulting
    sparse rows, bounded by the settings, are collected to the driver for fitting.

    Null ids and labels are ignored, and an id with both labels is toxic. Without examples of both
    classes, every text scores the same: near 1 if all are toxic, and otherwise near 0.
    """
    with tidied(docs.sparkSession):
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
        )
        labelled = materialize(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            machine = FactorizationMachine(
                5.0 if True in class_counts else -5.0, np.zeros(0), np.zeros((0, 0))
            )
            return ToxicityModel(Vocabulary(np.zeros(0, np.int64)), machine)

        examples = _build_examples(
            docs,
            _stratified_sample(labelled, class_counts, settings.examples_per_class),
        )
        terms = _select_terms(examples, settings)
        vocabulary = Vocabulary(terms["slot"].to_numpy())
        features, is_toxic = _sparse_examples(examples, vocabulary)

    # Weight examples by the inverse of their class's sampling rate to restore the class balance.
    sample_weights = np.where(
        is_toxic,
        class_counts[True] / is_toxic.sum(),
        class_counts[False] / (~is_toxic).sum(),
    )
    prior_scale = terms["freedom"].to_numpy()
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(
            features,
            is_toxic,
            sample_weights,
            prior_scale,
            settings.rank,
            settings.steps,
        ),
    )


def _stratified_sample(
    labelled: DataFrame, class_counts: dict[bool, int], per_class: int
) -> DataFrame:
    """Sample the ``per_class`` labels with the lowest hashes in each class. A pre-filter keeps the sort small."""
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    clean, toxic = (
        labelled.where(
            (F.col("toxic") == label)
            & (sample_key * class_count <= 1.2 * per_class + 100)
        )
        .orderBy(sample_key, "doc_id")
        .limit(per_class)
        for label, class_count in sorted(class_counts.items())
    )
    return F.broadcast(clean.union(toxic))


def _build_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Join texts to labels and drop near-duplicates per class, which would make all their words look predictive."""
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    example_id = F.xxhash64("doc_id", "text").alias("example")
    minhash = map_text_column(docs.sparkSession, _minhash_texts, "bigint").alias(
        "family"
    )
    hashed = materialize(texts.select(example_id, minhash, "toxic", "text"))
    canonical_ids = materialize(
        hashed.groupBy("family", "toxic")
        .agg(F.min("example").alias("example"))
        .select("example")
    )
    return lookup_join(hashed, canonical_ids, ["example"], "left_semi")


def _minhash_texts(texts: list[str]) -> np.ndarray:
    """MinHash each text's five-word shingles, so near-duplicates usually match. Shorter texts are hashed whole."""
    words = Words(texts)
    text_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max)
    np.add.at(text_hashes, words.owner, words.hashes())
    starts, shingles = words.shingles(5)
    np.minimum.at(min_hashes, words.owner[starts], shingles)
    return np.where(words.counts < 5, text_hashes, min_hashes).view(np.int64)


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Count each term's occurrences in the partition's clean and toxic texts, capped per text."""
    term_counts = np.zeros((1 << HASH_BITS, 2), np.int32)
    for batch in slice_batches(batches, "text"):
        keys = [
            text_indices << HASH_BITS | slots
            for text_indices, slots in _hash_terms(Words(batch["text"].to_pylist()))
        ]
        unique_keys, counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True
        )
        is_toxic = batch["toxic"].to_numpy(False)[unique_keys >> HASH_BITS]
        flat_indices = 2 * (unique_keys & (1 << HASH_BITS) - 1) + is_toxic
        np.add.at(
            term_counts.ravel(),
            flat_indices,
            np.minimum(counts, INFORMATIVE_TERM_REPEATS).astype(np.int32),
        )
    slots = np.flatnonzero(term_counts.view(np.int64))
    yield slots, *term_counts[slots].T


def _select_terms(examples: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Return each selected term's ``slot`` and ``freedom``, a prior scale for its weight that grows with evidence."""
    partial_counts = map_batches(
        examples.select("toxic", "text"),
        _count_terms,
        "slot bigint, clean int, toxic int",
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    term_counts = materialize(
        partial_counts.groupBy("slot").agg(
            F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")
        )
    )
    toxic_share = (
        term_counts.agg((F.sum(toxic) + 1) / (F.sum(clean + toxic) + 2)).first()[0]
        or 0.5
    )

    def llr_component(count: Column, share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((clean + toxic) * share))
        ).otherwise(0.0)

    # The evidence is a log-likelihood ratio (LLR). Among thousands of terms, some approach 7 by chance alone.
    log_odds_ratio = F.log(
        (toxic + toxic_share)
        / (clean + 1 - toxic_share)
        * ((1 - toxic_share) / toxic_share)
    )
    signed_llr = F.signum(log_odds_ratio) * (
        llr_component(toxic, toxic_share) + llr_component(clean, 1 - toxic_share)
    )
    confidence = 0.5 + 0.5 * F.tanh((signed_llr - 7) / 2)
    prior_scale = 0.1 + 2 * confidence * F.greatest(log_odds_ratio, F.lit(0.0))
    predictive = (
        term_counts.where(log_odds_ratio > 0)
        .withColumn("evidence", signed_llr)
        .orderBy(F.desc("evidence"), "slot")
    )
    frequent = term_counts.orderBy(F.desc(clean + toxic), "slot").limit(
        settings.common_terms
    )
    selected = (
        predictive.limit(settings.telling_terms)
        .drop("evidence")
        .union(frequent)
        .distinct()
    )
    return (
        selected.select("slot", prior_scale.alias("freedom")).toArrow().sort_by("slot")
    )


def _sparse_examples(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            offsets, columns, values = vocabulary.rows(batch["text"].to_pylist())
            arrays = columns.astype(np.int32), values.astype(np.float32)
            yield batch["example"], batch["toxic"], *(
                pa.ListArray.from_arrays(offsets, array) for array in arrays
            )

    schema = "example bigint, toxic boolean, columns array<int>, values array<float>"
    table = map_batches(examples, vectorize, schema).toArrow().sort_by("example")
    offsets = np.append(0, np.cumsum(pc.list_value_length(table["columns"]).to_numpy()))
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseRows(offsets, columns, values), table["toxic"].to_numpy()
