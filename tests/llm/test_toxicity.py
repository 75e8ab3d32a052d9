"""Tests for toxicity classification on held-out texts. The insults and groups are fictional."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from spendlens.llm.factorization import FactorizationMachine, SparseRows
from spendlens.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.builders import frame, rows_of
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grubnik", "snarfle", "blorpish"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "doc_id bigint, toxic int").coalesce(1)
    )


def make_toxic_text(seed: int) -> str:
    return (
        f"{random_text(seed, 40)} {' '.join(random.Random(seed).choices(INSULTS, k=2))}"
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (n, random_text(n, 40) if n % 5 else make_toxic_text(n)) for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (None, 1),
        (900, 0),
        (901, None),
        (905, 0),
        (7777, 1),
    ]
    return make_documents_df(spark, texts + edge_case_rows()), make_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(
        *examples, TrainingSettings(examples_per_class=150, steps=200)
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    rows = SparseRows(np.array([0, 0, 4, 5]), np.array([0, 2, 3, 5, 1]), rng.random(5))
    expected_logits = [
        0.3
        + x @ fm.weights
        + sum(a @ b for a, b in combinations(x[:, None] * fm.factors, 2))
        for x in rows.dense(np.arange(3), 6)
    ]
    assert fm.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-np.array(expected_logits))), rel=1e-6
    )


def test_model_generalizes_to_unseen_texts_and_insult_variants(model):
    assert model.scores([make_toxic_text(n) for n in range(1000, 1050)]).min() > 0.5
    assert model.scores([random_text(n, 10 * n) for n in range(1000, 1020)]).max() < 0.5
    assert model.scores([random_text(1, 30) + " GRUBNIKS, snarfles!"])[0] > 0.5


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    # Each word is toxic for only one of the two groups, so none of the four terms is predictive on its own.
    def make_example(n):
        word, group = n % 2, n // 2 % 2
        return (
            f"{random_text(n, 6)} {['vermin', 'weeds'][word]} {['zorbians', 'quilts'][group]}",
            int(word == group),
        )

    texts, labels = zip(*map(make_example, range(1400)))
    training_dfs = make_documents_df(
        spark, list(enumerate(texts[:1200]))
    ), make_labels_df(spark, list(enumerate(labels[:1200])))
    models = [
        train_toxicity(*training_dfs, TrainingSettings(rank=rank, steps=300))
        for rank in (4, 0)
    ]
    fm_accuracy, linear_accuracy = (
        np.mean((model.scores(texts[1200:]) >= 0.5) == labels[1200:])
        for model in models
    )
    assert fm_accuracy >= 0.95 and linear_accuracy <= 0.75


def test_model_is_independent_of_partitioning(examples, model):
    repartitioned_dfs = (df.repartition(5, "doc_id") for df in examples)
    retrained_model = train_toxicity(
        *repartitioned_dfs, TrainingSettings(examples_per_class=150, steps=200)
    )
    assert retrained_model.scores([make_toxic_text(1)]) == model.scores(
        [make_toxic_text(1)]
    )


def test_scores_all_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_suffix_row = (1, random_text(1, 20_000) + " " + " ".join(INSULTS * 100))
    docs_df = make_documents_df(spark, [*edge_case_rows(), toxic_suffix_row])
    scores = rows_of(score_toxicity(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901] == dict(scores)[902]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows_of(
        filtered_df, "doc_id", "text"
    ) == sort_rows(edge_case_rows())
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "is_toxic"),
    [([], False), ([(1, 1)], True), ([(1, 1), (2, 0), (3, 0)], False)],
)
def test_prediction_is_constant_when_training_data_has_no_features(
    spark, marks, is_toxic
):
    model = train_toxicity(
        make_documents_df(spark, [(1, None), (2, ""), (3, "?")]),
        make_labels_df(spark, marks),
    )
    assert {score >= 0.5 for score in model.scores(["", "words"])} == {is_toxic}
