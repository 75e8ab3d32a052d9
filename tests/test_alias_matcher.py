"""Tests for name matching against a roster in which many building names share words."""

from __future__ import annotations

from spendlens.learning import alias_matcher
from tests.builders import books, make_building, make_payment, rows_of


def test_common_words_do_not_inflate_candidate_pairs_or_prevent_matches(
    spark, monkeypatch
):
    # Two-character words have no trigrams, so only the word-based candidate search can find these buildings.
    prefixes = [
        first + second
        for first in "abcdefghijklmnopqrstuvwxyz0123"
        for second in "abcdefghij0123456789"
    ]
    names = [f"{word} Xx Elementary School" for word in prefixes[:300]] + [
        f"{word} Yy High School" for word in prefixes[300:]
    ]
    names += ["Xx Yy Zz School", "Xx Elementary School"]
    programs = {f"{prefixes[n]} Xx Elementary Sch": n for n in range(280, 300)}
    programs |= {"Xx Yy Sch": 600, "Xx Elementary Sch": 601}
    candidate_counts = []
    original_predict = alias_matcher.predict_out_of_fold

    def count_and_predict(examples, *args):
        candidate_counts.append(examples.count())
        return original_predict(examples, *args)

    monkeypatch.setattr(alias_matcher, "predict_out_of_fold", count_and_predict)
    buildings = [make_building(entity_id, name) for entity_id, name in enumerate(names)]
    matched_df = alias_matcher.match_names(
        books(spark, [make_payment(program=name) for name in programs], buildings, [])
    )
    assert dict(rows_of(matched_df, "program", "predicted_entity_id")) == programs
    assert candidate_counts[0] <= 2 * len(programs)
