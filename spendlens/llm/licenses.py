"""Sentence-level licence detection using native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.license_rules import (
    KEYWORDS,
    LEGAL_CUE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from spendlens.llm.tasks import sanitize_text
from spendlens.plans.projection import with_columns_once

UNKNOWN = "unknown"

# Terminal punctuation (except in "v. 2.0"), a line that is blank apart from comment markers, or an SPDX tag's line end.
SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;-]*\n|\n(?<=SPDX-License-Identifier:[^\n]{1,80}\n)"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_cue: str = LEGAL_CUE,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, its detected ``licenses`` and the supporting ``sentence_ids``.

    Each sentence is normalised and mapped to the ids of the ``sentence_patterns`` it matches, or to
    "unknown" if it only matches ``legal_cue``. The ``rules`` are applied to that sequence in order and
    consume the sentences they match, so a missing, added or reordered clause changes the result.
    ``unmatched_ids`` lists the ids that no rule consumed, for review. No shuffle is required.

    ``keywords`` is only a performance prefilter: every known sentence must contain one. If it is
    empty, all text is checked.

    Licences are deduplicated and listed in order of appearance. Null or empty text yields empty
    lists, and long text is not truncated. Every input row produces an output row, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    text = F.col("text")
    keyword_pattern = f"(?i){'|'.join(map(re.escape, keywords))}"

    def is_candidate(fragment: Column) -> Column:
        return fragment.rlike(keyword_pattern) | fragment.rlike(legal_cue)

    def parse_sentence(sentence: Column) -> Column:
        return F.struct(
            _normalize(sentence).alias("words"),
            sentence.rlike(legal_cue).alias("is_legal"),
        )

    sentences = F.transform(
        F.filter(F.split(text, SENTENCE_END), is_candidate), parse_sentence
    )
    matched_ids = F.transform(
        sentences,
        lambda s: _match_sentence_ids(s["words"], s["is_legal"], sentence_patterns),
    )
    sentence_ids = F.when(is_candidate(text), F.flatten(matched_ids)).otherwise(
        F.array().cast("array<string>")
    )
    tagged_docs = with_columns_once(
        docs.select("doc_id", sanitize_text().alias("text")),
        {"sentence_ids": sentence_ids},
    )

    sequence = F.concat_ws(
        "",
        F.transform(
            "sentence_ids", lambda name: F.concat(F.lit("<"), name, F.lit(">"))
        ),
    )
    rewritten = F.when(
        F.size("sentence_ids") > 0, _apply_rules(rules, sequence)
    ).otherwise("")
    return with_columns_once(tagged_docs, {"rewritten": rewritten}).select(
        "doc_id",
        F.array_distinct(F.regexp_extract_all("rewritten", F.lit(r"\[(.*?)\]"))).alias(
            "licenses"
        ),
        "sentence_ids",
        F.regexp_extract_all("rewritten", F.lit("<(.*?)>")).alias("unmatched_ids"),
    )


def _normalize(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(
    sentence: Column, is_legal: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    matched_ids = F.concat_ws(
        " ",
        *(
            F.when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        ),
    )
    return F.array_remove(
        F.split(
            F.regexp_replace(
                matched_ids, "^$", F.when(is_legal, UNKNOWN).otherwise("")
            ),
            " ",
        ),
        "",
    )


def _apply_rules(rules: Sequence[LicenseRule], sequence: Column) -> Column:
    """Rewrite a sequence such as ``<a><b>``, replacing the sentence ids that each rule matches with ``[licence]``."""

    def build_pattern(rule: LicenseRule) -> str:
        names = rule.sentences.split()
        return "".join(
            f"(?:<{re.escape(name.rstrip('?'))}>)" + "?" * name.endswith("?")
            for name in names
        )

    replacements = F.array(
        *(
            F.array(F.lit(build_pattern(rule)), F.lit(f"[{rule.license}]"))
            for rule in rules
        )
    )
    return F.aggregate(
        replacements,
        sequence,
        lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]),
    )
