"""Count tokens exactly without tokenizing, using a prefix scan over per-chunk state transition maps."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tasks import (
    Batches,
    Columns,
    document_key,
    map_batches,
    slice_batches,
    sanitize_text,
)
from spendlens.llm.transducer import START, State, transducer_for
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, self_tidying

DOC_TYPE = "struct<doc_id: bigint, digest: bigint, n_bytes: bigint>"
TRANSITION_TYPE = "struct<state: string, tokens: bigint>"


@self_tidying
def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for a byte-level BPE tokenizer.

    No special tokens are added, and each special token already in the text counts as one token.

    Null or empty texts have 0 bytes and 0 tokens. Long texts are distributed across tasks (see
    :func:`chunk_token_offsets`). Ids may be null, and rows are deduplicated by id and text. Empty
    input returns no rows.
    """
    last_chunks = chunk_token_offsets(docs, tokenizer_path, chunk_chars).where(
        "is_last"
    )
    return last_chunks.select(
        "doc_id",
        "n_bytes",
        (F.col("tokens_before") + F.col("tokens")).alias("n_tokens"),
    )


@self_tidying
def chunk_token_offsets(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    context_chars: int = 512,
    fan_in: int = 32,
) -> DataFrame:
    """Return one row per ``chunk`` with its offset (``tokens_before``), count (``tokens``) and ``is_last`` flag.

    Texts are split every ``chunk_chars`` characters, even mid-word. The transducer maps each
    candidate entry state of a chunk to an exit state and a token count, and a tree prefix scan with
    ``fan_in`` maps per node resolves the actual states. Candidates are derived from the preceding
    ``context_chars`` characters. If the scan hits a missing state, that text is retried with more context.
    """
    if chunk_chars < 1 or context_chars < 1 or fan_in < 2:
        raise ValueError(
            "chunk_chars and context_chars must be positive, and fan_in at least 2"
        )
    doc_key = document_key().withField(
        "n_bytes", F.octet_length(sanitize_text()).cast("long")
    )
    texts = docs.select(doc_key.alias("doc"), sanitize_text().alias("text"))

    def resolve_states(texts: DataFrame, context_chars: int) -> DataFrame:
        transition_maps = materialize(
            _build_transition_maps(texts, tokenizer_path, chunk_chars, context_chars)
        )
        max_chunks = (transition_maps.agg(F.max("chunk")).first()[0] or 0) + 1
        after = _apply_transition(F.col("before"), F.col("steps"))
        scanned = materialize(
            _scan(transition_maps, max_chunks, fan_in)
            .withColumn("after", after)
            .drop("steps")
        )
        unresolved_docs = (
            scanned.where(F.col("after.state").isNull()).select("doc").distinct()
        )
        if unresolved_docs.isEmpty():
            return scanned
        retried = resolve_states(
            lookup_join(texts, unresolved_docs, ["doc"], "left_semi"), context_chars * 8
        )
        return lookup_join(scanned, unresolved_docs, ["doc"], "left_anti").unionByName(
            retried
        )

    return resolve_states(texts, context_chars).select(
        "doc.doc_id",
        "doc.n_bytes",
        "chunk",
        F.col("before.tokens").alias("tokens_before"),
        (F.col("after.tokens") - F.col("before.tokens")).alias("tokens"),
        (F.col("after.state") == _state_key(None)).alias("is_last"),
    )


def _state_key(state: State | None) -> str:
    """Serialize a state as a map key. None represents the end of the text."""
    return "end" if state is None else ascii(tuple(state))


def _build_transition_maps(
    texts: DataFrame, tokenizer_path: str, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Compute each chunk's transition map (``steps``). Only chunks after a document's first are shuffled."""

    def build_map(
        chunk_index: int, context: str, text: str, is_last: bool
    ) -> list[tuple[str, tuple[str, int]]]:
        transducer = transducer_for(tokenizer_path)
        has_full_prefix = len(context) == chunk_index * chunk_chars
        entry_states = (
            [transducer.run(START, context)[0]]
            if has_full_prefix
            else transducer.states_after(context)
        )
        transitions = transducer.state_map(entry_states, text, is_last).items()
        return [
            (_state_key(entry), (_state_key(None if is_last else state), tokens))
            for entry, (state, tokens) in transitions
        ]

    def map_first_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            maps = [
                build_map(0, "", text[:chunk_chars], len(text) <= chunk_chars)
                for text in batch["text"].to_pylist()
            ]
            yield batch["doc"], [0] * len(batch), maps

    def split_remaining_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            chunk_rows = [
                (
                    doc,
                    start // chunk_chars,
                    text[max(start - context_chars, 0) : start],
                    chunk,
                    is_last,
                )
                for doc, text in zip(
                    batch["doc"].to_pylist(), batch["text"].to_pylist()
                )
                for start in range(chunk_chars, len(text), chunk_chars)
                for chunk, is_last in [
                    (
                        text[start : start + chunk_chars],
                        start + chunk_chars >= len(text),
                    )
                ]
            ]
            if chunk_rows:
                yield list(map(list, zip(*chunk_rows)))

    def map_remaining_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            columns = (
                batch[name].to_pylist()
                for name in ("chunk", "context", "text", "is_last")
            )
            yield batch["doc"], batch["chunk"], list(map(build_map, *columns))

    chunk_schema = (
        f"doc {DOC_TYPE}, chunk bigint, context string, text string, is_last boolean"
    )
    remaining_chunks = map_batches(
        texts.where(F.octet_length("text") > chunk_chars),
        split_remaining_chunks,
        chunk_schema,
    )
    map_schema = f"doc {DOC_TYPE}, chunk bigint, steps map<string, {TRANSITION_TYPE}>"
    return map_batches(texts, map_first_chunks, map_schema).unionByName(
        map_batches(
            remaining_chunks.repartition("doc", "chunk"),
            map_remaining_chunks,
            map_schema,
        )
    )


def _apply_transition(reached: Column, steps: Column) -> Column:
    """Return the state and token total after applying a transition map. Both are null if the state is not in the map."""
    transition = F.try_element_at(steps, reached["state"])
    return F.struct(
        transition["state"].alias("state"),
        (reached["tokens"] + transition["tokens"]).alias("tokens"),
    )


def _compose_transitions(first: Column, second: Column) -> Column:
    return F.transform_values(
        first, lambda _, reached: _apply_transition(reached, second)
    )


def _scan(transition_maps: DataFrame, max_chunks: int, fan_in: int) -> DataFrame:
    """Add each chunk's entry state and token offset as ``before``, given at most ``max_chunks`` maps per document.

    The up-sweep composes adjacent maps into their parent's map. The down-sweep propagates each
    parent's prefix through its children.
    """
    chunk_index = F.col("chunk")
    parents = (
        transition_maps.dropDuplicates(["doc", "chunk"])
        .groupBy("doc", F.expr(f"chunk div {fan_in}").alias("parent"))
        .agg(F.collect_list(F.struct("chunk", "steps")).alias("children"))
        .select(
            "doc",
            F.col("parent").alias("chunk"),
            F.array_sort(
                "children", lambda a, b: (a["chunk"] - b["chunk"]).cast("int")
            )["steps"].alias("children"),
        )
    )
    if max_chunks <= fan_in:
        parents = parents.withColumn(
            "before", F.struct(F.lit(_state_key(START)), F.lit(0)).cast(TRANSITION_TYPE)
        )
    else:
        parents = materialize(parents)
        composed = F.aggregate(
            F.slice("children", 2, fan_in), F.col("children")[0], _compose_transitions
        )
        parent_prefixes = _scan(
            parents.select("doc", "chunk", composed.alias("steps")),
            -(-max_chunks // fan_in),
            fan_in,
        )
        parents = parents.join(parent_prefixes.drop("steps"), ["doc", "chunk"])

    return parents.select("*", F.posexplode("children").alias("place", "steps")).select(
        "doc",
        (chunk_index * fan_in + F.col("place")).alias("chunk"),
        "steps",
        F.aggregate(
            F.slice("children", 1, F.col("place")), F.col("before"), _apply_transition
        ).alias("before"),
    )
