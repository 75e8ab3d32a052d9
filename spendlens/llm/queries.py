"""Built-in corpus queries with production parameters. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    secret_scan,
    simhash,
    site_style,
    token_counts,
    token_files,
    toxicity,
)
from spendlens.llm.token_ids import tokenizer_file
from spendlens.plans.scratch import new_scratch_path
from spendlens.plans.sizing import spread
from spendlens.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024
PATTERN_KINDS = ("assign", "access", "hex")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one fifth of them."""
    train_labels = read(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), train_labels)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens, returning each piece with its ids and their checksum."""
    pieces = packing.pack_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), end_id=1, sequence_length=SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and whether it was held out of training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing at least half of a benchmark item, in any order, with the item and matched tiles."""
    return decontamination.benchmark_matches(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the supporting sentence ids."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(_read_documents(spark, data_dir)).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: match counts per pattern, a digest of those matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents with over 1,024 tokens."""
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files, then read them back and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        end_id=2,
    )
    contents = token_files.read_token_files(spark, output_dir)
    return contents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = site_style.extract_main_text(spread(read(spark, data_dir, "pages")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


BUILTIN_QUERIES = (
    hilbert_neighbours,
    toxicity_scores,
    benchmark_leaks,
    license_findings,
    packed_pieces,
    simhash_groups,
    secret_findings,
    document_token_counts,
    token_file_contents,
    page_main_text,
)
