"""Queries that run the corpus operators on a directory of tables with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.llm.decontamination import detect_contamination
from firmpanel.llm.language import fit_language_model, identify_languages
from firmpanel.llm.licenses import scan_licenses
from firmpanel.llm.mixing import assign_round_robin_weights, plan_mix
from firmpanel.llm.near_duplicates import cluster_near_duplicates
from firmpanel.llm.quality import evaluate_quality
from firmpanel.llm.quality_classifier import fit_quality_model, score_quality
from firmpanel.llm.secret_scan import RANDOM_KIND, scan_secrets
from firmpanel.llm.substrings import remove_repeated_passages
from firmpanel.llm.tables import doc_id
from firmpanel.llm.token_files import read_token_files, write_token_files
from firmpanel.llm.tokenizing import resolve_vocabulary_path
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(join_path(tables_dir, "documents.parquet"))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into the corpus: ``item_id`` and ``text``."""
    return spark.read.parquet(join_path(tables_dir, "benchmark.parquet"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = bad)."""
    return spark.read.parquet(join_path(tables_dir, "labels.parquet"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that share 13 of 16 consecutive words with a benchmark item."""
    return detect_contamination(
        read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and report what was removed from each document."""
    cleaned = remove_repeated_passages(
        read_documents(spark, tables_dir), window_words=35
    )
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256, "removed")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licenses, detected by name (the *base* columns) or by notice text.

    ``score`` is the highest template containment, 1 if a license is named, and 0 if none is found.
    """
    mention_labels = F.col("mentions.label")
    mention_starts = F.col("mentions.start")

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    score = F.greatest(
        F.array_max("notices.containment"), (F.size(mention_labels) > 0).cast("double")
    )
    return scan_licenses(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(mention_labels).cast("long").alias("n_base"),
        F.array_min(mention_starts).alias("first_word"),
        F.array_max(mention_starts).alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, "notices.label")).alias("labels"),
        score.alias("score"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document with round-robin source weights of 1, 2 and 3."""
    docs = read_documents(spark, tables_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, assign_round_robin_weights(docs, WEIGHT_CYCLE)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset and checksum."""
    return store_and_index(
        read_documents(spark, tables_dir), new_scratch_path(spark, "tokens")
    )


def store_and_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write token files with the standard tokenizer, then read them back to index each document."""
    write_token_files(
        docs, folder, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    tokenized_docs = read_token_files(docs.sparkSession, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, tables_dir)
    fold = F.crc32(doc_id().cast("string")) % 4
    model = fit_language_model(docs.filter(fold != 2))
    return identify_languages(docs, model).select(
        doc_id(), fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the standard quality rules; ``base_failed`` flags short or repetitive documents."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    )
    return evaluate_quality(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based findings."""

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_finding(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

    pattern_findings = F.filter(
        "findings", lambda finding: finding["kind"] != RANDOM_KIND
    )
    return scan_secrets(
        read_documents(spark, tables_dir), resolve_vocabulary_path(TOKEN_RANKS_FILE)
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            F.array_join(F.transform(pattern_findings, format_finding), ","), 256
        ).alias("base_sha256"),
        F.array_join(F.transform("findings", format_finding), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% ``held_out`` split."""
    docs = read_documents(spark, tables_dir)
    held_out = (F.crc32(doc_id().cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(docs, read_labels(spark, tables_dir).filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        doc_id(), held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
