"""The corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    merkle,
    ngram_lm,
    packing,
    passages,
    periodic_runs,
    pii,
    quality,
    secret_scan,
    token_files,
    toxicity,
)
from orderflow.llm.storage import documents, materialize
from orderflow.session import job_folder


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality model keeps it."""
    measured = materialize(quality.with_measures(documents(spark, sf_dir), ["doc_id"]), "quality-measures")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_sound"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which one of its exact copies is kept."""
    return exact_dedup.duplicates(documents(spark, sf_dir))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents connected by 3-word shingle sets with a Jaccard similarity of 0.9 or more."""
    return jaccard_join.link_components(documents(spark, sf_dir), n=3, percent=90)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes that they decode to."""
    return byte_bpe.encode_and_decode(documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return packing.pack(documents(spark, sf_dir))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files and describe what the files hold."""
    folder = job_folder(spark, "token-files")
    token_files.write_tokens(documents(spark, sf_dir), folder)
    return token_files.read_tokens(spark, folder)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return ngram_lm.score(documents(spark, sf_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learnt from two thirds of the labels."""
    return toxicity.score_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan(documents(spark, sf_dir))


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words or more, and a digest of the rest."""
    cleaned = passages.drop_repeated_passages(documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Every text's most repetitive run, and digests of all its runs and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def manifest_check(docs: DataFrame, received: list[str]) -> DataFrame:
    """The manifest of docs, and whether the values that were received for each row still fold to its root.

    received names a column for each of merkle.LEAF_COLUMNS.
    """
    compared = docs.withColumn("received", merkle.leaf_digest(*[F.col(c) for c in received]))
    listed = merkle.manifest(compared, keep=["received"]).withColumn(
        "folded_root", merkle.folded_root(F.col("received"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    return listed.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
