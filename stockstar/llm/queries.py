"""The text operators applied to the ``documents`` table of a folder, with production settings.

Every function takes a session and a folder of Parquet tables and returns one row for each row of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstar.llm import exact_dedup, lattice_lm, line_dedup, mixing, near_dups, passage_dedup, periodic_runs, piece_codec, quality, secrets, token_counts, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def model_path() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_fold(folds: int, fold: int) -> Column:
    """A fixed share of the documents, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % similarity of their three-word shingles."""
    return near_dups.near_groups(documents(spark, folder), words=3, percent=90)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, folder), model_path(), limit=4096)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, by limits that follow their language and source."""
    return quality.judge(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out from training."""
    return lattice_lm.score_texts(documents(spark, folder), in_fold(7, 2), model_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources share the words 1 : 2 : 3."""
    return mixing.mix(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that three or more documents share."""
    return line_dedup.without_repeats(documents(spark, folder), min_chars=20, min_docs=3, with_text=False)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, checked by decoding them."""
    return piece_codec.encode(documents(spark, folder), model_path())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens left in documents."""
    return secrets.find_secrets(documents(spark, folder))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel | None:
    """Learnt from the labelled documents but for the fifth that is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.learn(docs, labels.where(~in_fold(5, 0)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, folder)
    rows = docs.select("doc_id", F.coalesce(in_fold(5, 0), F.lit(False)).alias("held_out"), "text")
    return toxicity.score(rows, toxicity_model(spark, docs, folder)).drop("text")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and which one stays."""
    return exact_dedup.exact_groups(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return passage_dedup.without_repeats(documents(spark, folder), length=35, with_text=False)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, its longest one, and hashes of all runs and of the collapsed
    text. Of equally long runs the first counts, then the one with the shorter period."""
    found = periodic_runs.find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.withColumns({"best": best, "runs_sha256": F.sha2(F.array_join(lines, ""), 256), "collapsed_sha256": F.sha2("collapsed", 256)})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
