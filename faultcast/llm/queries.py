"""Jobs that run the corpus operators on a warehouse's ``documents`` and ``labels`` tables.

Each job returns one row per document. Most return digests instead of full texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm.bpe import with_round_trip
from faultcast.llm.classifier import QualityModel, train
from faultcast.llm.columns import text_bytes, valid_text
from faultcast.llm.exact_dedup import with_duplicate_groups
from faultcast.llm.jaccard_join import JaccardJoin
from faultcast.llm.line_dedup import remove_duplicate_chunks
from faultcast.llm.mixing import MixConfig
from faultcast.llm.periodic_runs import with_collapsed_runs
from faultcast.llm.quality_rules import (
    compute_language_bounds,
    with_text_metrics,
    with_quality_flags,
)
from faultcast.llm.records import RecordFiles
from faultcast.llm.suffix_dedup import remove_duplicate_substrings
from faultcast.runtime import materialize
from faultcast.sources.storage import Folder
from faultcast.sources.tables import read_table

TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_copies=2)
MIN_QUALITY = 0.3
EOS_TOKEN_ID = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at 80% Jaccard similarity."""
    return JaccardJoin().run(_read_texts(spark, data_dir)).documents


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return with_round_trip(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(array_join(cast(token_ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_duplicate_chunks(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    plan = TRAINING_MIX.plan(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    scored = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report the removed spans and remaining text."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed as n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
        "removed_spans",
        "zeroifnull(try_divide(n_removed, length(kept_bytes) + n_removed)) as removed_share",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokeniser fertility and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics_df = materialize(with_text_metrics(docs).drop("text"))
    flagged_df = with_quality_flags(metrics_df, compute_language_bounds(metrics_df))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return flagged_df.select(
        *leading_columns, *flagged_df.drop(*leading_columns).columns
    )


def token_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token id records, then read them back and summarise each record."""
    files = RecordFiles(Folder.for_job(spark, output_dir))
    files.write(_read_texts(spark, data_dir), EOS_TOKEN_ID)
    n_tokens = "bigint(size(token_ids)) as n_tokens"
    return files.read().selectExpr("doc_id", "start", n_tokens, "ids_crc32")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the copy to keep."""
    digest = F.sha2(text_bytes(), 256).alias("text_sha256")
    grouped = with_duplicate_groups(_read_texts(spark, data_dir))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", digest)


def loop_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its run with the most repeats, and two digests.

    ``runs_sha256`` hashes all runs, one per line. ``collapsed_sha256`` hashes the remaining words,
    joined by single spaces.
    """
    best_expr = "if(run.length * best.period > best.length * run.period, run, best)"
    line_expr = r"concat_ws(',', run.start, run.length, run.period) || '\n'"
    normalized = F.trim(
        F.regexp_replace(valid_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    collapsed = with_collapsed_runs(docs.select("doc_id", "text")).withColumns(
        {
            "best": F.expr(
                f"aggregate(runs, get(runs, 0), (best, run) -> {best_expr})"
            ),
            "collapsed_sha256": F.sha2(normalized, 256),
        }
    )
    return collapsed.selectExpr(
        "doc_id",
        "bigint(size(runs)) as n_runs",
        "best.*",
        "1000 * best.length div best.period as exponent_milli",
        f"sha2(array_join(transform(runs, run -> {line_expr}), ''), 256) as runs_sha256",
        "collapsed_sha256",
        "n_dropped",
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model on ``labels.quality``, holding out 20% of the ids for evaluation."""
    return train(docs, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
