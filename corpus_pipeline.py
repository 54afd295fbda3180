"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py WAREHOUSE OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse directory. All but
the last preserve the input columns, whatever their names. Null text is treated as empty, text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm.bpe import with_round_trip
from faultcast.llm.columns import WORD_PATTERN, nest_row, unnest_row, valid_text
from faultcast.llm.jaccard_join import JaccardJoin
from faultcast.llm.line_dedup import remove_duplicate_chunks
from faultcast.llm.queries import MIN_QUALITY, TRAINING_MIX, fit_quality_model
from faultcast.runtime import build_session
from faultcast.sources.storage import Folder
from faultcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the warehouse's labels and drop low-scoring documents.

    Texts without words all get the same score, and duplicate rows are kept or dropped together. If
    there are no labels, every document is kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = model.score(nest_row(docs, text=F.col("text")))
    return unnest_row(scored_df.where(F.col("score") >= MIN_QUALITY))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars`` and drop documents that lose all words.

    The first occurrence is kept, with null ids sorting first. Texts that had no words to begin with
    are also kept, and rows with the same id and text count as one occurrence.
    """
    nested_df = nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    nested_df = nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    deduped_df = remove_duplicate_chunks(nested_df).where(should_keep)
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unnest_row(deduped_df, **updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Texts without words and rows with a null id never match and are kept. Among rows that share an
    id, the one whose text sorts first is kept.
    """
    return JaccardJoin().one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``.

    A null source is treated as a source of its own, and is ordered last when assigning weights.
    """
    return TRAINING_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``is_lossless``.

    Null or empty text has no token ids, and duplicate rows are preserved. Other columns are passed
    through unless they have one of those three names.
    """
    encoded_df = with_round_trip(nest_row(docs, text=F.col("text")))
    return unnest_row(
        encoded_df,
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        is_lossless=F.col("decoded") == valid_text().cast("binary"),
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` table, writing each result as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = Folder.for_job(
        spark, output_dir, docs, read_table(spark, sf_dir, "labels")
    )
    for name, stage in STAGES:
        docs = (output / name).table(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "warehouse", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.warehouse, arguments.output)
