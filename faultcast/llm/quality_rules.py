"""Text quality filters based on tokeniser fertility.

A public vocabulary is a compact model of typical text: garbage splits into many short tokens,
broken encodings trigger byte fallback, and spam uses few distinct tokens. Typical values depend on
the language, so each language or script has its own bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import iter_bounded_slices
from faultcast.llm.columns import alias_columns, nest_row, unnest_row, valid_text
from faultcast.llm.text_measures import TEXT_METRICS_SCHEMA, TextProfiler
from faultcast.llm.word_cache import cache_per_worker, read_vocabulary
from faultcast.operators.joins import Lookup

MODEL_FILE = "piece_bpe_32k.model"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A text of n tokens has at most log2(n) bits of entropy. Prose stops tracking that bound at about
# this many tokens.
_ENTROPY_SATURATION_POINT = 256


class QualityBounds(NamedTuple):
    """Thresholds that a text's metrics must satisfy to pass the quality rules."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_evenness: float


# Loose bounds for the default vocabulary, which has subword tokens for Latin and Cyrillic, single
# characters for the other listed scripts, and mostly byte fallback for the rest.
SCRIPT_BOUNDS = {
    "Latin": QualityBounds(0.9, 7.0, 0.4, 0.62),
    "Cyrillic": QualityBounds(1.1, 6.0, 0.2, 0.62),
    **dict.fromkeys(
        ("Greek", "Arabic", "Hebrew", "Devanagari", "Thai"),
        QualityBounds(0.5, 2.0, 0.4, 0.45),
    ),
    **dict.fromkeys(
        ("Han", "Hiragana", "Katakana", "Hangul"), QualityBounds(0.4, 2.0, 0.8, 0.55)
    ),
    "Other": QualityBounds(0.3, 2.0, 0.97, 0.3),
}


def with_text_metrics(docs: DataFrame, model_file: str = MODEL_FILE) -> DataFrame:
    """Add text metrics without a shuffle. Numeric metrics are 0 if a text is null or has no words.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` flags texts that are
    too short or too repetitive by these counts. ``script`` is the script of most of the letters.

    Tokenising the words with a SentencePiece model gives ``n_tokens``, ``chars_per_token``,
    ``fallback_share``, ``token_entropy`` (in bits) and ``evenness`` (entropy normalised by the
    maximum for the text's length).
    """
    get_profiler = cache_per_worker(
        docs.sparkSession, read_vocabulary(model_file), TextProfiler
    )

    @F.arrow_udf(TEXT_METRICS_SCHEMA)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                yield get_profiler().measure(texts[row_slice])

    nested = nest_row(docs, measures=compute_metrics(valid_text()))
    metrics = {
        name: F.col("measures")[name]
        for name in nested.schema["measures"].dataType.names
    }
    max_entropy = F.log2(F.least(metrics["n_tokens"], F.lit(_ENTROPY_SATURATION_POINT)))
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return unnest_row(
        nested,
        **metrics,
        evenness=F.zeroifnull(F.try_divide(metrics["token_entropy"], max_entropy)),
        base_failed=(metrics["n_words"] < MIN_WORDS) | is_repetitive,
    )


def compute_language_bounds(metrics_df: DataFrame, slack: float = 0.08) -> DataFrame:
    """Compute bounds per ``lang`` and ``script`` from the ``n_docs`` texts passing the base rules.

    The row with a null ``lang`` pools all texts in that script, regardless of language. Duplicate
    rows are counted separately.

    Lower bounds are Tukey's fences, placed at least the fraction ``slack`` below the first
    quartile. Upper bounds are much looser, because text that fits the vocabulary unusually well is
    rarely bad. Values are rounded to limit the memory needed to compute the quartiles.
    """
    metric_names = ("chars_per_token", "fallback_share", "evenness")
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.75]).alias(name)
        for name in metric_names
    ]
    group_stats = (
        metrics_df.where("not base_failed")
        .groupingSets([["lang", "script"], ["script"]], "lang", "script")
        .agg(
            F.grouping("lang").alias("pooled"), F.count("*").alias("n_docs"), *quartiles
        )
        .where("lang is not null or pooled = 1")
    )

    def lower_fence(name: str) -> Column:
        q1, q3 = F.col(name)[0], F.col(name)[1]
        return q1 - F.greatest(1.5 * (q3 - q1), slack * q1)

    bounds = QualityBounds(
        min_chars_per_token=lower_fence("chars_per_token"),
        max_chars_per_token=2 * F.col("chars_per_token")[1],
        max_fallback_share=2 * F.col("fallback_share")[1] + slack,
        min_evenness=lower_fence("evenness"),
    )
    return group_stats.select(
        "lang", "script", "n_docs", *alias_columns(bounds._asdict())
    )


def with_quality_flags(
    metrics_df: DataFrame,
    language_bounds: DataFrame,
    script_bounds: Mapping[str, QualityBounds] = SCRIPT_BOUNDS,
    trusted_docs: int = 50,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule that a rejected text fails.

    Quartiles from small samples are unreliable, so each bound is interpolated linearly between a
    prior and the observed value, which gets full weight at ``trusted_docs`` documents. A language's
    prior is its script's bound, and a script's prior is the default in ``script_bounds``. Texts
    with a null ``lang`` use their script's bounds, and texts with no applicable bounds are checked
    against the base rules only. Duplicate rows are preserved.
    """
    input_columns = (
        "lang",
        "script",
        "base_failed",
        "chars_per_token",
        "fallback_share",
        "evenness",
    )
    nested = nest_row(metrics_df, **{name: F.col(name) for name in input_columns})
    bounds_struct = F.struct("n_docs", *QualityBounds._fields).alias("own")
    bounds_lookup = Lookup(
        language_bounds.select("lang", "script", bounds_struct), ["lang", "script"]
    )
    pooled = bounds_lookup.table.where("lang is null").selectExpr(
        "script", "own as pooled"
    )
    nested = Lookup(pooled, ["script"]).join(bounds_lookup.join(nested, "left"), "left")

    def blend_bound(name: str) -> Column:
        cases = (
            F.when(F.col("script") == key, getattr(script_bounds[key], name))
            for key in script_bounds
        )
        bound = F.coalesce(*cases, F.col("pooled")[name], F.col("own")[name])
        for observed in (F.col("pooled"), F.when(F.isnotnull("lang"), F.col("own"))):
            weight = F.least(F.zeroifnull(observed["n_docs"]) / trusted_docs, F.lit(1))
            bound = weight * F.zeroifnull(observed[name]) + (1 - weight) * bound
        return bound

    bounds = QualityBounds(*map(blend_bound, QualityBounds._fields))
    in_range = F.col("chars_per_token").between(
        bounds.min_chars_per_token, bounds.max_chars_per_token
    )
    rejected_by = (
        F.when(F.col("base_failed"), "base")
        .when(F.col("fallback_share") > bounds.max_fallback_share, "fallback_share")
        .when(~in_range, "chars_per_token")
        .when(F.col("evenness") < bounds.min_evenness, "token_entropy")
    )
    return unnest_row(nested, kept=rejected_by.isNull(), rejected_by=rejected_by)
