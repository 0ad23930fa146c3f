"""Quality rules with adaptive limits per language and source, using only built-in Spark functions.

Each signal is summarized per group in a quantile sketch with logarithmic buckets (Masson et al., "DDSketch", 2019).
A sketch is a table of counts, so sketches can be summed across tasks, groups or runs and always give the same
quantiles. Limits are set at a multiple of the spread from the group's median. Unlike a fixed percentile cutoff,
this rejects nothing in a group that has no outliers.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.llm.keys import anti_join_by_key
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import WORD_PATTERN
from fleetmeter.operators.joins import prepare_lookup, broadcast_if_small
from fleetmeter.operators.lineage import materialize


class Signal(NamedTuple):
    """A ratio of two counts. `min_spread` prevents the limits from collapsing when a group is nearly constant."""

    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, has_lower_limit=True),
    "symbols_per_word": Signal("n_symbols", "n_words", 0.025),
    "duplicate_line_share": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_word_share": Signal("n_repeat_words", "n_words", 0.1),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GROUP_KEY = ("lang", "source")

# Quantiles have a relative error of at most 1%; values below _MIN_SKETCH_VALUE are clamped to it.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-6
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` and the text metrics for each document. All counts are zero for null text.

    n_words counts words delimited by ASCII whitespace, and word_chars their code points. n_symbols counts #*$%&|<>.
    n_lines counts non-blank lines, and n_dup_lines those that duplicate an earlier line. n_repeat_words counts
    the words covered by any trigram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    trigrams = F.col("windows")
    repeated_trigrams = F.filter(
        "ranked",
        lambda entry, i: (entry["window"] == F.get("ranked", i - 1)["window"])
        | (entry["window"] == F.get("ranked", i + 1)["window"]),
    )
    repeated_positions = F.flatten(
        F.transform(
            repeated_trigrams, lambda entry: F.sequence(entry["at"], entry["at"] + 2)
        )
    )
    # Only sort the trigrams when the text contains duplicates.
    sorted_trigrams = F.when(
        F.size(F.array_distinct(trigrams)) < F.size(trigrams),
        F.sort_array(
            F.transform(
                trigrams,
                lambda trigram, i: F.struct(trigram.alias("window"), i.alias("at")),
            )
        ),
    )
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(
            F.array_size(F.array_distinct(repeated_positions)), F.lit(0)
        ),
    }
    return (
        documents.select(
            F.struct(*passthrough_cols).alias("carried"),
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        )
        .withColumn(
            "windows",
            F.transform(
                first_words,
                lambda w, i: F.concat_ws(" ", w, words[i + 1], words[i + 2]),
            ),
        )
        .withColumn("ranked", sorted_trigrams)
        .select(
            "carried.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build sketches from the documents that pass the base rules: a count `n` per lang, source, signal and bucket."""
    buckets = [
        F.struct(
            F.lit(name).alias("signal"),
            F.round(
                F.ln(F.greatest(_signal_value(name), F.lit(_MIN_SKETCH_VALUE)))
                / math.log(_BUCKET_RATIO)
            ).alias("bucket"),
        )
        for name in SIGNALS
    ]
    entries = metrics.filter(~_fails_base_rules()).select(
        *GROUP_KEY, F.inline(F.array(*buckets)), F.lit(1).alias("n")
    )
    return merge_sketches(entries, GROUP_KEY)


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by summing bucket counts per signal and `group_cols`."""
    return sketches.groupBy(*group_cols, "signal", "bucket").agg(F.sum("n").alias("n"))


def compute_adaptive_limits(
    sketches: DataFrame, spread_factor: float = 4.0, min_group_size: int = 100
) -> DataFrame:
    """Compute `limits` for each lang and source: a map from each signal to its `lower` and `upper` limit.

    The spread is twice the distance from the median to the nearer quartile, so it is robust to one-sided outliers.
    Groups with fewer than `min_group_size` documents fall back to language-level limits, then to corpus-level limits.
    """
    pooled = materialize(_compute_pooled_limits(sketches, spread_factor))
    group_limits, lang_limits, corpus_limits = (
        pooled.filter(F.col("level") == level) for level in range(len(GROUP_KEY) + 1)
    )
    reliable_limits = F.when(F.col("n") >= min_group_size, F.col("limits"))
    lang_limits = lang_limits.select(
        F.struct("lang").alias("lang_key"), reliable_limits.alias("of_lang")
    )
    limits = F.coalesce(
        reliable_limits, "of_lang", corpus_limits.select("limits").scalar()
    )
    joined = group_limits.join(
        broadcast_if_small(lang_limits, lang_limits.count()),
        F.col("lang_key") == F.struct("lang"),
    )
    return joined.select(*GROUP_KEY, limits.alias("limits"))


def evaluate_quality(
    documents: DataFrame, spread_factor: float = 4.0, min_group_size: int = 100
) -> DataFrame:
    """Return the text metrics, `base_failed`, `kept` and `outliers` for each (doc_id, text, lang, source) row.

    A text fails the base rules if it has fewer than MIN_WORDS words (including null and empty texts) or if more than
    MAX_REPEATED_PERCENT of its words are in repeated trigrams. Other texts are kept unless a signal is outside the
    group's limits; `outliers` lists those signals. Null is treated as a regular language or source. Every row is
    counted and evaluated regardless of its id. Other columns are ignored.
    """
    evaluated = _apply_quality_rules(
        measure(documents, "doc_id", *GROUP_KEY), spread_factor, min_group_size
    )
    return evaluated.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    documents: DataFrame, spread_factor: float = 4.0, min_group_size: int = 100
) -> DataFrame:
    """Return the rows kept by evaluate_quality, with all columns."""
    join_key = [
        F.xxhash64("doc_id", *GROUP_KEY).alias("origin_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]
    evaluated = _apply_quality_rules(
        measure(documents, *join_key, *GROUP_KEY), spread_factor, min_group_size
    )
    return anti_join_by_key(
        documents,
        join_key,
        evaluated.filter(~F.col("kept")).select("origin_hash", "text_hash"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(read_text_table(spark, data_dir, "documents"))


def _signal_value(signal: str) -> Column:
    return F.try_divide(SIGNALS[signal].numerator, SIGNALS[signal].denominator)


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _compute_pooled_limits(sketches: DataFrame, spread_factor: float) -> DataFrame:
    """Compute the count `n` and `limits` per group (`level` 0), per language (1) and for the corpus (2) in one pass."""
    pool_cols = ["level", *GROUP_KEY]
    bucket_cols = ["signal", "bucket"]
    sketch_window = Window.partitionBy(*pool_cols, "signal")
    cumulative_share = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(sketch_window)
    q1, median, q3 = (
        F.pow(F.lit(_BUCKET_RATIO), F.min(F.when(F.col("share") >= q, F.col("bucket"))))
        for q in (0.25, 0.5, 0.75)
    )
    min_spreads = F.create_map(
        *(
            F.lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.min_spread)
        )
    )
    margin = spread_factor * F.greatest(
        2 * F.least(median - q1, q3 - median), min_spreads[F.col("signal")]
    )
    limit = F.struct((median - margin).alias("lower"), (median + margin).alias("upper"))
    return (
        sketches.groupingSets(
            [[*GROUP_KEY[:depth], *bucket_cols] for depth in range(len(GROUP_KEY) + 1)],
            *GROUP_KEY,
            *bucket_cols
        )
        .agg(sum(map(F.grouping, GROUP_KEY)).alias("level"), F.sum("n").alias("n"))
        # A sketch has at most about 2,000 buckets, regardless of the document count.
        .repartition(*pool_cols)
        .withColumn("share", cumulative_share)
        .groupBy(*pool_cols, "signal")
        .agg(F.sum("n").alias("n"), limit.alias("limit"))
        .groupBy(*pool_cols)
        .agg(
            F.min("n").alias("n"),
            F.map_from_entries(F.collect_list(F.struct("signal", "limit"))).alias(
                "limits"
            ),
        )
    )


def _apply_quality_rules(
    metrics: DataFrame, spread_factor: float, min_group_size: int
) -> DataFrame:
    def is_outlier(name: str) -> Column:
        value = _signal_value(name)
        limit = F.col("limits")[name]
        return (value > limit["upper"]) | (
            (value < limit["lower"]) & F.lit(SIGNALS[name].has_lower_limit)
        )

    metrics = materialize(metrics)
    limits = compute_adaptive_limits(
        sketch_signals(metrics), spread_factor, min_group_size
    )
    return (
        metrics.withColumn("group", F.struct(*GROUP_KEY))
        .join(
            prepare_lookup(
                limits.select(F.struct(*GROUP_KEY).alias("group"), "limits")
            ),
            "group",
            "left",
        )
        .withColumn("base_failed", _fails_base_rules())
        .withColumn(
            "outliers",
            F.array_compact(
                F.array(*(F.when(is_outlier(name), name) for name in SIGNALS))
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )
