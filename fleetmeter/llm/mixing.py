"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per *cell*, a combination of dimension values. Iterative proportional fitting then scales
the cell weights to each dimension's targets in turn until they converge. The weight, capped at 1, is the sampling
probability of each document in the cell. Only built-in Spark functions are used, and fitting operates on the
aggregated cells, so its cost does not grow with the number of documents per cell.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.llm.keys import deterministic_uniform
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import WORD_PATTERN
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize

# Target distribution for a dimension: either weights by value, or an exponent that smooths the corpus
# distribution (1 leaves it unchanged, 0 makes it uniform).
Target = Mapping[str | None, float] | float

TARGETS: dict[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.9}
TOKEN_SHARE = 0.5

# Keywords used for topic classification.
TOPIC_KEYWORDS = {
    "commerce": ("price", "discount", "shipping", "customer"),
    "health": ("patient", "treatment", "symptoms", "doctor"),
    "legal": ("license", "licensed", "copyright", "court"),
    "science": ("experiment", "hypothesis", "theorem", "research"),
    "software": ("server", "function", "password", "token"),
}
GENERAL_TOPIC = "general"

_CELLS_PER_TASK = 500_000
_SWEEPS_PER_CHECKPOINT = 5


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keyword matches (the first on ties), or GENERAL_TOPIC if none match."""
    pattern = "|".join(re.escape(word) for words in keywords.values() for word in words)
    matches = F.transform(
        F.regexp_extract_all(text, F.lit(rf"(?i)\b(?:{pattern})\b"), 0),
        lambda x: F.lower(x),
    )

    def select_best_topic(matched_words: Column) -> Column:
        def score_topic(index: int, topic: str) -> Column:
            count = F.array_size(
                F.filter(
                    matched_words,
                    lambda x: x.isin([word.lower() for word in keywords[topic]]),
                )
            )
            return F.when(
                count > 0,
                F.struct(
                    count.alias("uses"), F.lit(-index), F.lit(topic).alias("topic")
                ),
            )

        return F.array_max(
            F.array(*(score_topic(*entry) for entry in enumerate(keywords)))
        )["topic"]

    # Wrap the matches in an array so the regex is evaluated once rather than once per topic.
    return F.coalesce(
        F.transform(F.array(matches), select_best_topic)[0], F.lit(GENERAL_TOPIC)
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TOKEN_SHARE,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit a sampling `probability` for each cell (dimension columns and `tokens`) to match the targets.

    The target sample size is `token_share` of all tokens. Values missing from a weight mapping get no tokens, and
    weights for values absent from the data are ignored. Sampling is without replacement, so a value with too few
    tokens is included in full and falls short of its target. Fitting stops early once an iteration changes no
    probability by more than `tolerance`.
    """
    cells = materialize(cells)
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    n_partitions = n_cells // _CELLS_PER_TASK + 1
    cells = cells.coalesce(n_partitions)
    fitted = cells.select(
        F.struct(*cells.columns).alias("cell"),
        "tokens",
        F.lit(float(token_share)).alias("weight"),
    )
    for index, (dimension, target) in enumerate(targets.items()):
        token_targets = _compute_token_targets(
            cells, dimension, target, token_share * (n_tokens or 0)
        )
        fitted = fitted.join(
            prepare_lookup(token_targets),
            F.col("cell")[dimension].eqNullSafe(F.col("value")),
        )
        fitted = fitted.drop("value").withColumnRenamed("wanted", f"wanted_{index}")

    probability = F.least("weight", F.lit(1.0))
    for _ in range(math.ceil(max_iterations / _SWEEPS_PER_CHECKPOINT)):
        fitted = fitted.repartition(n_partitions)
        for _ in range(_SWEEPS_PER_CHECKPOINT):
            fitted = fitted.withColumn("before", probability)
            for index, dimension in enumerate(targets):
                expected = F.sum(F.col("tokens") * probability).over(
                    Window.partitionBy(F.col("cell")[dimension])
                )
                correction = F.coalesce(
                    F.try_divide(f"wanted_{index}", expected), F.lit(0.0)
                )
                fitted = fitted.withColumn("weight", F.col("weight") * correction)
        fitted = materialize(fitted)
        if fitted.filter(F.abs(probability - F.col("before")) > tolerance).isEmpty():
            break
    return fitted.select("cell.*", F.round(probability, 12).alias("probability"))


def plan_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, the dimensions, n_tokens, the `probability` from rake() and a `sampled` flag for each row.

    Tokens are whitespace-delimited words. The "topic" dimension uses the `topic` expression, which defaults to
    keyword_topic of the text. All other dimensions are columns, with null treated as a regular value. Texts that
    are null or have no words are never sampled. The random draw depends only on doc_id and `seed`, so it is
    deterministic and duplicate rows get the same result. Other columns are ignored.
    """
    profiles = materialize(
        _profile_documents(documents, F.col("doc_id"), targets, topic, seed)
    )
    return _mark_sampled(profiles, targets, token_share).select(
        F.col("row").alias("doc_id"), "cell.*", "n_tokens", "probability", "sampled"
    )


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by plan_mixture, with all columns. The input is scanned twice and is not cached."""
    profiles = _profile_documents(documents, F.struct("*"), targets, topic, seed)
    return (
        _mark_sampled(profiles, targets, token_share).filter("sampled").select("row.*")
    )


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a sample of half the tokens, with smoothed source, language and topic distributions."""
    return plan_mixture(read_text_table(spark, data_dir, "documents"))


def _compute_token_targets(
    cells: DataFrame, dimension: str, target: Target, token_budget: float
) -> DataFrame:
    """Compute the target token count (`wanted`) for each `value` of a dimension."""
    token_counts = cells.groupBy(F.col(dimension).alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    if isinstance(target, Mapping):
        weights = [
            F.when(F.col("value").eqNullSafe(value), float(weight))
            for value, weight in target.items()
        ]
        weight = F.coalesce(*weights, F.lit(0.0))
    else:
        weight = F.pow("tokens", F.lit(float(target)))
    weighted = token_counts.select(
        "value", F.when(F.col("tokens") > 0, weight).otherwise(0.0).alias("weight")
    )
    total_weight = weighted.agg(F.sum("weight")).scalar()
    return weighted.select(
        "value",
        F.try_divide(token_budget * F.col("weight"), total_weight).alias("wanted"),
    )


def _profile_documents(
    documents: DataFrame,
    row: Column,
    targets: Mapping[str, Target],
    topic: Column | None,
    seed: int,
) -> DataFrame:
    topic = keyword_topic(F.col("text")) if topic is None else topic
    return documents.select(
        row.alias("row"),
        F.struct(
            *(
                (topic if name == "topic" else F.col(name)).alias(name)
                for name in targets
            )
        ).alias("cell"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("n_tokens"),
        deterministic_uniform("doc_id", F.lit(seed)).alias("draw"),
    )


def _mark_sampled(
    profiles: DataFrame, targets: Mapping[str, Target], token_share: float
) -> DataFrame:
    cells = (
        profiles.groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("cell.*", "tokens")
    )
    probabilities = rake(cells, targets, token_share).select(
        F.struct(*targets).alias("cell"), "probability"
    )
    return (
        profiles.join(prepare_lookup(probabilities), "cell")
        .withColumn(
            "probability",
            F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0),
        )
        .withColumn("sampled", F.col("draw") < F.col("probability"))
    )
