"""Train semi-supervised binary classifiers, such as quality and toxicity, from a small labelled set.

Uses co-training (Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998): one classifier
uses only the document text, the other only the page metadata. In each round, both score all unlabelled documents,
and a sample of each classifier's high-confidence predictions becomes training data for the other. Each view is
calibrated on held-out labelled rows, as is the combination of their logits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import flatten_values, to_list_array, slice_batches
from fleetmeter.llm.keys import deterministic_uniform, anti_join_by_key
from fleetmeter.llm.logistic import fit_logistic
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.views import N_FEATURES, VIEWS, SparseFeatures, view_inputs
from fleetmeter.llm.words import WORD_PATTERN
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize

_RIDGE = 0.01
_FEATURE_SCHEMA = ", ".join(
    f"{view}_columns array<int>, {view}_values array<float>" for view in VIEWS
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and co-training parameters.

    Up to `max_labelled` labelled documents are sampled by hash, and a quarter of them are held out for calibration.
    Each of the `exchanges` rounds adds about `pseudo_labels` examples per view and label, with the same class balance
    as the labelled set. The other view must predict them with a probability of at least `confidence`. Texts over
    `max_example_bytes` are scored but excluded from training.
    """

    max_labelled: int = 6000
    max_example_bytes: int = 40_000
    exchanges: int = 2
    pseudo_labels: int = 300
    confidence: float = 0.98


@dataclass(frozen=True)
class Classifier:
    """Calibrated weights per (label, view) and view-blending weights per label, each with the intercept last."""

    metadata: tuple[str, ...]
    weights: dict[tuple[str, str], np.ndarray]
    blends: dict[str, np.ndarray]
    pseudo_label_counts: dict[tuple[str, str], int]


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str] = ("quality", "toxic"),
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train on document text and `metadata_cols` to predict the binary `label_cols` of `labels`, joined on doc_id.

    Labels that are null, conflict across duplicate rows or have no matching document are ignored. Without training
    data, every probability is 0.5. Null is treated as a regular metadata value.
    """
    consistent_labels = (
        F.when(F.min(label) == F.max(label), F.max(label)).cast("double")
        for label in label_cols
    )
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.array(*consistent_labels).alias("targets"))
        .filter(F.array_max("targets").isNotNull())
    )
    inputs = documents.select("doc_id", *view_inputs(metadata_cols)).withColumn(
        "example", F.xxhash64("text", "facts")
    )
    inputs = inputs.filter(
        F.octet_length("text").between(1, training.max_example_bytes)
    )
    unlabelled = anti_join_by_key(
        inputs, [F.col("doc_id")], valid_labels.select("doc_id")
    )

    example_targets = (
        inputs.select("doc_id", "example")
        .join(valid_labels, "doc_id")
        .select("example", "targets")
        .distinct()
    )
    labelled = _collect_examples(
        inputs,
        example_targets.orderBy("example", "targets").limit(training.max_labelled),
    )
    is_held_out = labelled["example"].to_numpy() % 4 == 0
    held_out = {
        label: _select_labelled_examples(labelled.filter(is_held_out), index)
        for index, label in enumerate(label_cols)
    }
    seed_sets = {
        label: _select_labelled_examples(labelled.filter(~is_held_out), index)
        for index, label in enumerate(label_cols)
    }
    train_sets = {
        (label, view): seed_sets[label] for label in label_cols for view in VIEWS
    }

    def fit_views() -> dict[tuple[str, str], np.ndarray]:
        return {
            (label, view): _fit_view(rows, held_out[label], view)
            for (label, view), rows in train_sets.items()
        }

    weights = fit_views()
    for _ in range(training.exchanges):
        positive_shares = [_positive_share(seed_sets[label]) for label, _ in weights]
        pseudo_labels = materialize(
            _sample_pseudo_labels(
                _compute_logits(unlabelled, ["example"], weights),
                positive_shares,
                training,
            )
        )
        examples = _collect_examples(unlabelled, pseudo_labels)
        for index, (label, teacher_view) in enumerate(weights):
            for student_view in VIEWS.keys() - {teacher_view}:
                train_sets[label, student_view] = pa.concat_tables(
                    [
                        train_sets[label, student_view],
                        _select_labelled_examples(examples, index),
                    ]
                )
        unlabelled = unlabelled.join(F.broadcast(pseudo_labels), "example", "left_anti")
        weights = fit_views()

    def fit_blend(label: str) -> np.ndarray:
        # Initialize calibration as if the views were independent, in which case their evidence adds to the prior.
        prior = _logit(_positive_share(seed_sets[label]))
        logits = [
            _apply_linear_model(
                _get_view_features(held_out[label], view), weights[label, view]
            )
            for view in VIEWS
        ]
        return _fit_platt_scaling(
            logits, held_out[label], start=np.array([1.0, 1.0, -prior])
        )

    pseudo_label_counts = {
        (label, view): len(rows) - len(seed_sets[label])
        for (label, view), rows in train_sets.items()
    }
    return Classifier(
        tuple(metadata_cols),
        weights,
        {label: fit_blend(label) for label in label_cols},
        pseudo_label_counts,
    )


def classify(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Return doc_id, `has_words`, and each label's blended (<label>_score) and per-view probabilities for each row.

    Null text is scored as an empty string. The id is passed through unchanged, and columns that the classifier
    does not use are ignored.
    """
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False)).alias(
        "has_words"
    )
    inputs = documents.select("doc_id", has_words, *view_inputs(classifier.metadata))
    logits = {
        key: F.col("logits")[index] for index, key in enumerate(classifier.weights)
    }
    scores = {}
    for label, blend in classifier.blends.items():
        *coefficients, intercept = blend.tolist()
        scores[f"{label}_score"] = intercept + sum(
            coef * logits[label, view] for coef, view in zip(coefficients, VIEWS)
        )
    scores |= {f"{label}_by_{view}": logit for (label, view), logit in logits.items()}
    return _compute_logits(inputs, ["doc_id", "has_words"], classifier.weights).select(
        "doc_id",
        "has_words",
        *((1 / (1 + F.exp(-logit))).alias(name) for name, logit in scores.items()),
    )


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for quality and toxicity, and flag non-blank, high-quality, non-toxic ones as `kept`."""
    documents = read_text_table(spark, data_dir, "documents")
    scored = classify(
        documents, co_train(documents, read_text_table(spark, data_dir, "labels"))
    )
    passes_filters = (
        F.col("has_words")
        & (F.col("quality_score") >= 0.5)
        & (F.col("toxic_score") <= 0.5)
    )
    return scored.select("doc_id", passes_filters.alias("kept"), *scored.columns[2:])


def _compute_logits(
    inputs: DataFrame,
    passthrough_cols: list[str],
    weights: dict[tuple[str, str], np.ndarray],
) -> DataFrame:
    """Return `passthrough_cols` and a `logits` array with one entry per classifier, in the order of `weights`."""
    broadcast_weights = inputs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = {view: extractor(batch) for view, extractor in VIEWS.items()}
            logits = np.column_stack(
                [
                    _apply_linear_model(features[view], view_weights)
                    for (_, view), view_weights in broadcast_weights.value.items()
                ]
            )
            offsets = np.arange(len(batch) + 1) * logits.shape[1]
            yield batch.select(passthrough_cols).append_column(
                "logits", to_list_array(logits.ravel(), offsets)
            )

    schema = inputs.select(
        *passthrough_cols, F.lit(None).cast("array<double>").alias("logits")
    ).schema
    return inputs.select(*passthrough_cols, "text", "facts").mapInArrow(
        score_batches, schema
    )


def _sample_pseudo_labels(
    scored: DataFrame, positive_shares: list[float], training: TrainingConfig
) -> DataFrame:
    """Sample high-confidence predictions. `targets` holds each classifier's pseudo-label, or null."""
    confident = materialize(
        scored.distinct()
        .select("example", F.posexplode("logits").alias("teacher", "logit"))
        .filter(F.abs("logit") >= _logit(training.confidence))
        .select(
            "example", "teacher", (F.col("logit") > 0).cast("double").alias("target")
        )
    )
    positive_share = F.lit(positive_shares)[F.col("teacher")]
    quota = training.pseudo_labels * F.when(
        F.col("target") == 1, positive_share
    ).otherwise(1 - positive_share)
    targets = (
        F.max(F.when(F.col("teacher") == teacher, F.col("target")))
        for teacher in range(len(positive_shares))
    )
    return (
        confident.join(
            F.broadcast(confident.groupBy("teacher", "target").count()),
            ["teacher", "target"],
        )
        .filter(
            deterministic_uniform("example", "teacher", "count") * F.col("count")
            < quota
        )
        .groupBy("example")
        .agg(F.array(*targets).alias("targets"))
    )


def _collect_examples(inputs: DataFrame, example_targets: DataFrame) -> pa.Table:
    """Collect the features and `targets` of a bounded sample of examples to the driver for fitting."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = {"example": batch["example"], "targets": batch["targets"]}
            for view, features in (
                (view, extractor(batch)) for view, extractor in VIEWS.items()
            ):
                columns[f"{view}_columns"] = to_list_array(
                    features.columns.astype(np.int32), features.bounds
                )
                columns[f"{view}_values"] = to_list_array(
                    features.values.astype(np.float32), features.bounds
                )
            yield pa.record_batch(columns)

    sampled_inputs = (
        inputs.drop("doc_id")
        .join(prepare_lookup(example_targets), "example")
        .distinct()
    )
    examples = sampled_inputs.mapInArrow(
        extract_features, f"example bigint, targets array<double>, {_FEATURE_SCHEMA}"
    )
    return examples.toArrow().sort_by("example")


def _select_labelled_examples(examples: pa.Table, target_index: int) -> pa.Table:
    """Extract `targets[target_index]` as the `target` column and drop the examples where it is null."""
    target = pc.list_element(examples["targets"], target_index)
    return (
        examples.drop_columns("targets")
        .append_column("target", target)
        .filter(pc.is_valid(target))
    )


def _get_view_features(examples: pa.Table, view: str) -> SparseFeatures:
    columns, offsets = flatten_values(examples[f"{view}_columns"])
    return SparseFeatures(
        columns, flatten_values(examples[f"{view}_values"])[0], offsets
    )


def _fit_view(examples: pa.Table, held_out: pa.Table, view: str) -> np.ndarray:
    """Fit a logistic regression for one view and return its calibrated weights.

    Features are first scaled by the magnitude of their log-count ratio between the classes (Wang and Manning,
    "Baselines and Bigrams", 2012), so that a few discriminative words outweigh the many that are merely rare.
    """
    features = _get_view_features(examples, view)
    targets = examples["target"].to_numpy()
    prior = _positive_share(examples)
    feature_counts = np.bincount(features.columns, minlength=N_FEATURES)
    active_features = np.flatnonzero(feature_counts)
    columns = (np.cumsum(feature_counts > 0) - 1)[features.columns]
    positive_counts = np.bincount(
        columns, np.repeat(targets, np.diff(features.bounds)), len(active_features)
    )
    negative_counts = feature_counts[active_features] - positive_counts
    scales = 0.1 + np.abs(
        np.log((positive_counts / prior + 20) / (negative_counts / (1 - prior) + 20))
    )

    scaled_features = SparseFeatures(
        columns, features.values * scales[columns], features.bounds
    )
    coefficients = fit_logistic(scaled_features, len(active_features), targets, _RIDGE)
    weights = np.zeros(N_FEATURES + 1)
    weights[active_features], weights[-1] = coefficients[:-1] * scales, coefficients[-1]

    slope, intercept = _fit_platt_scaling(
        [_apply_linear_model(_get_view_features(held_out, view), weights)],
        held_out,
        start=np.array([1.0, 0.0]),
    )
    weights *= slope
    weights[-1] += intercept
    return weights


def _fit_platt_scaling(
    logits: list[np.ndarray], held_out: pa.Table, start: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling: one coefficient per logit, then an intercept, all regularized towards `start`."""
    matrix = np.column_stack(logits)
    is_positive = held_out["target"].to_numpy() > 0
    n_rows, n_cols = matrix.shape
    features = SparseFeatures(
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_cols,
    )
    smoothed_targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    return start + fit_logistic(
        features,
        n_cols,
        smoothed_targets,
        ridge=1.0,
        offsets=_apply_linear_model(features, start),
    )


def _apply_linear_model(features: SparseFeatures, weights: np.ndarray) -> np.ndarray:
    return features.times(weights) + weights[-1]


def _positive_share(examples: pa.Table) -> float:
    return (float(examples["target"].to_numpy().sum()) + 1) / (len(examples) + 2)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
