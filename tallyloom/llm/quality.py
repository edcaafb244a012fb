"""Classify defective documents from a small labelled set using co-training.

One classifier uses only content features (terms), and the other only page features: size, layout,
source and language. Each round, both score the whole corpus, and each is retrained with the other's
high-confidence pseudo-labels. Both are then calibrated on held-out ground-truth labels and blended.
See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).

Feature extraction, scoring and pseudo-labelling run over all documents. The classifiers are fitted
on a sample bounded by `CoTrainingConfig`. Every term and stem in the sample gets a weight.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.arrays import Batches, sizes_to_offsets
from tallyloom.llm.corpus import bounded_sample, limit_arrow_batches, share
from tallyloom.llm.logistic import Logistic, SparseRows, sigmoid
from tallyloom.llm.quality_features import NUM_PAGE_FEATURES, extract_feature_views
from tallyloom.operators.columns import prevent_filter_pushdown
from tallyloom.session import map_concurrently
from tallyloom.sources.scratch import materialize

_VIEWS = ("content", "page")
_TRAINING_SETS = (*_VIEWS, "calibration")
_RIDGE_PENALTIES = (0.1, 1.0)
_NUM_FOLDS = 4
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class DefectModel:
    """A vocabulary of `terms` and stems, a classifier per view, and a `blend` of their log-odds."""

    terms: np.ndarray
    views: tuple[Logistic, ...]
    blend: Logistic

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def chances(self, views: pa.StructArray) -> np.ndarray:
        """Return the content, page and blended defect probabilities for each document."""
        inputs = _build_feature_matrices(views, self._index)
        logits = np.column_stack(
            [model.log_odds(x) for model, x in zip(self.views, inputs)]
        )
        return sigmoid(np.column_stack([logits, self.blend.log_odds(logits)]))


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training on up to `max_labelled` true labels, plus `per_round` pseudo-labels per round.

    A pseudo-label requires at least one view to reach the `confidence` threshold.
    """

    rounds: int = 2
    max_labelled: int = 16_000
    per_round: int = 2_000
    confidence: float = 0.97

    def fit(self, features: DataFrame, labels: DataFrame) -> DefectModel:
        """Fit a model on `extract_document_features` and (`doc_id`, boolean `defective`) labels."""
        examples = self._labelled(features, labels)
        model = self._fit_views(examples)
        for round_index in range(self.rounds):
            examples = examples.unionByName(
                self._guessed(features, examples, model, round_index)
            )
            model = self._fit_views(examples)
        return model

    def _labelled(self, features: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample the labelled documents after removing most exact and near duplicates."""
        doc_labels = (
            labels.dropna().groupBy("doc_id").agg(F.max("defective").alias("defective"))
        )
        deduplicated = (
            features.select("doc_id", "example", "sketch")
            .distinct()
            .join(doc_labels, "doc_id")
            .groupBy("sketch", "defective")
            .agg(F.min("example").alias("example"))
        )
        sample = bounded_sample(materialize(deduplicated), self.max_labelled)
        return _join_sample_features(
            features, sample.withColumn("teaches", F.lit(list(_TRAINING_SETS)))
        )

    def _guessed(
        self, features: DataFrame, examples: DataFrame, model: DefectModel, seed: int
    ) -> DataFrame:
        """Pseudo-label documents outside the training set. Each view's labels train the other."""
        unseen = features.join(
            F.broadcast(examples.select("sketch")), "sketch", "left_anti"
        )
        probs = _predict_probabilities(features.sparkSession, [model], F.col("views"))
        scored = unseen.select("example", probs.alias("chances"))
        view_probs = {
            view: F.col("chances")[index] for index, view in enumerate(_VIEWS)
        }
        scored = prevent_filter_pushdown(scored, "chances").withColumns(view_probs)
        is_confident = {
            view: F.abs(F.col(view) - 0.5) >= self.confidence - 0.5 for view in _VIEWS
        }
        # One view may miss a defect, so label a document clean only if neither view flags it.
        defective = F.greatest(*_VIEWS) > 0.5
        target_views = [
            F.when(
                is_confident[teacher] & ((F.col(teacher) > 0.5) == defective), student
            )
            for teacher, student in (_VIEWS, _VIEWS[::-1])
        ]
        confident = scored.select(
            "example",
            defective.alias("defective"),
            F.array_compact(F.array(*target_views)).alias("teaches"),
        ).where(F.size("teaches") > 0)
        return _join_sample_features(
            features, bounded_sample(materialize(confident), self.per_round, seed)
        )

    def _fit_views(self, examples: DataFrame) -> DefectModel:
        membership_cols = [
            F.array_contains("teaches", name).alias(name) for name in _TRAINING_SETS
        ]
        sample = examples.select(
            "example", "sketch", "views", "defective", *membership_cols
        )

        def fit(batches: Batches) -> Batches:
            if first := list(islice(batches, 1)):
                rows, terms, content = _collect_sample(chain([first.pop()], batches))
                weights, intercepts = map(list, zip(*_fit_sample(rows, content)))
                columns = [[terms, None, None], weights, intercepts]
                yield pa.record_batch(columns, ["terms", "weights", "intercept"])

        # The sample is bounded, so fit it in a single task and collect only the weights.
        schema = "terms array<int>, weights array<double>, intercept double"
        terms, weights, intercepts = (
            sample.coalesce(1).mapInArrow(fit, schema).toArrow().columns
        )
        fitted = [
            Logistic(w.values.to_numpy(), b.as_py())
            for w, b in zip(weights, intercepts)
        ]
        untrained = [
            Logistic(np.zeros(n), 0) for n in (0, NUM_PAGE_FEATURES, len(_VIEWS))
        ]
        *view_models, blend = fitted or untrained
        vocabulary = terms[0].values.to_numpy() if fitted else np.empty(0, np.int32)
        return DefectModel(vocabulary, tuple(view_models), blend)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `views`, their hash (`example`) and a term `sketch`."""
    limit_arrow_batches(docs.sparkSession)
    features = docs.select("doc_id", extract_feature_views().alias("views"))
    sketch = F.xxhash64(F.slice("views.terms", 1, 16))
    return materialize(
        features.withColumns({"example": F.xxhash64("views"), "sketch": sketch})
    )


def fit_defect_models(
    features: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    config: CoTrainingConfig,
) -> list[DefectModel]:
    """Fit one model per defect. Each defect is a condition on `labels` that is null if unknown."""
    label_dfs = [
        labels.select("doc_id", rule.alias("defective")) for rule in defects.values()
    ]
    return map_concurrently(
        features.sparkSession, partial(config.fit, features), label_dfs
    )


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, quality `score` from 0 (defective) to 1, and `keep` flag.

    The score is 1 minus the highest defect probability, and `keep` is true if it is at least 0.5.
    Each defect adds a blended probability `p_<name>` and the per-view probabilities
    `p_<name>_content` and `p_<name>_page`.

    Null text is treated as empty, and a null source or language as its own category. Every row is
    scored, including duplicates and rows with a null id. Null labels and labels for unknown ids are
    ignored; conflicting labels resolve to defective. Without labels, every row scores 0.5 and is
    kept. Other columns are ignored, and empty input produces empty output.
    """
    features = extract_document_features(docs)
    models = fit_defect_models(features, labels, defects, config)
    probs = _predict_probabilities(docs.sparkSession, models, F.col("views"))
    names = [
        f"p_{name}{suffix}" for name in defects for suffix in ("_content", "_page", "")
    ]
    score = _quality_score(probs, len(defects))
    return features.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).alias("keep"),
        *[probs[index].alias(name) for index, name in enumerate(names)],
    )


def drop_defective(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Filter `docs` to the rows `classify_documents` keeps. Text is re-read but never shuffled."""
    models = fit_defect_models(extract_document_features(docs), labels, defects, config)
    probs = _predict_probabilities(docs.sparkSession, models, extract_feature_views())
    return docs.where(_quality_score(probs, len(models)) >= 0.5)


def _predict_probabilities(
    spark: SparkSession, models: list[DefectModel], views: Column
) -> Column:
    """Return a flat array of each model's content, page and blended probabilities."""
    shared_models = share(spark, models)

    @F.arrow_udf("array<double>")
    def predict(views: pa.Array) -> pa.Array:
        probs = np.hstack(
            [model.chances(views) for model in shared_models.value]
        ).round(9)
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
        )

    return predict(views)


def _quality_score(probs: Column, num_defects: int) -> Column:
    return 1 - F.array_max(
        F.array(*[probs[3 * index + 2] for index in range(num_defects)])
    )


def _join_sample_features(features: DataFrame, sample: DataFrame) -> DataFrame:
    """Join a sample to its features. The sample is bounded, so it is safe to broadcast."""
    broadcast_sample = F.broadcast(sample.select("example", "defective", "teaches"))
    return materialize(
        features.drop("doc_id").join(broadcast_sample, "example").distinct()
    )


def _content_ids(views: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids (each document's terms, then stems) and the count per document."""
    terms, stems, _ = views.flatten()
    sizes = np.column_stack(
        [lists.value_lengths().to_numpy() for lists in (terms, stems)]
    )
    is_term = np.tile([True, False], len(views)).repeat(sizes.ravel())
    ids = np.empty(len(is_term), np.int32)
    ids[is_term], ids[~is_term] = terms.flatten().to_numpy(), stems.flatten().to_numpy()
    return ids, sizes.sum(axis=1)


def _page_matrix(pages: pa.ListArray) -> np.ndarray:
    return pages.flatten().to_numpy().reshape(-1, NUM_PAGE_FEATURES)


def _build_feature_matrices(
    views: pa.StructArray, vocab: pd.Index
) -> tuple[SparseRows, np.ndarray]:
    """Build the sparse content matrix and dense page matrix, dropping out-of-vocabulary ids."""
    ids, sizes = _content_ids(views)
    indices = vocab.get_indexer(ids)
    offsets = sizes_to_offsets(sizes)
    offsets -= np.searchsorted(np.flatnonzero(indices < 0), offsets)
    content = SparseRows(indices[indices >= 0], np.diff(offsets), len(vocab))
    return content, _page_matrix(views.field("page"))


def _collect_sample(batches: Batches) -> tuple[pa.Table, np.ndarray, SparseRows]:
    """Return a sample's rows in deterministic order, its vocabulary and its content matrix.

    The ids dominate memory use, so batches are released and ids become column indices in place.
    """
    copied_batches, rows = [], []
    for batch in filter(len, batches):
        ids, sizes = _content_ids(batch["views"])
        rows += np.split(ids, sizes_to_offsets(sizes)[1:-1])
        rest = batch.drop_columns("views").append_column(
            "pages", batch["views"].field("page")
        )
        # A batch's columns share one buffer, so copy the remaining ones to let it be freed.
        copied_batches.append(rest.take(np.arange(len(rest))))
    sample = pa.Table.from_batches(copied_batches).append_column(
        "row", [np.arange(len(rows))]
    )
    sample = sample.sort_by([("example", "ascending"), ("defective", "ascending")])
    rows = [rows[row] for row in sample["row"].to_pylist()]
    ids = np.concatenate(rows)
    sizes = np.fromiter(map(len, rows), np.int64)
    rows.clear()

    seen = np.empty(0, np.int32)
    chunks = np.array_split(ids, len(ids) // _IDS_PER_BATCH + 1)
    for chunk in chunks:
        seen = pd.unique(np.append(seen, chunk))
    terms = np.append(seen[seen >= 0], seen[seen < 0])
    vocab = pd.Index(terms)
    for chunk in chunks:
        chunk[:] = vocab.get_indexer(chunk)
    return sample, terms, SparseRows(ids, sizes, len(terms))


def _fit_sample(sample: pa.Table, content: SparseRows) -> list[Logistic]:
    """Fit and return a calibrated classifier for each view, followed by the blending model."""
    defective = sample["defective"].to_numpy()
    is_labelled = sample["calibration"].to_numpy()
    folds = np.where(is_labelled, sample["sketch"].to_numpy() % _NUM_FOLDS, -1)
    inputs = content, _page_matrix(sample["pages"].combine_chunks())
    fitters = Logistic.fit_sparse, Logistic.fit
    results = [
        _fit_calibrated(
            matrix, defective, sample[view].to_numpy(), folds, partial(fit, ridge=r)
        )
        for view, matrix, fit, r in zip(_VIEWS, inputs, fitters, _RIDGE_PENALTIES)
    ]
    view_models, logits = zip(*results)
    blend = Logistic.fit(
        np.column_stack(logits), _platt_targets(defective[is_labelled]), ridge=0.1
    )
    return [*view_models, blend]


def _fit_calibrated(
    inputs: np.ndarray | SparseRows,
    defective: np.ndarray,
    train_mask: np.ndarray,
    folds: np.ndarray,
    fit: Callable[..., Logistic],
) -> tuple[Logistic, np.ndarray]:
    """Return a view's Platt-scaled classifier and its out-of-fold log-odds on ground-truth rows."""
    logits = np.zeros(len(inputs))
    for fold in range(_NUM_FOLDS):
        train = train_mask & (folds != fold)
        held_out = folds == fold
        logits[held_out] = fit(inputs[train], defective[train]).log_odds(
            inputs[held_out]
        )
    logits = logits[folds >= 0, None]
    calibrator = Logistic.fit(logits, _platt_targets(defective[folds >= 0]), ridge=0.1)
    raw, (slope,) = fit(inputs[train_mask], defective[train_mask]), calibrator.weights
    calibrated = Logistic(
        slope * raw.weights, slope * raw.intercept + calibrator.intercept
    )
    return calibrated, calibrator.log_odds(logits)


def _platt_targets(defective: np.ndarray) -> np.ndarray:
    """Return Platt's targets, smoothed by class counts to avoid overconfidence with few labels."""
    num_positive = defective.sum()
    num_negative = (~defective).sum()
    return np.where(
        defective, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
