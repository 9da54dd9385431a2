"""Identify the language of a text in two stages: first its family, then the language within that family.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) on hashed character n-grams. The SVMs
within a family are trained only on its languages, so their weights focus on what distinguishes related languages.
"""

import logging
import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.errors import ConvergenceError
from lapwise.llm.arrays import to_binary_array, slice_by_size, text_bytes, text_sizes
from lapwise.llm.frames import unique_column_name
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 18
# Byte normalization table for n-grams: every non-letter ASCII byte maps to a space.
_BYTE_CODES = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint32,
)
# The SVM C parameter: the weight of the squared hinge loss relative to the regularization term.
_PENALTY = 4.0
_TOLERANCE = 0.01

logger = logging.getLogger(__name__)


class OneVsOneClassifier(NamedTuple):
    """A multiclass classifier with one SVM for each pair of ``classes``, calibrated to output log-odds."""

    classes: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most likely class and its probability, using pairwise coupling (Price et al., 1994)."""
        log_odds = (
            features.astype(np.float64) @ self.weights[:, :-1].T + self.weights[:, -1]
        ).clip(-50, 50)
        odds_against = np.zeros((len(features), self.classes))
        for pair_index, (first, second) in enumerate(
            combinations(range(self.classes), 2)
        ):
            odds_against[:, first] += np.exp(-log_odds[:, pair_index])
            odds_against[:, second] += np.exp(log_odds[:, pair_index])
        probabilities = 1 / (1 + odds_against)
        return probabilities.argmax(axis=1), probabilities.max(
            axis=1
        ) / probabilities.sum(axis=1)


class LanguageModel(NamedTuple):
    """A hierarchical model: the languages in each family, a family classifier, and a language classifier per family."""

    families: list[list[str]]
    among: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and the joint probability of both stages."""
        languages = np.full(len(features), UNDETERMINED, object)
        if not self.families:
            return languages, np.zeros(len(features))
        predicted_families, scores = self.among.decide(features)
        for family_index, (names, classifier) in enumerate(
            zip(self.families, self.within)
        ):
            rows = np.flatnonzero(predicted_families == family_index)
            language_indices, probabilities = classifier.decide(features[rows])
            languages[rows], scores[rows] = (
                np.array(names, object)[language_indices],
                scores[rows] * probabilities,
            )
        return languages, scores


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = 3000,
    families: Mapping[str, Hashable] | None = None,
    max_epochs: int = 1000,
) -> LanguageModel:
    """Fit a model on at most ``sample_size`` distinct, untruncated texts, sampled evenly across languages.

    ``families`` maps each language to its family; an unmapped language forms its own family. By default, languages are
    clustered by text similarity. Rows with a null label or no letters are ignored. If no rows remain, the model
    predicts every text as undetermined.
    """
    labels, features = _sample_training_data(labelled, text_col, label_col, sample_size)
    languages = sorted(set(labels))
    if families is None:
        groups = _cluster_languages(
            {
                name: features[labels == name].mean(axis=0, dtype=np.float32)
                for name in languages
            }
        )
    else:
        family_by_language = {name: families.get(name, (name,)) for name in languages}
        groups = [
            [name for name in languages if family_by_language[name] == key]
            for key in dict.fromkeys(family_by_language.values())
        ]
    family_classifier = _fit_one_vs_one(
        features, [np.isin(labels, names) for names in groups], max_epochs
    )
    language_classifiers = [
        _fit_one_vs_one(features, [labels == name for name in names], max_epochs)
        for names in groups
    ]
    return LanguageModel(groups, family_classifier, language_classifiers)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed solely from the row's full text.

    A text that is null or has no letters gets ``und`` with a score of 0. Ties go to the language listed first in the
    model. All rows are kept, including duplicates, and empty input produces empty output. Existing columns with either
    name are overwritten.
    """
    prediction_col = unique_column_name(documents, "guess")
    predictions = documents.withColumn(
        prediction_col, _prediction_column(model, text_col)
    )
    return predictions.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`identify_languages` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. By default, all of the model's languages are allowed, so only undetermined and
    low-confidence texts are dropped. An empty model cannot classify anything, so it logs a warning and keeps every text
    that contains a letter. Requesting a language that the model was not trained on raises ``ValueError``.
    """
    if unknown := sorted(
        set(languages or ()).difference([UNDETERMINED], *model.families)
    ):
        raise ValueError(f"the model has not learned {', '.join(unknown)}")
    if not model.families and languages is None:
        logger.warning(
            "no labelled text was found to learn languages from, so every text with a letter is kept"
        )
        return documents.filter(F.col(text_col).rlike(_LETTER))
    prediction = _prediction_column(model, text_col)
    is_allowed = (
        prediction.lang_pred != UNDETERMINED
        if languages is None
        else prediction.lang_pred.isin(*languages)
    )
    return documents.filter(is_allowed & (prediction.score >= min_score))


def extract_text_features(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices with the square roots of the relative frequencies of their lowercased, hashed byte n-grams."""
    whitespace_indices = np.concatenate(
        list(_ngram_feature_indices(np.full(_MAX_NGRAM_LENGTH, ord(" "), np.uint8)))
    )
    for rows in slice_by_size(text_sizes(texts) + _NUM_FEATURES, _CHUNK_BYTES):
        data, offsets = text_bytes(pc.utf8_lower(texts[rows]))
        # Pad each text with spaces so that no n-gram spans adjacent texts.
        data = np.insert(data, np.repeat(offsets, _MAX_NGRAM_LENGTH - 1), ord(" "))
        offsets = offsets + (_MAX_NGRAM_LENGTH - 1) * np.arange(len(offsets))
        counts = np.zeros((len(offsets) - 1, _NUM_FEATURES), np.float32)
        for start in range(0, offsets[-1], _CHUNK_BYTES):
            end = min(start + _CHUNK_BYTES, offsets[-1])
            row_start = np.repeat(
                np.arange(len(counts)) * _NUM_FEATURES,
                np.diff(offsets.clip(start, end)),
            )
            for feature_indices in _ngram_feature_indices(
                data[start : end + _MAX_NGRAM_LENGTH - 1]
            ):
                counts += np.bincount(
                    row_start + feature_indices, minlength=counts.size
                ).reshape(counts.shape)
        counts[:, whitespace_indices] = 0
        yield rows, np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _prediction_column(model: LanguageModel, text_col: str) -> Column:
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for rows, features in extract_text_features(texts):
            languages[rows], scores[rows] = model.predict(features)
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER), False
        ).to_numpy(zero_copy_only=False)
        columns = [
            pa.array(np.where(has_letter, languages, UNDETERMINED), pa.string()),
            pa.array(scores * has_letter),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text_col)


def _ngram_feature_indices(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hashed feature indices at all positions where the longest n-gram fits."""
    codes = _BYTE_CODES[data]
    n_positions = len(data) - _MAX_NGRAM_LENGTH + 1
    grams = np.uint32(0)
    for offset in range(_MAX_NGRAM_LENGTH):
        grams = (grams << 8) | codes[offset : offset + n_positions]
        yield (grams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)


def _sample_training_data(
    labelled: DataFrame, text_col: str, label_col: str, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the texts with the lowest hashes, round-robin by language. Only the hashes are shuffled to select them."""
    examples = (
        labelled.select(
            F.col(label_col).cast("string").alias("label"),
            F.col(text_col).alias("text"),
        )
        .filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("lot", F.xxhash64("text"))
    )
    hashes = materialize(examples.select("label", "lot").distinct())
    # Prefilter with a generous cutoff to limit each language's window partition to a few times the sample size.
    is_below_cutoff = (F.col("lot") / 2.0**64 + 0.5) * F.col(
        "count"
    ) < 2 * sample_size + 100
    candidates = join_summary(
        hashes, materialize(hashes.groupBy("label").count()), "label"
    ).filter(is_below_cutoff)
    ranked = candidates.withColumn(
        "turn", F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    )
    sampled_keys = (
        ranked.orderBy("turn", "label").limit(sample_size).select("label", "lot")
    )

    @F.arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [
                features.astype(np.float16)
                for _, features in extract_text_features(texts)
            ]
        )
        return to_binary_array(features.ravel(), np.full(len(texts), _NUM_FEATURES))

    sampled_examples = examples.join(
        F.broadcast(sampled_keys), ["label", "lot"], "left_semi"
    ).distinct()
    sample = sampled_examples.select(
        "label", "lot", extract_packed_features("text").alias("features")
    ).toArrow()
    order = pc.sort_indices(
        sample, [("lot", "ascending"), ("label", "ascending")]
    ).to_numpy()
    # Fill row by row in half precision, since every full copy would add to driver memory usage.
    features = np.empty((len(order), _NUM_FEATURES), np.float16)
    for position, packed in zip(np.argsort(order), sample["features"]):
        features[position] = np.frombuffer(packed.as_buffer(), np.float16)
    return sample["label"].to_numpy()[order], features


def _cluster_languages(centroids: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Cluster ``n`` languages into ``ceil(sqrt(n))`` families by Ward linkage, which keeps the number of SVMs low."""

    def ward_distance(pair: tuple[list[str], list[str]]) -> float:
        first, second = (
            np.mean([centroids[name] for name in group], axis=0) for group in pair
        )
        return float(((first - second) ** 2).sum()) / (
            1 / len(pair[0]) + 1 / len(pair[1])
        )

    groups = [[name] for name in centroids]
    while len(groups) > math.ceil(math.sqrt(len(centroids))):
        closest = min(combinations(groups, 2), key=ward_distance)
        groups = sorted(
            [
                *(group for group in groups if group not in closest),
                sorted(closest[0] + closest[1]),
            ]
        )
    return groups


def _fit_one_vs_one(
    features: np.ndarray, class_masks: list[np.ndarray], max_epochs: int
) -> OneVsOneClassifier:
    def fit_pair(positive_mask: np.ndarray, negative_mask: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(positive_mask | negative_mask)
        signed_features = np.ones((len(rows), _NUM_FEATURES + 1), np.float32)
        for position, row in enumerate(rows):
            signed_features[position, :-1] = features[row]
        np.negative(
            signed_features, out=signed_features, where=negative_mask[rows, None]
        )
        weights = _fit_linear_svm(signed_features, max_epochs)
        return weights * _fit_platt_scale(signed_features @ weights)

    pair_weights = [
        fit_pair(positive_mask, negative_mask)
        for positive_mask, negative_mask in combinations(class_masks, 2)
    ]
    return OneVsOneClassifier(
        len(class_masks),
        np.array(pair_weights, np.float64).reshape(-1, _NUM_FEATURES + 1),
    )


def _fit_linear_svm(signed_features: np.ndarray, max_epochs: int) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Each row must already be multiplied by its label, +1 or -1.
    """
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    weights = np.zeros(signed_features.shape[1], np.float32)
    duals = np.zeros(len(signed_features))
    curvature = np.einsum("ij,ij->i", signed_features, signed_features) + ridge
    for _ in range(max_epochs):
        gradients = signed_features @ weights - 1 + ridge * duals
        active_rows = np.flatnonzero(
            np.where(duals > 0, np.abs(gradients), -gradients) > _TOLERANCE
        )
        if not len(active_rows):
            return weights
        for row in rng.permutation(active_rows):
            step = max(
                (1 - signed_features[row] @ weights - ridge * duals[row])
                / curvature[row],
                -duals[row],
            )
            duals[row] += step
            weights += np.float32(step) * signed_features[row]
    raise ConvergenceError(
        f"a support vector machine did not converge in {max_epochs} epochs"
    )


def _fit_platt_scale(margins: np.ndarray) -> float:
    """Fit Platt scaling without an intercept. Label smoothing keeps the scale finite when the classes are separable."""
    smoothing = 1 / (len(margins) / 2 + 2)
    scales = np.geomspace(0.1, 30, 60)
    log_odds = np.outer(scales, margins)
    return float(
        scales[(np.logaddexp(0, -log_odds) + smoothing * log_odds).sum(axis=1).argmin()]
    )
