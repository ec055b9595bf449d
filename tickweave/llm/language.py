"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear SVMs over hashed character n-grams. Families are classified one-vs-rest. Languages within a
family are classified one-vs-one, so each classifier can focus on the features that distinguish its pair.
Each classifier is trained in its own task, so only the weights are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.frames import make_row_udf, sample_texts

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language is a family of its own.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "jv", "ms", "su"),
}

MAX_LANGUAGES = 500

_HASH_BITS = 14
_FEATURES = 2**_HASH_BITS
_LONGEST_SEQUENCE = 4
_LETTERS_AT_ONCE = 2**18
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")

# Excerpt lengths in words. Training uses excerpts as well as full texts so the model generalises to short inputs.
_EXCERPT_WORDS = (3, 12)
_PENALTY = 10.0
_TOLERANCE = 0.02
# Maps a margin of 1, the training target for every example, to odds of about 20 to 1.
_LOG_ODDS_PER_MARGIN = 3.0

ClassPair = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one-vs-rest family weights and one-vs-one weights within each family."""

    families: list[tuple[str, ...]]
    family_weights: np.ndarray
    duel_weights: list[np.ndarray]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the text's language and score: the family confidence times the lowest pairwise confidence."""
        words = _LETTERS.findall(text.lower()) if text else []
        if not words or not self.families:
            return UNDETERMINED, 0.0
        features = extract_ngram_features(words)
        margins = self.family_weights @ features
        family = int(margins.argmax())
        confidence = (
            1 / np.exp(_LOG_ODDS_PER_MARGIN / 2 * (margins - margins[family])).sum()
        )

        languages = self.families[family]
        pair_margins = np.zeros((len(languages), len(languages)))
        pair_margins[np.triu_indices(len(languages), 1)] = (
            self.duel_weights[family] @ features
        )
        pair_margins = pair_margins - pair_margins.T
        best_index = np.lexsort(
            (-pair_margins.sum(axis=1), -(pair_margins > 0).sum(axis=1))
        )[0]
        min_margin = np.delete(pair_margins[best_index], best_index).min(initial=np.inf)
        return languages[best_index], float(
            confidence / (1 + np.exp(-_LOG_ODDS_PER_MARGIN * min_margin))
        )


def extract_ngram_features(words: list[str]) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed character 1- to 4-grams, followed by a bias term of 1."""
    text = f" {' '.join(words)} "
    counts = np.zeros(_FEATURES + 1, np.int64)
    for start in range(0, len(text), _LETTERS_AT_ONCE):
        chunk = text[start : start + _LETTERS_AT_ONCE + _LONGEST_SEQUENCE - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        buckets = []
        for offset in range(_LONGEST_SEQUENCE):
            hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
            buckets.append(hashes[:_LETTERS_AT_ONCE] >> (32 - _HASH_BITS))
        counts += np.bincount(np.concatenate(buckets), minlength=len(counts))
    features = np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))
    features[-1] = 1
    return features


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_size: int = 1_000,
    families: Mapping[str, Collection[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on at most ``sample_size`` distinct full texts per language in ``docs``.

    Rows with no language label or no letters are ignored, and texts are deduplicated. A model trained on a single
    language always predicts it; a model trained on none always predicts ``und``.
    """
    labelled = docs.select(
        F.col(language_column).alias("stratum"), F.col(text_column).alias("text")
    )
    valid_docs = labelled.filter(
        (F.col("stratum") != UNDETERMINED) & _has_letter("text")
    )
    sample = sample_texts(valid_docs, sample_size)
    languages = sorted(
        row.stratum
        for row in sample.select("stratum")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )

    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family = defaultdict(tuple)
    for language in languages:
        languages_by_family[family_by_language.get(language, (language,))] += (
            language,
        )
    family_members = list(languages_by_family.values())
    one_vs_rest = [
        (members, tuple(other for other in languages if other not in members))
        for members in family_members
    ]
    one_vs_one = [
        [((first,), (second,)) for first, second in combinations(members, 2)]
        for members in family_members
    ]
    weights = _fit_pairwise_classifiers(
        sample,
        [pair for group in (one_vs_rest, *one_vs_one) for pair in group],
        sample_size,
    )

    def stack_weights(class_pairs: list[ClassPair]) -> np.ndarray:
        return np.array([weights[pair] for pair in class_pairs], np.float32).reshape(
            -1, _FEATURES + 1
        )

    return LanguageModel(
        family_members,
        stack_weights(one_vs_rest),
        [stack_weights(pairs) for pairs in one_vs_one],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a confidence ``score`` from 0 to 1.

    Null texts and texts with no letters get ``und`` with score 0. The language with the most one-vs-one votes is
    chosen; ties are broken by total margin, then by name. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    identified = docs.withColumn(
        "lang_pred", _predict_language(docs.sparkSession, model, text_column)
    )
    return identified.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows in a ``wanted`` language (default: any the model knows) that score at least ``min_score``.

    The schema is unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.families:
        return docs.filter(_has_letter(text_column))
    pred = _predict_language(docs.sparkSession, model, text_column)
    is_wanted = (
        pred["language"] != UNDETERMINED
        if wanted is None
        else pred["language"].isin(list(wanted))
    )
    return docs.filter(is_wanted & (pred["score"] >= min_score))


def fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Each example is a sparse vector of (indices, values), labelled 1 or -1. Class weights are balanced.
    """
    class_counts = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge_terms = class_counts / (_PENALTY * len(labels))
    hessian_diag = ridge_terms + [values @ values for _, values in examples]
    weights = np.zeros(num_features)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(labels)):
            indices, values = examples[i]
            gradient = (
                labels[i] * (weights[indices] @ values) - 1 + ridge_terms[i] * duals[i]
            )
            if delta := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
                max_violation = max(max_violation, abs(delta) * hessian_diag[i])
    return weights


def _fit_pairwise_classifiers(
    sample: DataFrame, class_pairs: list[ClassPair], texts_per_class: int
) -> Mapping[ClassPair, np.ndarray]:
    """Train one SVM per class pair, splitting ``texts_per_class`` evenly across the languages in each class."""
    assignments = [
        (pair_id, language, label, -(-texts_per_class // len(class_languages)))
        for pair_id, pair in enumerate(class_pairs)
        if all(pair)
        for label, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    # Safe to broadcast: MAX_LANGUAGES bounds the number of assignments.
    assignments_df = F.broadcast(
        sample.sparkSession.createDataFrame(
            assignments, "contest int, stratum string, sign int, texts int"
        )
    )
    training_df = sample.join(assignments_df, "stratum").filter(
        F.col("place") <= F.col("texts")
    )
    fitted = (
        training_df.groupBy("contest")
        .applyInArrow(_fit_pairwise_classifier, "contest int, weights binary")
        .collect()
    )
    weights = {
        class_pairs[row.contest]: np.frombuffer(row.weights, np.float32)
        for row in fitted
    }
    return defaultdict(lambda: np.zeros(_FEATURES + 1), weights)


def _fit_pairwise_classifier(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = []
    for batch in batches:
        for label, sample_key, text in zip(
            batch["sign"].to_pylist(),
            batch["draw"].to_pylist(),
            batch["text"],
            strict=True,
        ):
            words = _LETTERS.findall(text.as_py().lower())
            for length in (
                *(length for length in _EXCERPT_WORDS if length < len(words)),
                len(words),
            ):
                start = sample_key % (len(words) - length + 1)
                features = extract_ngram_features(words[start : start + length])
                indices = np.flatnonzero(features).astype(np.int32)
                entries.append(
                    ((sample_key, label, length), (indices, features[indices]))
                )
    entries.sort(key=lambda entry: entry[0])
    labels = np.array([label for (_, label, _), _ in entries])
    weights = fit_svm(
        [example for _, example in entries], labels, _FEATURES + 1
    ).astype(np.float32)
    yield pa.record_batch(
        {
            "contest": pa.array([key[0].as_py()], pa.int32()),
            "weights": [weights.tobytes()],
        }
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    model_bc = spark.sparkContext.broadcast(vars(model))
    identify_udf = make_row_udf(
        lambda text: LanguageModel(**model_bc.value).identify(text),
        "language string, score double",
    )
    return identify_udf(text_column)


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")
