"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled clean text.

The class prior is the known fraction of unlabelled text that is toxic, so the loss on clean text is estimated as the
loss on unlabelled text minus the prior times the loss on toxic text. Overfitting the few toxic examples makes that
estimate negative, which a true loss cannot be. The non-negative risk estimator (Kiryo et al., 2017) clamps it at zero
and reverses the gradient when that happens.
"""

import math
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickweave.llm.frames import make_row_udf, map_batches, sample_rows, sample_texts
from tickweave.llm.words import tokenise_words
from tickweave.session import materialize

THRESHOLD = 0.7

# Lengths of the prefixes used as stems to match other forms of a word.
STEM_LENGTHS = range(3, 9)

# Long texts contain most stems by chance, so a recurring term must occur at least twice and once per this many words.
RECURRENCE_WORDS = 150

# Minimum log-likelihood ratio and odds ratio for a term overrepresented in toxic texts to become a feature (a cue).
MIN_EVIDENCE = 6.0
MIN_ODDS_RATIO = 4.0

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.005
_DROPOUT = 0.1

# With so many terms, some are selected by chance. The L1 penalty at MIN_EVIDENCE, and the added evidence to halve it.
_WEAK_EVIDENCE_PENALTY = 0.2
_PENALTY_HALVING_EVIDENCE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over binary features: term presence, regardless of text length, and term recurrence."""

    bias: float
    weights: dict[str, float]

    @cached_property
    def _openings(self) -> frozenset[str]:
        return frozenset(term[: STEM_LENGTHS[0]].rstrip(" +") for term in self.weights)

    def cues_in(self, text: str | None) -> set[str]:
        """Return the weighted terms found in the full text, which explain its score."""
        return self.weights.keys() & extract_terms(text, self._openings)

    def probability(self, text: str | None) -> float:
        """Return the probability that the full text is toxic."""
        return float(
            _sigmoid(
                self.bias + math.fsum(self.weights[term] for term in self.cues_in(text))
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return :meth:`probability` as a column expression."""
        return make_row_udf(self.probability, "double")(text)


def extract_terms(text: str | None, prefixes: Container[str] | None = None) -> set[str]:
    """Extract words (with a trailing space) and their stems. Recurring terms also appear with a ``+`` suffix.

    If ``prefixes`` is given, words whose shortest stem is not in it are skipped to save time.
    """
    words = tokenise_words(text)
    counts = {}
    min_length = STEM_LENGTHS[0]
    for word, count in Counter(words).items():
        if prefixes is None or word[:min_length] in prefixes:
            counts[f"{word} "] = count
            for length in range(min_length, min(len(word), STEM_LENGTHS[-1]) + 1):
                stem = word[:length]
                counts[stem] = counts.get(stem, 0) + count
    recurrence_threshold = max(len(words) / RECURRENCE_WORDS, 2)
    return {
        *counts,
        *(
            f"{term}+"
            for term, count in counts.items()
            if count >= recurrence_threshold
        ),
    }


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text_column: str = "text",
    sample_size: int = 20_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Train on confirmed toxic ``positives`` and ``unlabelled`` texts, of which the fraction ``prior`` is toxic.

    Up to ``sample_size`` distinct texts are sampled from each input, without truncation. Null texts are skipped and
    duplicates count once. The ``max_features`` most discriminative terms get weights. If either input is empty,
    every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be a share from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    toxic_texts, unlabelled_texts = (
        df.select(F.lit(is_toxic).alias("stratum"), F.col(text_column).alias("text"))
        for df, is_toxic in ((positives, True), (unlabelled, False))
    )
    sample = sample_texts(
        toxic_texts.union(unlabelled_texts), sample_size
    ).withColumnRenamed("stratum", "toxic")
    features = _select_features(sample, prior, max_features)
    if not features:
        return ToxicityModel(math.log(prior / (1 - prior)), {})
    term_ids = {term: i for i, term in enumerate(features)}
    untrained = ToxicityModel(0.0, dict.fromkeys(features, 0.0))
    features_udf = make_row_udf(
        lambda text: sorted(term_ids[term] for term in untrained.cues_in(text)),
        "array<int>",
    )
    examples = sample.select(
        "toxic", "place", features_udf("text").alias("cues")
    ).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("place", "ascending")])
    active_features = examples["cues"].combine_chunks()
    rows = pc.list_parent_indices(active_features).to_numpy()
    columns = active_features.flatten().to_numpy()
    is_toxic = examples["toxic"].to_numpy()
    # Underestimating the prior forces false negatives, while overestimating it only raises the lowest scores, so
    # increase it by one standard error.
    adjusted_prior = prior + prior * (1 - prior) / math.sqrt(is_toxic.sum() + 1)
    l1 = _WEAK_EVIDENCE_PENALTY * 0.5 ** (
        (np.array([*features.values()]) - MIN_EVIDENCE) / _PENALTY_HALVING_EVIDENCE
    )
    bias, weights = fit_non_negative_risk(
        rows, columns, is_toxic, len(features), adjusted_prior, l1
    )
    return ToxicityModel(
        bias,
        {
            term: coef
            for term, coef in zip(features, weights.tolist(), strict=True)
            if coef
        },
    )


def train_toxicity_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Train on ``docs``, given ``labels`` (the id, and ``toxic`` as 0 or 1) for a representative sample.

    The positive rate is used as the prior, up to ``sample_size`` positives as the toxic examples, and all of ``docs``
    as the unlabelled set. Null labels are skipped. With no labels, nothing is classified as toxic.
    """
    valid_labels = labels.select(
        id_column, (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    prior = valid_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    toxic_ids = materialize(
        sample_rows(valid_labels.filter("toxic").select(id_column), sample_size)
    )
    return train_toxicity(
        docs.join(F.broadcast(toxic_ids), id_column, "semi"),
        docs,
        prior,
        text_column,
        sample_size,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 at or above ``threshold``, otherwise 0.

    Null and empty texts score like any text with no matching features, and identical texts score the same. All rows
    and columns are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` classifies as toxic, leaving the columns unchanged."""
    return docs.filter(model.score(text_column) < threshold)


def fit_non_negative_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_toxic: np.ndarray,
    num_features: int,
    prior: float,
    l1_penalties: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """Minimise the non-negative risk of the sigmoid loss with Adam, and return the bias and the weights.

    Example ``rows[i]`` has feature ``columns[i]``. Weights are constrained to be non-negative and regularised with L2
    decay and per-feature ``l1_penalties``. Toxic terms tend to co-occur, so each step applies feature dropout:
    otherwise a term that never appears alone would not learn to be predictive on its own.
    """
    toxic_weights = is_toxic * prior / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    params = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    momentum = np.zeros(num_features + 1)
    variance = np.zeros(num_features + 1)
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = rng.random(len(rows), np.float32) >= _DROPOUT
        scores = _sigmoid(
            params[-1] + np.bincount(rows, params[columns] * keep_mask, len(is_toxic))
        )
        sample_weights = (
            clean_weights - toxic_weights
            if clean_weights @ scores >= 0
            else -clean_weights
        )
        logit_grad = sample_weights * scores * (1 - scores)
        reg_grad = (l1_penalties + _WEIGHT_DECAY * params[:-1]) * toxic_weights.max()
        grad = np.append(
            np.bincount(columns, logit_grad[rows] * keep_mask, num_features) + reg_grad,
            logit_grad.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * grad
        variance = 0.99 * variance + 0.01 * grad**2
        params -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return float(params[-1]), params[:-1]


def _select_features(
    sample: DataFrame, prior: float, max_features: int
) -> dict[str, float]:
    """Return the terms strongly overrepresented in toxic texts, mapped to their log-likelihood ratios."""
    positives = sample.filter("toxic")
    # Safe to broadcast: the number of ``draw`` values is bounded by the sample size.
    deduped = positives.unionByName(
        sample.join(F.broadcast(positives.select("draw")), "draw", "anti")
    )
    class_counts = dict(deduped.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return {}
    term_counts = (
        map_batches(
            deduped.select("toxic", "text"),
            _count_terms,
            "term string, toxic long, total long",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("total") - F.col("toxic")
    overall_rate = F.col("total") / sum(class_counts.values())
    evidence = sum(
        count
        * F.log(F.greatest(count, F.lit(1)) / (overall_rate * class_counts[label]))
        for label, count in ((True, toxic_count), (False, unlabelled_count))
    )
    toxic_rate = toxic_count / class_counts[True]
    clean_rate = (unlabelled_count / class_counts[False] - prior * toxic_rate) / (
        1 - prior
    )
    candidates = term_counts.filter(
        (toxic_rate >= MIN_ODDS_RATIO * clean_rate) & (evidence >= MIN_EVIDENCE)
    )
    ranked = candidates.withColumn("evidence", evidence).orderBy(
        F.desc("evidence"), F.desc("term")
    )
    return _drop_redundant_stems(ranked.limit(max_features).collect())


def _drop_redundant_stems(term_stats: list[Row]) -> dict[str, float]:
    """Drop stems that occur in exactly the same texts as a longer term, to avoid false positives on other words."""
    redundant = {
        (term[:length] + ("+" if term.endswith("+") else ""), toxic, total)
        for term, toxic, total, _ in term_stats
        for length in STEM_LENGTHS
        if length < len(term.removesuffix("+"))
    }
    return {
        term: evidence
        for term, toxic, total, evidence in term_stats
        if (term, toxic, total) not in redundant
    }


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, total = Counter(), Counter()
        for is_toxic, text in zip(
            batch["toxic"].to_pylist(), batch["text"], strict=True
        ):
            terms = extract_terms(text.as_py())
            total.update(terms)
            if is_toxic:
                toxic.update(terms)
        if total:
            yield pa.record_batch(
                {
                    "term": list(total),
                    "toxic": [toxic[t] for t in total],
                    "total": [*total.values()],
                }
            )


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)
