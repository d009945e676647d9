"""PII detection using weak supervision (Ratner et al., 2016), without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Expectation-maximisation estimates each labeler's reliability from
their agreement (Dawid and Skene, 1979). The weighted votes give soft labels for training a logistic span classifier.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import apply_text_kernel
from shelfcast.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from shelfcast.llm.sampling import bounded_sample
from shelfcast.sources.folders import materialize

_NUM_HASH_FEATURES = 1 << 18
_CHUNK_BYTES = 16 << 20

# Priors: pseudo-counts of 16 correct votes out of 20 per labeler, and the log odds that a span is PII.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_PRIOR_LOG_ODDS = -0.5


@dataclass(frozen=True)
class PiiSettings:
    """PII model settings.

    Reliabilities are estimated from all spans; the classifier trains on at most ``max_training_spans`` distinct spans.
    """

    max_training_spans: int = 50_000
    rounds: int = 200
    ridge: float = 0.1
    threshold: float = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities, plus classifier weights for labeler votes and hashed surface features."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    threshold: float

    def probability(self, span: Candidate) -> float:
        """Return the probability that a candidate span is PII."""
        if span.certain:
            return 1.0
        score = (
            self.vote_weights @ _apply_labelers(span)
            + self.feature_weights[_hash_features(span)].sum()
        )
        return float(_sigmoid(_PRIOR_LOG_ODDS + score))

    def accept(self, candidates: list[Candidate]) -> list[tuple[Candidate, float]]:
        """Return the accepted (span, probability) pairs, sorted by start offset and kind.

        Includes all ``certain`` spans, plus any others that meet the threshold and are not already fully covered.
        """
        covered = bytearray(max((span.end for span in candidates), default=0))
        accepted = []
        for span in sorted(
            candidates, key=lambda span: (not span.certain, span.start - span.end)
        ):
            is_eligible = span.certain or not all(covered[span.start : span.end])
            if (
                is_eligible
                and (probability := self.probability(span)) >= self.threshold
            ):
                covered[span.start : span.end] = b"\1" * len(span.value)
                accepted.append((span, probability))
        return sorted(
            accepted,
            key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end),
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS.values()]


def _hash_features(span: Candidate) -> list[int]:
    """Return hashed feature indices for the span's shape, length and context words, namespaced by kind."""
    shape = re.sub(r"[^\W\d]\w*", "a", re.sub(r"\d+", "9", span.value))
    features = (
        shape,
        min(len(span.value), 40),
        span.before[-1:],
        span.before[-2:-1],
        span.after,
    )
    return [
        zlib.crc32(f"{span.kind} {i} {value}".encode()) % _NUM_HASH_FEATURES
        for i, value in enumerate(features)
    ]


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming that labeler errors are independent."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, span_counts: np.ndarray, rounds: int
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from the vote patterns and their span counts.

    Accuracies are clipped to at least 0.5, which rules out the symmetric solution in which all labels are flipped.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(rounds):
        soft_labels = compute_soft_labels(votes, reliabilities)
        n_correct = (span_counts * soft_labels) @ (votes > 0) + (
            span_counts * (1 - soft_labels)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (n_correct + _PRIOR_RIGHT) / (span_counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
            0.99,
        )
    return reliabilities


def _fit_classifier(
    votes: np.ndarray, features: np.ndarray, labels: np.ndarray, settings: PiiSettings
) -> list[np.ndarray]:
    """Fit a logistic regression on soft labels with AdaGrad and return the vote and feature weights.

    Each training span is duplicated with its votes zeroed out. This trains the model to predict from surface features
    alone, which is needed when labelers abstain or disagree.
    """
    votes = np.vstack([votes, 0.0 * votes])
    features = np.vstack([features] * 2)
    labels = np.tile(labels, 2)
    weights, squared_grad_sum = np.zeros((2, len(LABELERS) + _NUM_HASH_FEATURES))
    vote_weights, feature_weights = np.split(weights, [len(LABELERS)])
    for _ in range(settings.rounds):
        error = (
            _sigmoid(
                _PRIOR_LOG_ODDS
                + votes @ vote_weights
                + feature_weights[features].sum(axis=1)
            )
            - labels
        )
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(error, features.shape[1]), _NUM_HASH_FEATURES
        )
        gradient = (
            np.concatenate([error @ votes, feature_gradient]) + settings.ridge * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum + 1e-9)
    return [vote_weights, feature_weights]


def _featurize_candidates(texts: pa.Array) -> pa.Array:
    candidates = find_candidates(texts)
    rows = [
        [
            (_apply_labelers(span), _hash_features(span))
            for span in candidates.get(i, ())
        ]
        for i in range(len(texts))
    ]
    int_list_type = pa.list_(pa.int32())
    return pa.array(
        rows,
        pa.list_(pa.struct([("votes", int_list_type), ("features", int_list_type)])),
    )


def fit_pii(docs: DataFrame, settings: PiiSettings = PiiSettings()) -> PiiModel:
    """Fit a PII model on the ``text`` column. With no candidates to train on, it detects only ``certain`` spans."""
    spans_col = apply_text_kernel(
        _featurize_candidates,
        "array<struct<votes: array<int>, features: array<int>>>",
        "text",
        _CHUNK_BYTES,
    )
    candidates = docs.select(spans_col.alias("spans")).select(F.inline("spans"))
    has_vote = F.exists("votes", lambda vote: vote != 0)
    span_counts = materialize(
        candidates.filter(has_vote).groupBy("votes", "features").count()
    )

    # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns, regardless of corpus size.
    patterns = sorted(span_counts.groupBy("votes").agg(F.sum("count")).collect())
    votes = np.array([row[0] for row in patterns], float).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(
        votes, np.array([row[1] for row in patterns], float), settings.rounds
    )

    weights = [np.zeros(len(LABELERS)), np.zeros(_NUM_HASH_FEATURES)]
    if sample := bounded_sample(
        span_counts, settings.max_training_spans, "votes", "features"
    ).collect():
        votes = np.array([row.votes for row in sample])
        features = np.array([row.features for row in sample])
        weights = _fit_classifier(
            votes, features, compute_soft_labels(votes, reliabilities), settings
        )
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())), *weights, settings.threshold
    )


def detect_pii_spans(model: PiiModel, text: Column | str) -> Column:
    """Detect PII in each full text, returning ``kind``, ``start``, ``end``, ``certain`` and ``probability`` per span.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in ``KINDS`` order.
    Spans marked ``certain`` may overlap if their kinds differ. Null or empty text yields an empty array.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
    }

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, candidates in find_candidates(texts).items():
            spans[row] = [
                (span.kind, span.start, span.end, span.certain, p)
                for span, p in model.accept(candidates)
            ]
        return pa.array(
            spans, pa.list_(pa.struct(fields | {"probability": pa.float64()}))
        )

    return_type = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
    return apply_text_kernel(detect_spans, return_type, text, _CHUNK_BYTES)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as "[EMAIL]".

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are unchanged, and all rows and
    columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, candidates in find_candidates(texts).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for span, _ in model.accept(candidates):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
                cursor = max(cursor, span.end)
            redacted[row] = "".join([*parts, text[cursor:]]) if parts else None
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(apply_text_kernel(redact, "string", "text", _CHUNK_BYTES), "text"),
    )
