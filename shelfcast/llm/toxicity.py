"""Toxicity scoring with k-nearest neighbours (k-NN) over TF-IDF vectors, using cosine similarity.

Similarity over the full vocabulary reflects topic rather than tone, so the vectors only include terms that a
likelihood-ratio test associates with the toxic label (Dunning, 1993; Yang and Pedersen, 1997). Neighbour votes are
weighted by similarity, and Platt scaling converts the toxic vote fraction into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    counts_to_offsets,
    find_sorted,
    apply_text_kernel,
    sanitize_text,
    to_struct_array,
)
from shelfcast.llm.block_max import BlockMaxIndex, SparseRows
from shelfcast.llm.frequencies import compute_document_frequencies
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.words import TokenizedTexts
from shelfcast.sources.folders import materialize

_NEIGHBOURS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.bool_(), "similarity": pa.float64()})
)
_PREDICTION_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: long, toxic: boolean, similarity: double>>"
_NUM_TOP_TERMS = 5

# Near-duplicate detection: number of shingles per sketch and number of words per shingle.
_SKETCH_SHINGLES, _SHINGLE_WORDS = 16, 5

# Pseudo-votes at the base rate, each weighted like an exact match. They dominate when neighbours are few or distant.
_PRIOR_VOTES = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_examples`` caps the labelled sample and ``max_terms`` caps the vocabulary."""

    max_examples: int = 20_000
    max_terms: int = 2_000
    # Term selection thresholds: G statistic (p = 0.001) and frequency ratio of toxic to non-toxic examples.
    min_association: float = 10.83
    min_lift: float = 12.0
    # Cap on the word count used for length normalization, so that long texts do not dilute term weights.
    passage_words: int = 100
    neighbours: int = 50
    block_size: int = 64


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer holding sorted term hashes and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray
    passage_words: int

    def vectors(self, tokens: TokenizedTexts) -> tuple[SparseRows, np.ndarray]:
        """Return L2-normalized vectors with sublinear TF, and the position where each entry's term first occurs.

        The capped word count contributes to the norm as an implicit dimension unique to each text. Without it, two
        texts that share a single incidental term could have the maximum similarity.
        """
        positions, term_ids = find_sorted(self.terms, tokens.hashes())
        text_ids = tokens.owners(positions)
        _, first_idx, tf = np.unique(
            text_ids * len(self.terms) + term_ids, return_index=True, return_counts=True
        )
        text_ids = text_ids[first_idx]
        term_ids = term_ids[first_idx]
        weights = (1 + np.log(tf)) * self.idf[term_ids]
        weights /= np.sqrt(
            np.bincount(text_ids, weights**2)[text_ids]
            + tokens.counts[text_ids].clip(max=self.passage_words)
        )
        offsets = counts_to_offsets(np.bincount(text_ids, minlength=len(tokens.counts)))
        return SparseRows(offsets, term_ids, weights), positions[first_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model: the indexed examples, their ids and labels, and the Platt scaling slope and intercept."""

    tf_idf: TfIdf
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    toxic_share: float
    prior_weight: float
    neighbours: int
    calibration: tuple[float, float] = (0.0, -np.inf)

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the similarity-weighted fraction of toxic neighbours, smoothed towards the base rate."""
        toxic_votes = (
            similarities @ self.toxic[indices] + self.prior_weight * self.toxic_share
        )
        return toxic_votes / (similarities.sum() + self.prior_weight)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated score, top terms and nearest neighbours for each text."""
        tokens = TokenizedTexts.alphanumeric(texts)
        vectors, first_positions = self.tf_idf.vectors(tokens)
        raw_scores = np.full(len(texts), self.toxic_share)
        top_terms = [[]] * len(texts)
        neighbours = [[]] * len(texts)
        for row in np.flatnonzero(np.diff(vectors.bounds)):
            span = slice(vectors.bounds[row], vectors.bounds[row + 1])
            indices, similarities = self.index.nearest(
                vectors.terms[span], vectors.weights[span], self.neighbours
            )
            raw_scores[row] = self.vote(indices, similarities)
            top_entries = np.argsort(-vectors.weights[span], kind="stable")[
                :_NUM_TOP_TERMS
            ]
            top_terms[row] = [
                tokens.spelling(position)
                for position in first_positions[span][top_entries]
            ]
            neighbours[row] = list(
                zip(self.doc_ids[indices], self.toxic[indices], similarities)
            )
        return to_struct_array(
            score=0.5
            + 0.5
            * np.tanh((self.calibration[0] * raw_scores + self.calibration[1]) / 2),
            terms=pa.array(top_terms, pa.list_(pa.string())),
            neighbours=pa.array(neighbours, _NEIGHBOURS_TYPE),
        )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled texts. Exact duplicates are merged by majority label, with ties marked toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).cast("int").alias("toxic")
    ).dropna()
    sample = bounded_sample(valid_labels, limit, "doc_id", "toxic")
    labelled = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.alphanumeric(texts)
    starts, shingles = tokens.grams(tokens.hashes(), _SHINGLE_WORDS)
    shingles_by_text = np.split(
        shingles.view(np.int64), np.searchsorted(starts, tokens.bounds[1:])
    )[:-1]
    return pa.array(
        [np.unique(hashes)[:_SKETCH_SHINGLES] for hashes in shingles_by_text],
        pa.list_(pa.int64()),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that are near-duplicates of those with the same label and a smaller ``doc_id``.

    Counting edited copies of a toxic text separately would associate all of its rare words with the toxic label.
    """
    sketches = examples.select(
        "doc_id",
        "toxic",
        apply_text_kernel(_compute_sketches, "array<long>", "text").alias("shingles"),
    )
    is_repeat = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("toxic", "shingle")
    )
    shingles = sketches.withColumn("shingle", F.explode("shingles")).select(
        "doc_id", is_repeat.alias("is_repeat")
    )
    duplicates = (
        shingles.groupBy("doc_id")
        .agg(F.avg(F.col("is_repeat").cast("int")).alias("share"))
        .filter("share > 0.5")
    )
    return examples.join(
        F.broadcast(materialize(duplicates.select("doc_id"))), "doc_id", "left_anti"
    )


def _distinct_word_hashes(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.alphanumeric(texts)
    hashes = tokens.hashes().view(np.int64)
    return pa.array(
        [np.unique(hashes[start:end]) for start, end in pairwise(tokens.bounds)],
        pa.list_(pa.int64()),
    )


def _select_terms(
    examples: DataFrame, n_total: int, n_toxic: int, settings: ToxicitySettings
) -> np.ndarray:
    """Select the terms most associated with the toxic label by G-test and return their sorted hashes."""
    doc_terms = examples.select(
        "toxic",
        apply_text_kernel(_distinct_word_hashes, "array<long>", "text").alias("terms"),
    )
    term_counts = (
        doc_terms.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
    )

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    in_toxic = F.col("in_toxic")
    in_all = F.col("in_all")
    alt_log_likelihood = log_likelihood(in_toxic, in_all) + log_likelihood(
        n_toxic - in_toxic, n_total - in_all
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    has_min_lift = (
        in_toxic * (n_total - n_toxic)
        >= settings.min_lift * (in_all - in_toxic) * n_toxic
    )
    candidates = term_counts.filter(
        has_min_lift & (g_statistic >= settings.min_association)
    )
    top_terms = candidates.orderBy(g_statistic.desc(), "term").take(settings.max_terms)
    return np.sort(np.array([row.term for row in top_terms], np.int64).view(np.uint64))


def _fit_tfidf(docs: DataFrame, terms: np.ndarray, passage_words: int) -> TfIdf:
    """Fit smoothed inverse document frequencies on all documents, including unlabelled ones."""
    doc_freqs, n_docs = compute_document_frequencies(
        docs, lambda tokens: find_sorted(terms, tokens.hashes()), len(terms)
    )
    return TfIdf(terms, 1 + np.log((1 + n_docs) / (1 + doc_freqs)), passage_words)


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite on separable data."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _calibrate(model: ToxicityModel, vectors: DataFrame) -> ToxicityModel:
    """Calibrate the model on the leave-one-out scores of its training examples."""

    def score_leave_one_out(doc_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        raw_scores = []
        for doc_id, vector in zip(doc_ids.to_pylist(), vectors.to_pylist()):
            term_ids = np.array(vector["terms"], np.int64)
            weights = np.array(vector["weights"])
            indices, similarities = model.index.nearest(
                term_ids, weights, model.neighbours + 1
            )
            non_self = np.flatnonzero(model.doc_ids[indices] != doc_id)[
                : model.neighbours
            ]
            raw_scores.append(model.vote(indices[non_self], similarities[non_self]))
        return pa.array(raw_scores, pa.float64())

    scored = sorted(
        vectors.select(
            F.arrow_udf(score_leave_one_out, "double")("doc_id", "vector"), "toxic"
        ).collect()
    )
    return (
        replace(model, calibration=_fit_platt_scaling(*map(np.array, zip(*scored))))
        if scored
        else model
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), where 1 means toxic.

    Label rows with nulls or no matching document are ignored, and exact and near-duplicates count once. If there are
    no training examples, every text scores 0.
    """
    examples = _deduplicate_examples(
        materialize(_sample_examples(docs, labels, settings.max_examples))
    )
    n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    terms = (
        _select_terms(examples, n_total, n_toxic, settings)
        if n_toxic
        else np.zeros(0, np.uint64)
    )
    tf_idf = _fit_tfidf(docs, terms, settings.passage_words)

    def vectorize(texts: pa.Array) -> pa.Array:
        return tf_idf.vectors(TokenizedTexts.alphanumeric(texts))[0].to_arrow()

    vector = apply_text_kernel(
        vectorize, "terms array<long>, weights array<double>", "text"
    )
    vectors = materialize(
        examples.select(F.col("doc_id").cast("long"), "toxic", vector.alias("vector"))
    )
    table = vectors.toArrow().sort_by("doc_id")
    rows = SparseRows.from_arrow(table["vector"].combine_chunks())
    index = BlockMaxIndex.of(rows, len(terms), settings.block_size)
    doc_ids = table["doc_id"].to_numpy()
    is_toxic = table["toxic"].to_numpy()
    # Mean similarity between an example and another text with identical terms.
    self_similarity = (
        (rows.weights @ rows.weights) / np.count_nonzero(np.diff(rows.bounds))
        if len(rows.weights)
        else 1.0
    )
    base_rate = n_toxic / max(n_total, 1)
    prior_weight = _PRIOR_VOTES * float(self_similarity)
    return _calibrate(
        ToxicityModel(
            tf_idf,
            index,
            doc_ids,
            is_toxic,
            base_rate,
            prior_weight,
            settings.neighbours,
        ),
        vectors,
    )


def score_toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Score each full text, returning a struct of ``score`` (0 to 1), top-weighted ``terms`` and ``neighbours``.

    Neighbours are ordered by descending similarity, then ascending ``doc_id``. A text with no vocabulary terms, such
    as a null or empty one, gets the calibrated base rate with no terms or neighbours.
    """
    return apply_text_kernel(model.judge, _PREDICTION_SCHEMA, text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Preserves all columns and requires no shuffle."""
    return docs.filter(score_toxicity(model, "text")["score"] < threshold)
