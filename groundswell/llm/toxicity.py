"""Grade document toxicity with cumulative-link ordinal regression (McCullagh 1980).

A document's features are its words and their stems; stems let weights generalise to word forms unseen in training.
Feature values are log-scaled term frequencies, down-weighted in long texts, where a term is more likely to occur by
chance. The weighted sum of the features is a single score shared by all grades:
``P(grade > k) = sigmoid(score - threshold[k])``, with increasing thresholds. Weights are non-negative, so one word
cannot offset another, and regularisation keeps most of them at zero.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from groundswell.functions.arrays import array_sum, projection_barrier, let
from groundswell.llm.batches import pack_row, unpack_row
from groundswell.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A stem is a fixed-length prefix of a longer word, followed by a character that cannot occur in a word.
STEM_LENGTHS, STEM_MARK = (4, 6), "-"
MAX_TRAINING_DOCS = 20_000
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
# A word is an abuse marker if at least this number and fraction of the labelled documents containing it are toxic.
MARKER_DOCS, MARKER_PRECISION = 5, 0.9
# Distinct word count at which the length normalisation factor is 1.
TYPICAL_WORDS = 200
# Assumes that keeping a toxic document costs twice as much as dropping a clean one.
REJECT_THRESHOLD = 1 / 3
TRAINING_STEPS = 600


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled documents as a sparse COO matrix: ``features[columns[i]]`` has ``values[i]`` in document ``rows[i]``.

    ``grades`` holds one label per document, where 0 means clean.
    """

    features: list[str]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray

    def per_document(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one per matrix entry, by document."""
        return np.bincount(self.rows, entry_values, len(self.grades))

    def per_feature(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one per matrix entry, by feature."""
        return np.bincount(self.columns, entry_values, len(self.features))


@dataclass(frozen=True)
class OrdinalModel:
    """Non-zero word and stem weights, and the increasing thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]


def _words() -> Column:
    return projection_barrier(
        regexp_extract_all(
            lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
        ).alias("words")
    )


def _extract_features(words: Column) -> Column:
    """Return ``words`` and their stems, keeping duplicates. A stem is null if its word is too short."""

    def stems(length: int) -> Column:
        mark = lit(STEM_MARK)
        return transform(
            words,
            lambda word: when(
                F.length(word) > length, concat(word.substr(1, length), mark)
            ),
        )

    return concat(words, *map(stems, STEM_LENGTHS))


def _feature_entries(vocabulary: Sequence[str]) -> Column:
    """Return a ``(feature, value)`` struct for each ``vocabulary`` feature found in the ``words`` column."""

    def count_hits(hits: Column) -> Column:
        """Derive term frequencies from run boundaries, since equal values are adjacent in the sorted ``hits``."""
        ends = transform(
            hits, lambda hit, i: when(~hit.eqNullSafe(get(hits, i + 1)), i + 1)
        )
        return let(
            array_compact(ends),
            lambda ends: transform(ends, lambda end, i: to_entry(hits, ends, end, i)),
        )

    def to_entry(hits: Column, ends: Column, end: Column, run_index: Column) -> Column:
        term_frequency = end - coalesce(get(ends, run_index - 1), lit(0))
        return struct(
            get(hits, end - 1).alias("feature"),
            (1 + log(term_frequency)).alias("value"),
        )

    # A word and its stems share a prefix, so a prefix filter eliminates most words before stemming.
    prefix_length = min(STEM_LENGTHS)
    prefixes = sorted({feature[:prefix_length] for feature in vocabulary})
    candidates = F.filter(
        "words", lambda word: word.substr(1, prefix_length).isin(*prefixes)
    )
    return let(
        sort_array(
            F.filter(let(candidates, _extract_features), lambda x: x.isin(*vocabulary))
        ),
        count_hits,
    )


def _length_factor() -> Column:
    return F.pow(
        TYPICAL_WORDS / greatest(size(array_distinct("words")), lit(1)), 0.25
    ).alias("factor")


def _g_statistic(
    toxic_freq: Column, doc_freq: Column, n_toxic: int, n_docs: int
) -> Column:
    """Compute the G statistic for the 2x2 contingency table of documents by feature presence and label."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    alternative_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    return 2 * (alternative_ll - log_likelihood(lit(n_toxic), lit(n_docs)))


def sample_training_examples(
    documents: DataFrame, grades: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> TrainingExamples:
    """Build a hash-based training sample of at most ``max_docs`` documents that have a ``grade`` in ``grades``.

    Null ids and grades are ignored, each document takes its highest grade, and documents are deduplicated. The
    features are all words and stems in the sample that are significantly more frequent in toxic documents.
    """
    labels = (
        grades.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    # Bottom-k sketch: exact duplicates and most near-duplicates share their smallest word hashes.
    sketch = F.slice(
        sort_array(array_distinct(transform("words", lambda word: xxhash64(word)))),
        1,
        6,
    )
    duplicate_groups = texts.select("*", _words()).groupBy(
        "grade", sketch.alias("sketch")
    )
    sample = materialize(duplicate_groups.agg(min_by("text", "doc_id").alias("text")))
    tokenized = sample.select("grade", "sketch", _words())

    is_toxic = col("grade") > 0
    n_toxic, n_docs = sample.agg(count_if(is_toxic), count("*")).first()
    distinct_features = array_distinct(let(array_distinct("words"), _extract_features))
    significant = (
        tokenized.select("grade", explode(distinct_features).alias("feature"))
        .dropna()
        .groupBy("feature")
        .agg(count_if(is_toxic).alias("toxic"), count("*").alias("total"))
        .filter(col("toxic") * n_docs > col("total") * n_toxic)
        .withColumn(
            "evidence", _g_statistic(col("toxic"), col("total"), n_toxic, n_docs)
        )
        .filter(col("evidence") >= MIN_G_STATISTIC)
    )
    features = [
        row.feature
        for row in significant.orderBy(desc("evidence"), "feature")
        .select("feature")
        .collect()
    ]
    key_columns = col("sketch").cast("string"), col("grade").cast("int")
    vectors = tokenized.select(
        *key_columns, _feature_entries(features).alias("entries"), _length_factor()
    )
    vectors = vectors.toArrow().sort_by(
        [("sketch", "ascending"), ("grade", "ascending")]
    )
    entries = pc.list_flatten(vectors["entries"])
    rows = pc.list_parent_indices(vectors["entries"]).to_numpy()
    columns = pc.index_in(
        pc.struct_field(entries, "feature"), pa.array(features, pa.string())
    ).to_numpy()
    values = (
        pc.struct_field(entries, "value").to_numpy()
        * vectors["factor"].to_numpy()[rows]
    )
    return TrainingExamples(
        features, rows, columns, values, vectors["grade"].to_numpy()
    )


def with_severity_grades(
    examples: TrainingExamples, thresholds: Sequence[int] = (2, 4)
) -> TrainingExamples:
    """Convert binary labels to severity grades.

    A toxic document gains one grade for each of the ``thresholds`` that its count of distinct marker words reaches.
    """
    is_toxic = examples.grades > 0
    n_docs = examples.per_feature(np.ones(len(examples.rows)))
    n_toxic = examples.per_feature(is_toxic[examples.rows])
    is_word = np.array(
        [not feature.endswith(STEM_MARK) for feature in examples.features], bool
    )
    is_marker = is_word & (
        n_toxic >= np.maximum(MARKER_PRECISION * n_docs, MARKER_DOCS)
    )
    marker_counts = examples.per_document(is_marker[examples.columns])
    return replace(
        examples,
        grades=is_toxic * (1 + np.searchsorted(thresholds, marker_counts, "right")),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit(
    examples: TrainingExamples, lasso: float = 0.02, ridge: float = 0.02
) -> OrdinalModel:
    """Fit the model by maximum likelihood with an elastic-net penalty, using projected Adam.

    ``lasso`` (L1) drops uninformative features, and ``ridge`` (L2) spreads weight across correlated ones.
    With no toxic examples, the model has no thresholds and classifies every document as clean.
    """
    grades = examples.grades
    n_features = len(examples.features)
    max_grade = int(grades.max(initial=0))
    if max_grade == 0:
        return OrdinalModel({}, [])

    # Parameter layout: feature weights, the first threshold, then the gaps between consecutive thresholds.
    min_params = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(max_grade - 1, 0.01)]
    )
    params = np.concatenate([np.zeros(n_features), np.ones(max_grade)])

    def compute_gradient() -> np.ndarray:
        bounds = np.concatenate([[-np.inf], np.cumsum(params[n_features:]), [np.inf]])
        scores = examples.per_document(params[examples.columns] * examples.values)
        prob_above = _sigmoid(scores - bounds[grades + 1])
        prob_below = _sigmoid(bounds[grades] - scores)
        gap_term = 1 / np.expm1(np.diff(bounds))[grades]
        d_bound = np.bincount(grades, prob_below + gap_term, max_grade + 2)
        d_bound -= np.bincount(grades + 1, prob_above + gap_term, max_grade + 2)
        d_weight = examples.per_feature(
            (prob_above - prob_below)[examples.rows] * examples.values
        )
        return np.concatenate(
            [
                d_weight + lasso + ridge * params[:n_features],
                np.cumsum(d_bound[max_grade:0:-1])[::-1],
            ]
        )

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        gradient = compute_gradient()
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        params = np.maximum(
            params - 0.3 * (1 - step / TRAINING_STEPS) * direction, min_params
        )

    weights = {
        feature: float(weight)
        for feature, weight in zip(examples.features, params)
        if weight > 0
    }
    return OrdinalModel(weights, np.cumsum(params[n_features:]).tolist())


def with_toxicity(
    documents: DataFrame, model: OrdinalModel, reject_above: float = REJECT_THRESHOLD
) -> DataFrame:
    """Add toxicity predictions for each document's full text, using column expressions and no shuffle.

    ``expected_severity`` is the mean grade and ``grade`` is the median. ``toxic_probability`` is ``P(grade > 0)``,
    and ``is_toxic`` is true when it exceeds ``reject_above``. Null or empty text is scored like any text with no
    weighted features. All rows are preserved, so empty input stays empty. Columns with these names are overwritten.
    """
    weights = from_json(lit(json.dumps(model.weights)), "map<string, double>")
    total = array_sum(
        _feature_entries(list(model.weights)),
        lambda entry: weights[entry["feature"]] * entry["value"],
    )
    score = projection_barrier((total * _length_factor()).alias("score"))
    scored = documents.select(pack_row(), _words()).select("row", score)
    probs_above = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ] or [lit(0.0)]
    predictions = {
        "expected_severity": sum(probs_above),
        "toxic_probability": probs_above[0],
        "grade": sum((prob > 0.5).cast("int") for prob in probs_above),
        "is_toxic": probs_above[0] > reject_above,
    }
    return unpack_row(scored, predictions)
