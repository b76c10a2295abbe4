"""Toxicity scoring with a classifier trained by positive-unlabelled (PU) learning.

Moderators label toxic documents, but there are no verified negatives. The entire corpus is therefore used as
unlabelled data, and a risk estimator corrected by the class prior replaces negative examples.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from tillstream.llm.arrays import (
    Tokens,
    build_list_array,
    map_slices,
    run_starts,
    string_hashes,
    iter_text_slices,
)
from tillstream.llm.documents import doc_id, stored, text
from tillstream.llm.pu_learning import Examples, fit_weights, sigmoid

# Features are lowercased words plus their prefixes of these lengths, which act as stems shared by inflected forms.
STEM_LENGTHS = (4, 6)

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training uses a random sample of at most `most_positives` confirmed documents. Features found in at least two of
    them are counted over the whole corpus, about `cues_per_pass` per pass. A feature is selected if most documents
    containing it are estimated to be toxic and its log-likelihood ratio is at least `evidence`. Unlabelled documents
    are not sampled: they are partitioned into bags of about `bag_documents`, each bag trains a classifier in its own
    task, and the weights are averaged. `penalty` is the regularization strength: one unit of weight costs as much as
    misclassifying that many confirmed documents.
    """

    most_positives: int = 20_000
    cues_per_pass: int = 1_000_000
    evidence: float = 8.0
    bag_documents: int = 100_000
    penalty: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the sorted feature hashes in `cues`.

    The log-odds that a text is toxic are `bias` plus the `weights` of the features it contains.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1 for its full text, without a shuffle.

        A text with no known features, such as a null or empty one, gets the lowest score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.cues, self.weights, self.bias)
        )

        def score_slice(batch: pa.RecordBatch) -> dict:
            vocabulary, weights, bias = broadcast_model.value
            row_indices, feature_indices = _find_features(batch["text"], vocabulary)
            margins = (
                np.bincount(row_indices, weights[feature_indices], batch.num_rows)
                + bias
            )
            return {"doc_id": batch["doc_id"], "score": sigmoid(margins)}

        return map_slices(
            docs.select(doc_id(), text()), score_slice, "doc_id bigint, score double"
        )


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the class prior from a random audit sample as the smoothed rate of `toxic` = 1, ignoring nulls."""
    num_toxic, num_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    return (num_toxic + 0.5) / (num_labelled + 5)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on `docs`, using the `doc_id` values in `confirmed` as positives. `prior` is the toxic fraction of `docs`.

    Null and unknown ids are ignored, and confirmations are deduplicated. Duplicate documents count once per
    occurrence. If there are too few positives to select any feature, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1.")
    ids = (
        confirmed.select(doc_id())
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(training.most_positives)
    )
    positive_labels = broadcast(stored(ids).withColumn("confirmed", lit(True)))
    corpus = docs.select(doc_id(), text()).join(positive_labels, "doc_id", "left")
    num_docs, num_positives = corpus.agg(count("*"), count("confirmed")).first()

    vocabulary = _select_features(
        corpus, num_positives / max(num_docs, 1), prior, training
    )
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), math.log(prior / (1 - prior)))
    examples = stored(
        _build_training_examples(
            corpus,
            vocabulary,
            bags=max(2, math.ceil(num_docs / training.bag_documents)),
        )
    )
    weights = _fit_bagged_weights(
        examples, len(vocabulary), prior, training.penalty * prior / num_positives
    )
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def _select_features(
    corpus: DataFrame, confirmed_rate: float, prior: float, training: TrainingConfig
) -> np.ndarray:
    """Return the sorted hashes of features that are far more frequent in confirmed documents than in the corpus."""

    def count_slice(batch: pa.RecordBatch) -> dict:
        tokens = Tokens.find(batch["text"], _LETTERS)
        hashes, indices = np.unique(
            _hash_word_features(tokens.spellings), return_inverse=True
        )
        return {
            "cue": hashes,
            "count": np.bincount(
                _deduplicate_row_features(tokens, indices)[1], minlength=len(hashes)
            ),
        }

    counts = map_slices(
        corpus.filter("confirmed").select("text"),
        count_slice,
        "cue bigint, count bigint",
    )
    frequent = stored(
        counts.groupBy("cue").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    num_passes = math.ceil(frequent.count() / training.cues_per_pass)
    selected = [np.zeros(0, np.int64)]
    for pass_index in range(num_passes):
        candidates = (
            frequent.filter(pmod("cue", lit(num_passes)) == pass_index)
            .toArrow()
            .sort_by("cue")
        )
        hashes, observed = candidates["cue"].to_numpy(), candidates["count"].to_numpy()
        expected = _count_document_frequencies(corpus, hashes) * confirmed_rate
        is_mostly_toxic = prior * observed / expected >= 0.5
        selected.append(
            hashes[
                is_mostly_toxic
                & (
                    observed * np.log(observed / expected) - observed + expected
                    >= training.evidence
                )
            ]
        )
    return np.sort(np.concatenate(selected))


def _count_document_frequencies(
    corpus: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Count the documents that contain each feature. Each task pre-aggregates its counts before the shuffle."""
    broadcast_vocab = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value), np.int64)
        for batch in iter_text_slices(batches):
            counts += np.bincount(
                _find_features(batch["text"], broadcast_vocab.value)[1],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "value": counts[counts > 0]}
        )

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "place bigint, value bigint"
    )
    return _to_dense_vector(
        partial_counts.groupBy("place").agg(F.sum("value").alias("value")),
        len(vocabulary),
    )


def _build_training_examples(
    corpus: DataFrame, vocabulary: np.ndarray, bags: int
) -> DataFrame:
    """Count documents by `bag`, `confirmed` and `features` (vocabulary indices, empty for most documents)."""
    broadcast_vocab = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def featurize_slice(batch: pa.RecordBatch) -> dict:
        row_indices, feature_indices = _find_features(
            batch["text"], broadcast_vocab.value
        )
        features = build_list_array(
            np.bincount(row_indices, minlength=batch.num_rows), feature_indices
        )
        return {
            "bag": batch["bag"],
            "confirmed": batch["confirmed"],
            "features": features,
        }

    bagged = corpus.select(
        pmod(F.hash("doc_id", "text"), lit(bags)).alias("bag"), "confirmed", "text"
    )
    featurized = map_slices(
        bagged, featurize_slice, "bag int, confirmed boolean, features array<bigint>"
    )
    return featurized.groupBy("bag", "confirmed", "features").count()


def _fit_bagged_weights(
    examples: DataFrame, num_features: int, prior: float, penalty: float
) -> np.ndarray:
    """Train one classifier per bag, each with all confirmed examples, and average their weights."""
    positives = (
        examples.filter("confirmed")
        .groupBy("features")
        .agg(F.sum("count").alias("count"))
    )
    broadcast_positives = examples.sparkSession.sparkContext.broadcast(
        positives.toArrow()
    )

    def fit_bag(bag: pa.Table) -> pa.Table:
        weights = fit_weights(
            Examples.from_counts(broadcast_positives.value),
            Examples.from_counts(bag),
            num_features,
            prior,
            penalty,
        )
        return pa.table({"place": np.arange(num_features + 1), "value": weights})

    bag_weights = examples.groupBy("bag").applyInArrow(
        fit_bag, "place bigint, value double"
    )
    return _to_dense_vector(
        bag_weights.groupBy("place").agg(avg("value").alias("value")), num_features + 1
    )


def _to_dense_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Collect rows of `place` (a unique index) and `value` into a dense vector."""
    table, vector = entries.toArrow(), np.zeros(size)
    vector[table["place"].to_numpy()] = table["value"].to_numpy()
    return vector


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Return each word's feature hashes, with one row for the full word and one per stem length."""
    lowercased = pc.utf8_lower(words)
    hashes = [string_hashes(lowercased)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        hashes.append(string_hashes(stems.dictionary)[stems.indices.to_numpy()])
    return np.stack(hashes)


def _find_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each text's features in the sorted `vocabulary` and return the matching row and feature indices."""
    tokens = Tokens.find(texts, _LETTERS)
    hashes = _hash_word_features(tokens.spellings)
    indices = np.searchsorted(vocabulary, hashes)
    in_vocabulary = (indices < len(vocabulary)) & (
        np.append(vocabulary, 0)[indices] == hashes
    )
    return _deduplicate_row_features(tokens, np.where(in_vocabulary, indices, -1))


def _deduplicate_row_features(
    tokens: Tokens, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two arrays.

    `feature_indices` holds the indices for each distinct word, with -1 for out-of-vocabulary features.
    """
    token_features = (word_features[tokens.ids] for word_features in feature_indices)
    pairs = np.sort(
        np.concatenate(
            [tokens.rows[idx >= 0] << 32 | idx[idx >= 0] for idx in token_features]
        )
    )
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
