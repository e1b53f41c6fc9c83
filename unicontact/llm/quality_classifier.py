"""Text quality from supervised subword embeddings.

Every word, every run of three or four bytes within a word and the event that a word
repeats the one before it has a learned vector, found by hashing.  The average over a text goes through a softmax; vectors and
output weights are trained together by stochastic gradient descent on a bounded
sample of labelled texts.  As the output is linear in the average, scoring needs
one number for each hash bucket and one pass over whole texts without a shuffle.

A null text, or one without words, has no features and gets the score of the
output's bias, which starts at the share of label 1.  Repeated rows are scored each for
itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unicontact.llm.labelled import in_pieces
from unicontact.llm.words import SPACES, Texts, runs_of, spelled, steps, texts_of

#: Lengths in bytes of the parts of words that have vectors.
PARTS = (3, 4)
BUCKET_BITS = 17
#: Bytes of text whose features are held at once; every byte has several.
FEATURE_BYTES = 1 << 18
#: The bucket of a pair of equal words, whichever word it is.
_AGAIN = np.uint64(0)


class QualityModel(NamedTuple):
    """What each bucket adds to the log-odds of label 1, and the bias."""

    buckets: np.ndarray
    bias: float


def _features(texts: Texts) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For pieces of the texts: buckets of all features and the text each stands in."""
    shift = np.uint64(64 - BUCKET_BITS)
    for part in steps(texts.offsets, FEATURE_BYTES):
        words = spelled(texts, part, SPACES, lower=False)
        places = np.repeat(np.arange(part.start, part.stop), words.counts)
        hashes = words.hashes(words.starts, words.ends)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (places[1:] == places[:-1]))
        buckets, rows = [hashes >> shift, np.full(len(again), _AGAIN)], [places, places[again]]
        for size in PARTS:
            many = np.maximum(words.ends - words.starts - size + 1, 0)
            first = np.repeat(words.starts - np.cumsum(many) + many, many) + np.arange(many.sum())
            buckets.append((words.hashes(first, first + size) + np.uint64(size)) >> shift)
            rows.append(np.repeat(places, many))
        yield part, np.concatenate(buckets).astype(np.int64), np.concatenate(rows)


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, shares = [b""] * len(batch), [b""] * len(batch)
        for part, buckets, rows in _features(texts_of(batch["text"])):
            keys = np.sort((rows << BUCKET_BITS) | buckets)
            starts = runs_of(keys)
            many = np.diff(np.append(starts, len(keys)))
            keys = keys[starts]
            bounds = np.searchsorted(keys >> BUCKET_BITS, np.arange(part.start, part.stop + 1))
            for k in range(part.stop - part.start):
                own = slice(bounds[k], bounds[k + 1])
                found[part.start + k] = (keys[own] & ((1 << BUCKET_BITS) - 1)).astype(np.uint32).tobytes()
                shares[part.start + k] = (many[own] / max(1, many[own].sum())).astype(np.float32).tobytes()
        yield from in_pieces(pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary()), pa.array(shares, pa.binary())], ["label", "buckets", "shares"]))


def fit_quality(sample: DataFrame, size: int = 8, epochs: int = 12, rate: float = 2.0) -> QualityModel:
    """Fit on (text, label) rows, label 0 or 1; the caller bounds the number of rows.

    Without rows, or with one label only, every text gets the share of label 1
    (one half without rows).
    """
    table = sample.select("text", "label").mapInArrow(_sampled_features, "label int, buckets binary, shares binary").toArrow()
    labels = table["label"].to_numpy().astype(int)
    n, good = len(labels), int(labels.sum())
    bias = np.array([0.0, np.log((good + 0.5) / (n - good + 0.5))], np.float32)
    if not 0 < good < n:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(bias[1]))
    buckets = [np.frombuffer(x, np.uint32) for x in table["buckets"].to_pylist()]
    shares = [np.frombuffer(x, np.float32) for x in table["shares"].to_pylist()]
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output = rng.normal(0, 0.1, (size, 2)).astype(np.float32)
    steps_left = total = epochs * n
    for _ in range(epochs):
        for i in rng.permutation(n):
            pace = rate * steps_left / total
            steps_left -= 1
            own, share = buckets[i], shares[i]
            average = share @ vectors[own]
            odds = average @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            if len(own):
                vectors[own] -= np.outer(share, pace * (output @ error))
            output -= pace * 0.1 * np.outer(average, error)
            bias -= pace * 0.01 * error
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def quality_of(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Scores from 0 to 1 of the texts of a column; higher is likelier good."""
    texts = texts_of(column)
    odds = np.full(len(texts.offsets) - 1, model.bias)
    for part, buckets, rows in _features(texts):
        n = part.stop - part.start
        odds[part] += np.bincount(rows - part.start, model.buckets[buckets], n) / np.maximum(1, np.bincount(rows - part.start, minlength=n))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(quality_of(batch["text"], model))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_poor(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_pieces(batch.filter(pa.array(quality_of(batch["text"], model) >= threshold)))

    return documents.mapInArrow(kept, documents.schema)
