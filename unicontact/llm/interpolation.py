"""Log-probability of texts under a bigram model with deleted interpolation.

The probability of a word mixes its relative frequency after the word before it, its
relative frequency anywhere, and a uniform floor over the vocabulary with one place
for unknown words.  How much each estimate counts depends on how often the word
before was seen: contexts fall into buckets by the binary logarithm of their count.
The weights of each bucket are learned by expectation-maximisation on held-out
counts: every training token is judged by the counts with itself taken out.

Counts come from all training documents and stay distributed
(:mod:`unicontact.llm.counted_keys`).  Only a table of at most 2**20 cells, the
joint distribution of the rounded estimates, is summed up for the driver.

Words are lower-cased (A-Z); each text ends with an end token, which also stands for
the context of the first word.  A null or empty text is the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.llm.counted_keys import ask, kept_batches, packed, restored, totals_at, unpacked
from unicontact.llm.words import mix, runs_of, texts_of, words_of

_END = np.uint64(0xE703_7ED1_A0B4_28DB)
#: Rounded estimates: quarters of a binary logarithm; the last stands for zero.
_STEPS = 128
_BUCKETS = 64
#: Pairs of words are told apart by this many bits, single words by all 64.
_PAIR_BITS = 48


def _tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of consecutive texts, an end token after each, and the texts' lengths."""
    words = words_of(texts_of(rows["text"]), lower=True)
    tokens = np.full(len(words.hashes) + len(words.counts), _END)
    tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(words.counts)), words.counts)] = words.hashes
    return tokens, words.counts + 1


def _keys(rows: pa.RecordBatch) -> list[np.ndarray]:
    tokens, lengths = _tokens(rows)
    learned = np.repeat(np.asarray(rows["learned"]).astype(np.uint64), lengths)
    pairs = mix(np.append(_END, tokens[:-1]) * np.uint64(0xD6E8FEB86659FD93) + tokens) >> np.uint64(64 - _PAIR_BITS)
    return [(keys & ~np.uint64(1)) | learned for keys in (tokens, pairs)]


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts in 32 bits each where all allow it."""
    kind = "<u4" if counts.max(initial=0) < 1 << 32 else "<u8"
    return kind[2].encode() + packed(counts.astype(kind))


def unpacked_counts(data: bytes) -> np.ndarray:
    return unpacked(data[1:], f"<u{data[:1].decode()}").astype(np.int64)


def _counted(key: tuple, batch: pa.Table, answers: pa.Table) -> pa.Table:
    """A batch's documents with the counts of all their tokens and pairs."""
    rows = restored(batch["rows"][0].as_py())
    single, pair = (totals_at(keys, answers, kind) for kind, keys in enumerate(_keys(rows)))
    return pa.table({
        "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())), "learned": [packed(np.asarray(rows["learned"]))],
        "lengths": [packed(_tokens(rows)[1])], "single": [packed_counts(single)], "pair": [packed_counts(pair)],
    })


def _estimates(single: np.ndarray, pair: np.ndarray, lengths: np.ndarray, total: int, out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the context and both relative frequencies, with ``out`` occurrences taken out."""
    ends = np.cumsum(lengths) - 1
    context = np.append(0, single[:-1])
    context[ends - lengths + 1] = single[ends]
    context = np.maximum(context - out, 0)
    after = np.where(context > 0, np.maximum(pair - out, 0) / np.maximum(context, 1), 0.0)
    return np.frexp(context.astype(float))[1], after, np.maximum(single - out, 0) / max(total - out, 1)


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row in batch.to_pylist():
        yield row["doc_ids"], unpacked(row["learned"], "?"), unpacked(row["lengths"], "<i8"), unpacked_counts(row["single"]), unpacked_counts(row["pair"])


def _rounded(shares: np.ndarray) -> np.ndarray:
    steps = -4 * np.log2(np.maximum(shares, 1e-300))
    return np.where(shares > 0, np.clip(np.rint(steps), 0, _STEPS - 2), _STEPS - 1).astype(np.int64)


def learn_weights(cells: np.ndarray, many: np.ndarray, floor: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, single, uniform) of each bucket by expectation-maximisation.

    ``cells`` joins bucket and rounded estimates, ``many`` counts their tokens.  A
    bucket without tokens, and every bucket at first, leans on single words.
    """
    value = np.append(2.0 ** (-np.arange(_STEPS - 1) / 4), 0.0)
    bucket = cells // _STEPS**2
    parts = np.stack([value[cells // _STEPS % _STEPS], value[cells % _STEPS], np.full(len(cells), floor)])
    weights = np.tile(np.array([[0.3], [0.6], [0.1]]), _BUCKETS)
    for _ in range(rounds):
        share = weights[:, bucket] * parts
        share *= many / share.sum(0)
        # One token's worth of the starting weights keeps every estimate possible.
        weights = np.stack([np.bincount(bucket, s, _BUCKETS) for s in share]) + np.array([[0.3], [0.6], [0.1]])
        weights /= weights.sum(0)
    return weights


def score_texts(documents: DataFrame, learned: str) -> DataFrame:
    """Score every document by a model of the documents whose column ``learned`` is true.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).  ``score`` is
    the log10 probability under the model; ``base_score`` that of single words with
    0.1 added to each count.  Without training documents every word is unknown.
    """
    documents = documents.select("doc_id", "text", F.coalesce(F.col(learned), F.lit(False)).alias("learned"))
    batches = kept_batches(documents)
    answers = ask(batches, _keys, [64, _PAIR_BITS]).checkpoint()
    of_words = answers.where("kind = 0").agg(F.sum("n_distinct"), F.sum("n_flagged")).first()
    distinct_words, total = of_words[0] or 0, of_words[1] or 0
    counted = (
        batches.groupBy("batch").cogroup(answers.groupBy("batch"))
        .applyInArrow(_counted, "doc_ids array<long>, learned binary, lengths binary, single binary, pair binary").checkpoint()
    )

    def cells(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrived:
            for _, is_learned, lengths, single, pair in _arrays(batch):
                bucket, after, alone = _estimates(single, pair, lengths, total, 1)
                found = np.sort(((bucket * _STEPS + _rounded(after)) * _STEPS + _rounded(alone))[np.repeat(is_learned, lengths)])
                starts = runs_of(found)
                yield pa.RecordBatch.from_arrays([pa.array(found[starts]), pa.array(np.diff(np.append(starts, len(found))))], ["cell", "many"])

    summed = counted.mapInArrow(cells, "cell long, many long").groupBy("cell").agg(F.sum("many").alias("many")).toPandas()
    floor = 1 / (distinct_words + 1)
    weights = learn_weights(summed["cell"].to_numpy(np.int64), summed["many"].to_numpy(float), floor)

    def scored(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrived:
            for doc_ids, _, lengths, single, pair in _arrays(batch):
                bucket, after, alone = _estimates(single, pair, lengths, total, 0)
                chance = weights[0][bucket] * after + weights[1][bucket] * alone + weights[2][bucket] * floor
                starts = np.cumsum(lengths) - lengths
                sums = lambda values: pa.array(np.add.reduceat(values, starts))
                base = np.log10((single + 0.1) / (total + 0.1 * (distinct_words + 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(lengths), sums((single > 0).astype(np.int64)), pa.array(np.full(len(lengths), total)), sums(base), sums(np.log10(chance))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return counted.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
