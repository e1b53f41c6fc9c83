"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms' vectors
is the weight of their meeting in one text, so that an insult next to a group's
name can weigh more than both alone.  Terms are lower-cased words without
punctuation and the first letters of longer words, each counted once a text.

Fitting runs on a bounded sample of labelled texts.  Terms get weights if their presence
depends clearly on the label, alone or by meeting another term, so that a long text does
not gather a score from its many ordinary words.  Scoring is one pass over whole texts without
a shuffle.  A null or empty text has no terms and gets the model's base score; repeated
rows are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unicontact.llm.labelled import in_pieces
from unicontact.llm.words import MARKS, Texts, distinct, spelled, steps, texts_of

#: Letters of a longer word that make a term of their own.
STEM = 5
_STEM_SALT = np.uint64(0x5851F42D4C957F2D)


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    base: float
    weights: np.ndarray
    factors: np.ndarray


def _term_hashes(texts: Texts) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For pieces of the texts: the term hashes and the text each stands in."""
    for part in steps(texts.offsets):
        words = spelled(texts, part, MARKS, lower=True)
        place = np.repeat(np.arange(part.start, part.stop), words.counts)
        longer = words.ends - words.starts > STEM
        stems = words.hashes(words.starts[longer], words.starts[longer] + STEM) ^ _STEM_SALT
        yield part, np.concatenate([words.hashes(words.starts, words.ends), stems]) & ~np.uint64(1), np.concatenate([place, place[longer]])


def _sampled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [b""] * len(batch)
        for part, terms, place in _term_hashes(texts_of(batch["text"])):
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(part.start, part.stop + 1))
            for k in range(part.stop - part.start):
                rows[part.start + k] = distinct(terms[order[bounds[k] : bounds[k + 1]]]).tobytes()
        yield from in_pieces(pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "terms"]))


def _outputs(model: ToxicityModel, terms: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of ``n`` texts, and their summed vectors, from (row, term) pairs."""
    sums = np.stack([np.bincount(rows, f[terms], n) for f in model.factors.T], axis=1)
    own = np.bincount(rows, (model.factors[terms] ** 2).sum(1), n)
    return model.base + np.bincount(rows, model.weights[terms], n) + 0.5 * ((sums**2).sum(1) - own), sums


def _telling_terms(texts: list[np.ndarray], labels: np.ndarray, least_chi2: float, most_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms in five texts or more whose presence depends on the label, clearest first,
    and the ``most_common`` terms of all, in ascending order."""
    n, toxic = len(labels), labels.sum()
    if not 0 < toxic < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # A term's lowest bit makes room for the label, so that one array is sorted in place.
    marked = np.empty(sum(map(len, texts)), np.uint64)
    end = 0
    for terms, label in zip(texts, labels):
        marked[end : end + len(terms)] = (terms & ~np.uint64(1)) | np.uint64(label)
        end += len(terms)
    marked.sort()
    starts = np.flatnonzero(np.diff(marked >> np.uint64(1), prepend=np.uint64(1 << 63)))
    held = np.diff(np.append(starts, len(marked)))
    starts, held = starts[held >= 5], held[held >= 5]
    both = np.array([marked[s : s + h].view(np.int64).__and__(1).sum() for s, h in zip(starts, held)], float)
    expected = held * toxic / n
    chi2 = (both - expected) ** 2 / np.maximum(expected * (1 - toxic / n) * (1 - held / n), 1e-9)
    chosen = np.flatnonzero(chi2 >= least_chi2)
    common = np.sort(np.argsort(-np.minimum(held, n - held), kind="stable")[:most_common])
    return tuple(marked[starts[some]] & ~np.uint64(1) for some in (chosen[np.argsort(-chi2[chosen], kind="stable")], common))


def _terms_that_tell_together(texts: list[np.ndarray], labels: np.ndarray, common: np.ndarray, least_texts: int, least_chi2: float, least_change: float = 0.5) -> np.ndarray:
    """Those of the ``common`` terms that change the share of label 1 by meeting another one.

    The change is what the meeting adds to the effects of both terms by themselves.  It has
    to be clear and large, and both, either and neither of the terms have to stand in
    ``least_texts`` texts each.
    """
    n, m = len(texts), len(common)
    if not m:
        return common
    together, toxic = np.zeros((m, m), np.float32), np.zeros((m, m), np.float32)
    for start in range(0, n, 1024):
        some = texts[start : start + 1024]
        held = np.zeros((len(some), m), np.float32)
        for row, terms in zip(held, some):
            at = np.minimum(np.searchsorted(common, terms), m - 1)
            row[at[common[at] == terms]] = 1
        together += held.T @ held
        held = held[labels[start : start + 1024] == 1]
        toxic += held.T @ held
    share = labels.mean()
    many, bad = together.diagonal().copy(), toxic.diagonal().copy()
    telling = np.zeros(m, bool)
    for start in range(0, m, 256):
        part = slice(start, start + 256)
        both, both_bad = together[part], toxic[part]
        one, one_bad = many[part, None] - both, bad[part, None] - both_bad
        other, other_bad = many - both, bad - both_bad
        neither, neither_bad = n - other - many[part, None], labels.sum() - other_bad - bad[part, None]
        enough = np.minimum(np.minimum(both, one), np.minimum(other, neither)) >= least_texts
        both, one, other, neither = (np.maximum(x, 1) for x in (both, one, other, neither))
        change = both_bad / both - one_bad / one - other_bad / other + neither_bad / neither
        chi2 = change**2 / (share * (1 - share) * (1 / both + 1 / one + 1 / other + 1 / neither))
        telling[part] = (enough & (np.abs(change) >= least_change) & (chi2 >= least_chi2)).any(1)
    return common[telling]


def fit_toxicity(
    sample: DataFrame, factors: int = 4, most_terms: int = 4096, least_chi2: float = 25.0, epochs: int = 60, rate: float = 0.2, decay: float = 1e-6,
    most_paired: int = 2048, least_pair_texts: int = 20, least_pair_chi2: float = 50.0,
) -> ToxicityModel:
    """Fit on (text, label) rows, label 0 or 1; the caller bounds the number of rows.

    ``most_terms`` terms that tell by themselves get weights at most.  Pairs are looked for
    among the ``most_paired`` terms that divide the texts most evenly.

    Without rows, or with one label only, the model has no terms and scores every
    text with the share of label 1 (one half without rows).
    """
    table = sample.select("text", "label").mapInArrow(_sampled_terms, "label int, terms binary").toArrow()
    labels = table["label"].to_numpy().astype(float)
    n, toxic = len(labels), labels.sum()
    base = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    texts = [np.frombuffer(x.as_buffer() or b"", np.uint64) for x in table["terms"]]
    terms, common = _telling_terms(texts, labels, least_chi2, most_paired)
    terms = distinct(np.concatenate([terms[:most_terms], _terms_that_tell_together(texts, labels, common, least_pair_texts, least_pair_chi2)]))
    if not 0 < toxic < n or not len(terms):
        return ToxicityModel(np.zeros(0, np.uint64), base, np.zeros(0), np.zeros((0, factors)))
    found = [np.flatnonzero(np.isin(terms, x, kind="sort")) for x in texts]
    at, bounds = np.concatenate(found), np.append(0, np.cumsum([len(x) for x in found]))
    del table, texts, found

    rng = np.random.default_rng(7)
    model = ToxicityModel(terms, base, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), factors)))
    seen_w, seen_v, seen_b = np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6), 1e-6
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(n), max(1, n // 256)):
            sizes = bounds[some + 1] - bounds[some]
            local = np.repeat(np.arange(len(some)), sizes)
            picked = at[np.repeat(bounds[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            odds, sums = _outputs(model, picked, local, len(some))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]) / len(some)
            step_w = np.bincount(picked, error[local], len(terms)) + decay * model.weights
            pull = error[local][:, None] * (sums[local] - model.factors[picked])
            step_v = np.stack([np.bincount(picked, p, len(terms)) for p in pull.T], axis=1) + decay * model.factors
            seen_w += step_w**2
            seen_v += step_v**2
            seen_b += error.sum() ** 2
            model.weights[:] -= rate * step_w / np.sqrt(seen_w)
            model.factors[:] -= 0.3 * rate * step_v / np.sqrt(seen_v)
            model = model._replace(base=float(model.base - rate * error.sum() / np.sqrt(seen_b)))
    return model


def toxicity_of(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Scores from 0 to 1 of the texts of a column; higher is likelier toxic."""
    texts = texts_of(column)
    odds = np.full(len(texts.offsets) - 1, model.base)
    if len(model.terms):
        few = np.zeros(1 << 16, bool)
        few[model.terms & np.uint64(0xFFFF)] = True
        for part, terms, place in _term_hashes(texts):
            maybe = few[terms & np.uint64(0xFFFF)]
            terms, place = terms[maybe], place[maybe]
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            known = model.terms[at] == terms
            pairs = distinct(((place[known] - part.start) << 32) | at[known])
            odds[part] = _outputs(model, pairs & 0xFFFFFFFF, pairs >> 32, part.stop - part.start)[0]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(toxicity_of(batch["text"], model))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_pieces(batch.filter(pa.array(toxicity_of(batch["text"], model) < threshold)))

    return documents.mapInArrow(kept, documents.schema)
