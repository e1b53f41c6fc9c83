"""Phrases of two and three words that occur together more often than their parts suggest.

Frequent phrases are mined by Toivonen's method.  A sample of the documents proposes words
and pairs; one pass over all documents then counts the proposals exactly, together with
their negative border: every phrase whose shorter parts are all proposed.  Where something
outside the proposals turns out frequent, it joins them, and a further pass counts only
what became possible by that, until nothing new is frequent.  The sample decides how many
passes are needed, never the result.

Proposals are held as a bit for each of 2**27 ranges of hashes, so what tasks are sent has
the same size for any corpus.  A phrase that shares a range with a proposal is counted
without need, which costs time but changes nothing.

Phrases are counted as 64-bit hashes in batches of documents.  Only frequent ones become
rows; one batch spells each of them, and scores are computed by joins on these rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unicontact.llm.counted_keys import kept_batches, owners, packed, packed_keys, restored, unpacked, unpacked_keys
from unicontact.llm.words import Texts, mix, runs_of, spelled, steps, texts_of

#: Share of the documents that propose phrases, and how often one must occur there.
SAMPLE = 1 / 8
SAMPLE_COUNT = 2
#: Proposals are told apart by so many bits of their hash.
PROPOSAL_BITS = 27
#: Stands for a missing language.
NO_LANGUAGE = "und"

#: Marks that end a piece of text; words are parted by spaces and tabs.
_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATORS = _ENDS | np.isin(np.arange(256), [0x20, 0x09])
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
#: Sizes of what is counted; a total is counted once for every word of a language.
_TOTAL, _WORD, _PAIR, _TRIPLE = range(4)


class Phrases(NamedTuple):
    """Hashed phrases that begin at each word of a batch, and which of them lie within a piece."""

    languages: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray
    pair_whole: np.ndarray
    triple_whole: np.ndarray


def _language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _places(texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per step: its first byte, then for its words hash, start, end, number of the text and of the piece."""
    for part in steps(texts.offsets):
        begin, end = texts.offsets[part.start], texts.offsets[part.stop]
        found = spelled(texts, part, _SEPARATORS, lower=True)
        pieces = np.cumsum(np.append(0, _ENDS[texts.data[begin:end]]))
        numbers = np.repeat(np.arange(part.start, part.stop), found.counts)
        yield begin, found.hashes(found.starts, found.ends), found.starts, found.ends, numbers, pieces[found.starts]


def phrases_of(texts: Texts, languages: list[str]) -> Phrases:
    parts = [(h, numbers, pieces) for _, h, _, _, numbers, pieces in _places(texts)]
    hashes, numbers, pieces = (np.concatenate([np.zeros(0, kind), *some]) for kind, some in zip((np.uint64, np.int64, np.int64), zip(*parts) if parts else ((), (), ())))
    keys = np.array([_language_key(x) for x in languages], np.uint64)
    own = keys[numbers] if len(numbers) else np.zeros(0, np.uint64)
    words = mix(hashes ^ own)
    after = lambda values, k: np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))
    whole = np.zeros(len(words), bool)
    whole[:-1] = (numbers[1:] == numbers[:-1]) & (pieces[1:] == pieces[:-1])
    pairs = mix(words * _FACTOR + after(words, 1))
    triples = mix(pairs * _FACTOR + after(words, 2))
    return Phrases(own, words, pairs, triples, whole, whole & after(whole, 1))


class Proposals(NamedTuple):
    """Bits of the proposed words and pairs."""

    words: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def none() -> Proposals:
        return Proposals(*np.zeros((2, 1 << PROPOSAL_BITS - 3), np.uint8))

    @staticmethod
    def unpacked(bits: list[bytes]) -> Proposals:
        return Proposals(*(unpacked(x, np.uint8) for x in bits))

    def hold(self, size: int, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - PROPOSAL_BITS)
        return (self[size - _WORD][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def possible(self, found: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs and triples have only proposed parts."""
        words, pairs = self.hold(_WORD, found.words), self.hold(_PAIR, found.pairs)
        next_one = lambda flags: np.append(flags[1:], False)
        return found.pair_whole & words & next_one(words), found.triple_whole & pairs & next_one(pairs)


def _frequent(batches: DataFrame, keys_of: Callable[[pa.RecordBatch], list[np.ndarray]], least: int) -> DataFrame:
    """(size, key, many, batch): all keys that occur ``least`` times or more, and one of the batches that hold each."""
    parts = max(int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions")), batches.count() // 4)

    def sent(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in ((n.as_py(), r.as_py()) for some in arrived for n, r in zip(some["batch"], some["rows"])):
            for size, keys in enumerate(keys_of(restored(rows))):
                keys = np.sort(keys)
                starts = runs_of(keys)
                counts = np.diff(np.append(starts, len(keys)))
                bounds = owners(keys[starts], 64, parts)
                some = [(p, slice(bounds[p], bounds[p + 1])) for p in range(parts) if bounds[p] < bounds[p + 1]]
                if some:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([size] * len(some), pa.int32()), pa.array([p for p, _ in some], pa.int32()), pa.array([number] * len(some), pa.int64()),
                            pa.array([packed_keys(keys[starts][own]) for _, own in some], pa.binary()), pa.array([packed(counts[own]) for _, own in some], pa.binary()),
                        ],
                        ["size", "part", "batch", "keys", "counts"],
                    )

    def summed(key: tuple, table: pa.Table) -> pa.Table:
        each = [unpacked_keys(x) for x in table["keys"].to_pylist()]
        keys, counts = np.concatenate(each), np.concatenate([unpacked(x, "<i8") for x in table["counts"].to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        starts = runs_of(keys)
        totals = np.add.reduceat(counts[order], starts)
        often = totals >= least
        starts, ends = starts[often], np.append(starts[1:], len(keys))[often]
        # Any of a key's batches may spell it; picking by the key spreads the work.
        chosen = starts + (mix(keys[starts]) % (ends - starts).astype(np.uint64)).astype(np.int64)
        numbers = np.repeat(np.asarray(table["batch"]), [len(x) for x in each])[order]
        return pa.table({"size": pa.array(np.full(len(starts), key[0].as_py()), pa.int32()), "key": keys[starts].view(np.int64), "many": totals[often], "batch": numbers[chosen]})

    rows = batches.mapInArrow(sent, "size int, part int, batch long, keys binary, counts binary")
    return rows.groupBy("size", "part").applyInArrow(summed, "size int, key long, many long, batch long").checkpoint()


def _with(known: Proposals, frequent: DataFrame) -> tuple[Proposals, bool]:
    """The proposals together with the frequent words and pairs, and whether any of those were missing.

    What reaches the driver is the bits of each slice of hashes, of one size for any corpus.
    """
    slices = 64

    def bits(key: tuple, table: pa.Table) -> pa.Table:
        flags = np.zeros((1 << PROPOSAL_BITS) // slices, bool)
        flags[(np.asarray(table["key"]).view(np.uint64) >> np.uint64(64 - PROPOSAL_BITS)).astype(np.int64) % len(flags)] = True
        return pa.table({"size": table["size"][:1], "slice": table["slice"][:1], "bits": pa.array([packed(np.packbits(flags, bitorder="little"))], pa.binary())})

    rows = frequent.where(F.col("size").isin(_WORD, _PAIR)).select("size", "key", F.expr(f"cast(shiftrightunsigned(key, 58) as int)").alias("slice")).dropDuplicates()
    grown, before = Proposals(*(x.copy() for x in known)), sum(int(np.bitwise_count(x).sum()) for x in known)
    for row in rows.groupBy("size", "slice").applyInArrow(bits, "size int, slice int, bits binary").toLocalIterator():
        own = unpacked(row["bits"], np.uint8)
        grown[row["size"] - _WORD][row["slice"] * len(own) : (row["slice"] + 1) * len(own)] |= own
    return grown, sum(int(np.bitwise_count(x).sum()) for x in grown) > before


def _read(rows: pa.RecordBatch) -> tuple[Texts, list[str]]:
    return texts_of(rows["text"]), [x if x is not None else NO_LANGUAGE for x in rows["lang"].to_pylist()]


def _sampled(rows: pa.RecordBatch, share: float) -> pa.RecordBatch:
    ids = np.asarray(rows["doc_id"].fill_null(-1)).view(np.uint64)
    return rows.filter(pa.array(mix(ids + _FACTOR) >> np.uint64(11) < share * 2.0**53))


def _mined(batches: DataFrame, least: int, sample: float) -> DataFrame:
    """(size, key, many, batch) of all frequent phrases, their parts and the languages' totals."""
    context = batches.sparkSession.sparkContext

    def proposed(rows: pa.RecordBatch) -> list[np.ndarray]:
        found = phrases_of(*_read(_sampled(rows, sample)))
        return [found.languages[:0], found.words, found.pairs[found.pair_whole]]

    def border(sent: Broadcast) -> Callable:
        def keys(rows: pa.RecordBatch) -> list[np.ndarray]:
            known, counted = sent.value[:2], sent.value[2:]
            found = phrases_of(*_read(rows))
            pairs, triples = Proposals.unpacked(known).possible(found)
            if not counted:
                return [found.languages, found.words, found.pairs[pairs], found.triples[triples]]
            old_pairs, old_triples = Proposals.unpacked(counted).possible(found)
            return [found.languages[:0], found.words[:0], found.pairs[pairs & ~old_pairs], found.triples[triples & ~old_triples]]

        return keys

    known, _ = _with(Proposals.none(), _frequent(batches, proposed, SAMPLE_COUNT))
    counted, all_found, missing = (), None, True
    while missing:
        sent = context.broadcast([packed(bits) for bits in (*known, *counted)])
        found = _frequent(batches, border(sent), least)
        sent.destroy()
        all_found = found if all_found is None else all_found.union(found)
        counted, (known, missing) = known, _with(known, found)
    return all_found


def _spelled(batches: DataFrame, phrases: DataFrame) -> DataFrame:
    """(key, many, lang, language, phrase, cuts): every phrase in words, and its parts' keys at each cut."""

    def spell(batch: pa.Table, asked: pa.Table) -> pa.Table:
        wanted, many = np.asarray(asked["key"]).view(np.uint64), np.asarray(asked["many"])
        order = np.argsort(wanted)
        wanted, many = wanted[order], many[order]
        result = {name: [] for name in ("key", "many", "lang", "language", "phrase", "cuts")}
        for rows in (restored(x) for x in batch["rows"].to_pylist() if len(wanted)):
            texts, languages = _read(rows)
            found = phrases_of(texts, languages)
            places = [(begin + starts, begin + ends, numbers) for begin, _, starts, ends, numbers, _ in _places(texts)]
            starts, ends, numbers = (np.concatenate(x) for x in zip(*places))
            for length, keys, whole in ((2, found.pairs, found.pair_whole), (3, found.triples, found.triple_whole)):
                at = np.flatnonzero(whole)
                spot = np.minimum(np.searchsorted(wanted, keys[at]), len(wanted) - 1)
                hit = wanted[spot] == keys[at]
                spots, first = np.unique(spot[hit], return_index=True)
                for spot, k in zip(spots.tolist(), at[hit][first].tolist()):
                    words, pairs = found.words[k : k + 3].view(np.int64).tolist(), found.pairs[k : k + 2].view(np.int64).tolist()
                    result["key"].append(int(wanted[spot].view(np.int64)))
                    result["many"].append(int(many[spot]))
                    result["lang"].append(languages[numbers[k]])
                    result["language"].append(int(found.languages[k].view(np.int64)))
                    result["phrase"].append(b" ".join(texts.data[starts[k] : ends[k + length - 1]].tobytes().lower().split()).decode())
                    result["cuts"].append([{"left": words[0], "right": words[1]}] if length == 2 else [{"left": words[0], "right": pairs[1]}, {"left": pairs[0], "right": words[2]}])
        return pa.table(result, schema)

    cut = pa.struct([("left", pa.int64()), ("right", pa.int64())])
    schema = pa.schema([("key", pa.int64()), ("many", pa.int64()), ("lang", pa.string()), ("language", pa.int64()), ("phrase", pa.string()), ("cuts", pa.list_(cut))])
    return batches.groupBy("batch").cogroup(phrases.groupBy("batch")).applyInArrow(
        spell, "key long, many long, lang string, language long, phrase string, cuts array<struct<left: long, right: long>>"
    )


def mine_collocations(documents: DataFrame, top: int, min_count: int = 10, inside_percent: int = 50, sample: float = SAMPLE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two or three words.

    Words are lower-cased (A-Z) and phrases do not cross punctuation or line breaks.  ``a``
    counts the phrase, which must occur ``min_count`` times, ``l`` and ``r`` its two parts and
    ``n`` all words of the language.  The score, a million times ``a*a / (l*r)`` rounded down,
    is the least over all cuts, and the earliest of these gives ``l`` and ``r``.  A pair is left
    out if a frequent phrase of three words holds ``inside_percent`` of its occurrences or more.
    Ties go to the more frequent phrase, then by its bytes.  ``sample`` is the share of the
    documents that propose phrases; it changes the time taken, not the result.

    A null language counts as ``und`` and null texts as empty.  Repeated rows all count, with
    or without a doc_id.  Other columns are left out.
    """
    batches = kept_batches(documents.select("doc_id", "text", "lang"))
    counts = _mined(batches, min_count, sample)
    phrases = _spelled(batches, counts.where(F.col("size") >= _PAIR)).checkpoint()
    side = lambda name, count: counts.select(F.col("key").alias(name), F.col("many").alias(count))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    cuts = phrases.select("key", "many", F.posexplode("cuts").alias("cut", "parts")).select("key", "many", "cut", "parts.*")
    cuts = cuts.join(side("left", "l"), "left").join(side("right", "r"), "right")
    cuts = cuts.withColumn("a", exact("many")).withColumn("score", F.expr("1000000 * a * a div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"))
    least = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    longer = phrases.where(F.size("cuts") == 2).select(F.explode(F.expr("array(cuts[0].right, cuts[1].left)")).alias("key"), "many")
    longer = longer.groupBy("key").agg(F.max("many").alias("inside"))
    kept = phrases.join(longer, "key", "left").where(F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("many")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.join(least, "key").select("lang", "language", "phrase", F.col("many").alias("a"), "least.l", "least.r", "least.score")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(side("language", "n"), "language").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
