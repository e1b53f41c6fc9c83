"""Byte-pair encoding by an automaton over tokens, and its decoding.

A sequence of tokens is what the merges make of its text exactly if every token may
follow the one before it.  So the encodings are the paths of a deterministic
automaton with a state for each last token.  It starts with one state and an arc for
every symbol, and each merge (a, b) -> ab in turn adds a gadget: the state after ``a``
loses its arc ``b``, and an arc ``ab`` leaves each state that had the arc ``a`` then and
leads to a copy of the state after ``b``.

The arcs are too many to list (states times tokens), so the table holds what each
merge removed and from when on; an arc of a longer token is looked up through the
parts it had when it was made, and arcs looked up once are kept.  Encoding a word
walks the table, longest arcs first, stepping back at a dead end; the automaton
has one path for a word, so any path that reaches the end is the encoding.
Decoding puts the arcs' labels together.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Encoded pieces of text that a task keeps at hand.
KEPT = 300_000

_NEVER = 1 << 60
#: Characters that ``str.split`` takes for white space and Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class TokenAutomaton:
    """The automaton of a list of merges; ``symbols`` are its single symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], word_end: str = ""):
        self.ids, self.word_end = vocabulary, word_end
        self.labels = {i: label for label, i in vocabulary.items()}
        self._removed: dict[tuple[str, str], int] = {}
        self._made: dict[str, tuple[int, str, str]] = {}
        for k, (a, b) in enumerate(merges):
            if a + b in self._made or (a, b) in self._removed:
                raise ValueError(f"two merges make {a + b!r}")
            self._removed[a, b] = k
            self._made[a + b] = (k, a, b)
        self._reach: dict[str, int] = {}
        for label in vocabulary:
            size = len(label.removesuffix(word_end))
            self._reach[label[:3]] = max(size, self._reach.get(label[:3], 0))
        self._arcs: dict[tuple[str, str], bool] = {}

    def follows(self, last: str, token: str) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        known = self._arcs.get((last, token))
        if known is None:
            if len(self._arcs) > 4 * KEPT:
                self._arcs.clear()
            known = self._arcs[last, token] = self._has_arc(last, token)
        return known

    def _has_arc(self, last: str, token: str) -> bool:
        # The state after ab is that after b as it was at the merge, so what was removed later from b still stands.
        until = _NEVER
        while True:
            first, through = token, _NEVER
            while True:
                removed = self._removed.get((last, first))
                if removed is not None and removed < until and removed <= through:
                    return False
                made = self._made.get(first)
                if made is None:
                    break
                through, first = made[0], made[1]
            made = self._made.get(last)
            if made is None:
                return True
            until, last = made[0], made[2]

    def walk(self, word: str) -> list[str]:
        """The labels on the path of one word, written in the vocabulary's symbols."""
        n, end, ids, reach = len(word), self.word_end, self.ids, self._reach
        if word + end in self._made:
            return [word + end]
        path: list[tuple[int, str]] = []
        at, size = 0, min(n, reach.get(word[:3], 2))
        while at < n:
            last = path[-1][1] if path else None
            while size:
                token = word[at : at + size] + (end if at + size == n else "")
                if token in ids and (last is None or self.follows(last, token)):
                    break
                size -= 1
            if size:
                path.append((at, token))
                at += size
                size = min(n - at, reach.get(word[at : at + 3], 2))
            elif path:
                start, _ = path.pop()
                at, size = start, at - start - 1
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
        return [token for _, token in path]


class WordEncoder:
    """Lower-cased words, marks and digits as tokens of an automaton, as a tokenizer file sets it out.

    The file's text rules are: NFC, white space ignored, lower case letter by letter,
    words by the file's own pattern, bytes as symbols and an ending on each word's last.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model, (split, _) = held["model"], held["pre_tokenizer"]["pretokenizers"]
        self.automaton = TokenAutomaton(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]], model["end_of_word_suffix"] or "")
        self._words = regex.compile(split["pattern"]["Regex"], regex.V0)
        self._special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self._parts = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._symbols = byte_symbols()
        self._kept: dict[str, tuple[bytes, str]] = {}
        self._paths: dict[str, list[str]] = {}

    def _encode(self, piece: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the labels with spaces between."""
        labels, ids = [], []
        for part in self._parts.split(piece) if self._parts else [piece]:
            if part in self._special:
                labels.append(part)
                ids.append(self._special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            part = part.lower() if part.isascii() else "".join(c.lower() for c in part)
            for word in self._words.findall(part):
                path = self._paths.get(word)
                if path is None:
                    if len(self._paths) > KEPT:
                        self._paths.clear()
                    plain = word.isascii() and word.isprintable()
                    path = self._paths[word] = self.automaton.walk(word if plain else "".join(map(self._symbols.__getitem__, word.encode())))
                labels += path
                ids += map(self.automaton.ids.__getitem__, path)
        return np.array(ids, "<u4").tobytes(), " ".join(labels)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text of a whole text, which white space cuts into pieces of their own."""
        pieces = _WHITE.split(text) if _SEPARATORS.search(text) else text.split()
        kept = self._kept
        found = list(map(kept.get, pieces))
        if None in found:
            if len(kept) > KEPT:
                kept.clear()
            for k, known in enumerate(found):
                if known is None:
                    found[k] = kept.get(pieces[k]) or kept.setdefault(pieces[k], self._encode(pieces[k]))
        return b"".join([ids for ids, _ in found]), " ".join([labels for _, labels in found if labels])


_encoders: dict[str, WordEncoder] = {}


def encoder_of(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, compiled once in a Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_words(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every whole text.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the tokens'
    text.  A null or empty text has no tokens and decodes to an empty text.
    """
    return _mapped(documents, tokenizer, lambda ids, text: (ids, text), "ids binary, decoded string")


def digest_words(documents: DataFrame, tokenizer: str) -> DataFrame:
    """As :func:`encode_words`, with SHA-256 digests in place of the ids and the decoded text."""
    digest = lambda ids, text: (hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    return _mapped(documents, tokenizer, digest, "ids_sha256 string, decoded_sha256 string")


def _mapped(documents: DataFrame, tokenizer: str, result, columns: str) -> DataFrame:
    names = ["doc_id", "n_tokens", *(c.split()[0] for c in columns.split(", "))]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                counts, first, second = [], [], []
                for text in part["text"]:
                    ids, decoded = encode(text.as_py() or "")
                    counts.append(len(ids) // 4)
                    a, b = result(ids, decoded)
                    first.append(a)
                    second.append(b)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(first), pa.array(second)], names)

    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id long, n_tokens long, {columns}")
