"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import tiktoken

from unicontact.llm.bpe_automaton import byte_symbols

#: How the tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes as the file's tokenizer does, special tokens in the text included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        vocabulary = held["model"]["vocab"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in held["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in label): i for label, i in vocabulary.items() if label not in special}
        self._encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return self._encoding.encode_to_numpy(text, allowed_special=self._special, disallowed_special=()).astype("<u4", copy=False).tobytes()


_encoders: dict[str, ByteEncoder] = {}


def encoder_of(path: str) -> ByteEncoder:
    """The encoder of a tokenizer file, built once in a Python process."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]
