"""Byte-level token ids equal those of the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from unicontact.llm.byte_tokens import encoder_of


def test_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Made up for the test: odd white space, special tokens and other scripts.
    texts = ["", "a", " ", "a ", "a\n", "x b\n", "a  b \n c", "zq zq <|endoftext|> end", "a<|endoftext|>b c", "don't é 你好 ", "tab\tx\x0b y\n\n", "word " * 5000]
    for text in texts:
        assert np.frombuffer(encoder_of(path).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
