"""Loading a byte-level tokenizer file inside Spark's Python workers, and encoding whole texts with it."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"

# Unicode white space, as the split patterns of byte-level tokenizers understand it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How such tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_type(path: str) -> str:
    """The narrowest little-endian type for the ids of a tokenizer file."""
    return "<u2" if load(path).get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in such files: printable ones for themselves, then those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """A faster encoder with the file's vocabulary, whose ids are in the order of the merges."""
    import tiktoken

    alphabet, tokenizer = byte_alphabet(), load(path)
    ranks = {bytes(alphabet[c] for c in token): k for token, k in tokenizer.get_vocab(with_added_tokens=False).items()}
    added = {token.content: k for k, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {token: k for token, k in ranks.items() if k not in added.values()}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(texts: list[str], path: str) -> Iterator[np.ndarray]:
    """The ids of each whole text, with the strings of special tokens read as these, and none added."""
    encode = encoder(path).encode_to_numpy
    for text in texts:
        try:
            yield encode(text, allowed_special="all")
        except ValueError:  # a run of white space that is too long for the faster encoder
            yield np.array(load(path).encode(text, add_special_tokens=False).ids, dtype="<u4")
