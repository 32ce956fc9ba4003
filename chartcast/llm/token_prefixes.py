"""Exact token counts at every prefix of a text.

Byte-pair encodings have a convenient property: the last token of a prefix's encoding is
the only vocabulary entry ending there that may follow the encoding of what precedes it.
Dynamic programming over the prefixes therefore yields the exact token count of each of
them in one pass, and the stored counts answer "how many tokens has this prefix?" and "how
much of this text fits into a budget?" without encoding anything again.

The table of a text holds one signed byte per character: by how much the token count
changes when the character is added. Words repeat, so their tables are kept and joined.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.llm.tables import read
from chartcast.llm.token_ids import WHITE, default_tokenizer, load

WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The same split for texts without the separators that only Python takes for white space.
PLAIN_WORD = re.compile(r"\s*\S+|\s+")
SEPARATORS = re.compile("[\x1c-\x1f]")
LEADING = re.compile(f"[{WHITE}]*")
# Words whose tables a worker keeps; beyond that it starts afresh, which costs time only.
KEPT_WORDS = 1_000_000

COUNTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("prefix_steps", T.BinaryType())])


class PrefixCounter:
    """Prefix token counts for one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.vocabulary = frozenset(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def may_follow(self, before: str, token: str) -> bool:
        """Whether an encoding may hold ``token`` directly after ``before`` (empty: at its start)."""
        if len(self.follows) > KEPT_WORDS:
            self.follows.clear()
        parts = [t.value for t in self.tokenizer.model.tokenize(before + token)]
        known = self.follows[before, token] = parts == ([before, token] if before else [token])
        return known

    def byte_counts(self, piece: str) -> list[int]:
        """Token counts of all prefixes of one pre-token, given in the tokenizer's byte alphabet."""
        last, counts, vocabulary, follows = [""], [0], self.vocabulary, self.follows
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token not in vocabulary:
                    continue
                known = follows.get((last[start], token))
                if known or known is None and self.may_follow(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def char_counts(self, text: str) -> list[int]:
        """Token counts after each character of a text, taken by the pre-tokens of the whole text."""
        counts, done = [], 0
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            by_byte, at = self.byte_counts(piece), 0
            if len(piece) == end - start:  # one byte each
                counts += [done + n for n in by_byte[1:]] if done else by_byte[1:]
            else:
                for char in text[start:end]:
                    at += len(char.encode())
                    counts.append(done + by_byte[at])
            done += by_byte[-1]
        return counts

    def word_steps(self, word: str) -> bytes:
        """The table of a run of white space and the word after it."""
        counts, blank = self.char_counts(word), LEADING.match(word).end()
        if 1 < blank < len(word):
            # Followed by a word, the last blank belongs to that word; at a text's end it does not.
            counts[:blank] = self.char_counts(word[:blank])
        return bytes([(n - m) & 255 for m, n in zip([0, *counts], counts)])

    def plain_steps(self, text: str) -> bytes:
        pattern = WORD if SEPARATORS.search(text) else PLAIN_WORD
        words, known = pattern.findall(text), self.words
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > KEPT_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.word_steps(word)
            return b"".join([known[word] for word in words])

    def steps(self, text: str) -> bytes:
        """The table of a whole text. A special token's string counts as one token, once complete."""
        if not self.added or not self.added.search(text):
            return self.plain_steps(text)
        table, before = b"", ""
        for k, part in enumerate(self.added.split(text)):
            if k % 2 == 0:
                table, before = table + self.plain_steps(part), part
                continue
            tail = WORD.findall(before)[-1:]
            whole = "".join(tail)
            counts = [len(self.tokenizer.encode(whole + part[:n], add_special_tokens=False)) for n in range(len(part) + 1)]
            table += np.diff(counts).astype(np.int8).tobytes()
        return table


@lru_cache(maxsize=1)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(text: Column, tokenizer_path: str) -> Column:
    """Struct of ``n_tokens`` and ``prefix_steps``, the table of token counts at all prefixes (null text: empty)."""

    @F.pandas_udf(COUNTS)
    def table(texts: pd.Series) -> pd.DataFrame:
        steps = [counter(tokenizer_path).steps(text) for text in texts]
        totals = [int(np.frombuffer(s, dtype=np.int8).sum(dtype=np.int64)) for s in steps]
        return pd.DataFrame({"n_tokens": totals, "prefix_steps": steps})

    return table(F.coalesce(text, F.lit("")))


def tokens_before(steps: Column, n_chars: Column) -> Column:
    """Token count of the first ``n_chars`` characters, read from the stored table."""

    @F.pandas_udf(T.LongType())
    def total(tables: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(t, dtype=np.int8)[:n].sum(dtype=np.int64)) for t, n in zip(tables, ends)])

    return total(steps, n_chars)


def chars_within(steps: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, read from the stored table."""

    @F.pandas_udf(T.LongType())
    def length(tables: pd.Series) -> pd.Series:
        counts = (np.cumsum(np.frombuffer(t, dtype=np.int8), dtype=np.int64) for t in tables)
        return pd.Series([int(np.flatnonzero(c <= budget).max(initial=-1)) + 1 for c in counts])

    return length(steps)


def document_token_counts(spark: SparkSession, root: str, token_limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``token_limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), prefix_counts(F.col("text"), default_tokenizer()).alias("_counts")
    )
    return counted.select("doc_id", "n_bytes", F.col("_counts.n_tokens").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > token_limit
    )
