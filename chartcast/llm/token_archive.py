"""A compact archive of token ids: canonical Huffman codes in blocks that are decoded on their own.

Frequent ids get short codes. The code is made from the counts over all documents, no code
exceeds a fixed length, and codes of equal length follow the order of the ids, so that the
lengths alone describe it. An archive is a folder with two Parquet tables:

* ``code``: the ``bits`` of each ``id`` that occurs.
* ``blocks``: whole documents in ascending order of their ids, about ``BLOCK_IDS`` token ids
  to a block, with the bit offset of every ``STRIDE``-th token id. From these checkpoints all
  stretches of a block are decoded side by side, one table look-up per token id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcast.llm.tables import read, stored
from chartcast.llm.token_ids import default_tokenizer, id_type, token_ids
from chartcast.session import work_path

END_ID = 0
MOST_BITS = 18
BLOCK_IDS = 1 << 18
STRIDE = 128


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits of each symbol in the best code whose words have at most ``most_bits`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.uint8)
    if n > 1 << most_bits:
        raise ValueError(f"{n} symbols don't fit into codes of {most_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves, packages, rounds = counts[order].astype(np.int64), np.empty(0, dtype=np.int64), []
    for _ in range(most_bits):
        items = np.concatenate([leaves, packages])
        place = np.argsort(items, kind="stable")
        rounds.append(place < n)
        items = items[place][: len(items) // 2 * 2]
        packages = items[::2] + items[1::2]
    lengths, take = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for is_leaf in reversed(rounds):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    return lengths[np.argsort(order)]


@dataclass(frozen=True)
class Code:
    """A canonical code for ``ids``, given in ascending order, with the ``bits`` of each."""

    ids: np.ndarray
    bits: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray, int]:
        """For every value of the longest code's number of bits: the symbol it starts with, and that symbol's bits."""
        longest = int(self.bits.max(initial=1))
        order = np.argsort(self.bits, kind="stable")
        repeats = 1 << (longest - self.bits[order].astype(np.int64))
        symbols = np.repeat(order, repeats)
        symbols = np.pad(symbols, (0, (1 << longest) - len(symbols)))
        return self.ids[symbols], self.bits[symbols].astype(np.int64), longest

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """By id: the code at the top of a 32-bit word, and its bits."""
        longest = int(self.bits.max(initial=1))
        order = np.argsort(self.bits, kind="stable")
        sizes = 1 << (longest - self.bits[order].astype(np.int64))
        word, bits = (np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int64) for _ in range(2))
        word[self.ids[order]] = (np.cumsum(sizes) - sizes) << (32 - longest)
        bits[self.ids] = self.bits
        return word, bits


def pack_ids(ids: np.ndarray, word: np.ndarray, bits: np.ndarray) -> tuple[bytes, bytes]:
    """The codes of ``ids`` one after another, and the bit offset of every ``STRIDE``-th."""
    size = bits[ids]
    start = np.cumsum(size) - size
    at, wide = start >> 5, (word[ids] << 31) >> (start & 31)  # one bit short of 64, to stay positive
    n = int(start[-1] + size[-1] >> 5) + 2
    # Codes share no bits, so adding them up sets them; sums below 2**53 are exact.
    packed = np.bincount(at, wide >> 31, n) + np.bincount(at + 1, (wide & (1 << 31) - 1) << 1, n)
    return packed.astype(">u4").tobytes(), start[::STRIDE].astype("<u8").tobytes()


def unpack_ids(packed: bytes, checkpoints: bytes, n: int, tables: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all checkpoints at once."""
    symbols, bits, longest = tables
    words = np.frombuffer(packed, dtype=">u4").astype(np.uint64)
    words = np.pad(words, (0, STRIDE * longest // 32 + 2))  # the last stretch may run on past its end
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = np.frombuffer(checkpoints, dtype="<u8").astype(np.int64)
    out = np.empty((STRIDE, len(at)), dtype="<u4")
    for row in out:
        ahead = pairs[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - longest)
        row[:] = symbols[ahead]
        at = at + bits[ahead]
    return out.T.reshape(-1)[:n]


def encoded(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """The bytes of a text's token ids and ``end_id``, as numbers of ``id_type`` (null text: empty)."""
    kind = id_type(tokenizer_path)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        end = np.array([end_id], dtype=kind).tobytes()
        return pd.Series([found.astype(kind).tobytes() + end for found in token_ids(texts.tolist(), tokenizer_path)])

    return ids(F.coalesce(text, F.lit("")))


def global_code(tokens: DataFrame, kind: str, most_bits: int = MOST_BITS) -> Code:
    """The code for the ids in the column ``ids``, numbers of type ``kind``, from their counts over all rows."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for frame in frames:
            for ids in frame["ids"]:
                found = np.bincount(np.frombuffer(ids, dtype=kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    # One row per entry of the vocabulary.
    counts = tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    return Code(counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy(), most_bits))


def write_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, most_bits: int = MOST_BITS) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and write them to a new archive at ``path``.

    A null text is an empty one, which leaves the end id alone. Null ids come first. Documents
    that repeat an id are all kept, in an order that only their token ids decide. A table
    without rows gives an archive without blocks.
    """
    spark = docs.sparkSession
    tokens = stored(docs.select("doc_id", encoded(F.col("text"), tokenizer_path, end_id).alias("ids")), "token-ids")
    kind = id_type(tokenizer_path)
    code = global_code(tokens, kind, most_bits)
    lengths = pd.DataFrame({"id": code.ids.astype(np.int64), "bits": code.bits.astype(np.int32)})
    spark.createDataFrame(lengths, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    def block(doc_ids: list, parts: list[bytes], before: int, schema: pa.Schema) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), dtype=kind)
        packed, checkpoints = pack_ids(ids, *words)
        row = {
            "part": TaskContext.get().partitionId(), "before": before, "n_ids": len(ids), "doc_ids": doc_ids,
            "n_tokens": [len(part) // ids.itemsize for part in parts], "checkpoints": checkpoints, "packed": packed,
        }
        return pa.RecordBatch.from_pylist([row], schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts, size, before, schema = [], [], 0, 0, None
        for batch in batches:
            schema = pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                ("n_tokens", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("packed", pa.binary()),
            ])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                parts.append(ids.as_py())
                size += len(parts[-1]) // np.dtype(kind).itemsize
                if size >= BLOCK_IDS:
                    yield block(doc_ids, parts, before, schema)
                    doc_ids, parts, size, before = [], [], 0, before + size
        if parts:
            yield block(doc_ids, parts, before, schema)

    words = code.words()
    fields = f"part int, before long, n_ids long, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, n_tokens array<long>, checkpoints binary, packed binary"
    # The last key only keeps equal documents apart, so that many copies don't end in one task.
    ordered = tokens.sort("doc_id", F.xxhash64("ids"), F.monotonically_increasing_id())
    ordered.mapInArrow(pack, fields).write.parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id``, ``start`` (token ids of all documents before it) and ``ids``."""
    lengths = spark.read.parquet(f"{path}/code").toPandas().sort_values("id")
    code = Code(lengths["id"].to_numpy(), lengths["bits"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per task that wrote blocks.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.join(F.broadcast(sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("_earlier"))), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = code.tables()
        for batch in batches:
            for row in range(batch.num_rows):
                start, sizes, checkpoints, packed = (batch[name][row].as_py() for name in ("start", "n_tokens", "checkpoints", "packed"))
                ends = np.cumsum(sizes)
                ids = unpack_ids(packed, checkpoints, int(ends[-1]), tables)
                parts = [ids[end - size : end].tobytes() for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(start + ends - sizes), pa.array(parts, pa.binary())], ["doc_id", "start", "ids"]
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = placed.select((F.col("before") + F.col("_earlier")).alias("start"), "doc_ids", "n_tokens", "checkpoints", "packed")
    return wanted.mapInArrow(unpack, f"doc_id {kind}, start long, ids binary")


def archived_documents(spark: SparkSession, root: str) -> DataFrame:
    """Archive all documents, then list from the archive where each lies, its size and its checksum."""
    path = work_path(spark, "token-archive")
    write_archive(read(spark, root, "documents"), path, default_tokenizer())
    return read_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
