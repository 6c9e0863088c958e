"""Tokenized corpora as binary shards that can be searched without unpacking.

Documents are encoded in the order of their ids and cut into shards.  A shard
file is a wavelet matrix: one bit-plane per bit of a token id, the tokens
stably sorted by each bit in turn, with counts of ones beside the planes.  From
the same file, and in steps that depend on the number of bits only, it gives
any token, counts a token in any range and finds its occurrences.
"""

from __future__ import annotations

import io
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import stored


#: A shard closes once it has this many tokens; about 2 MB.
SHARD_TOKENS = 1_000_000
#: Characters of the texts that are encoded together, unless one text is longer.
TEXTS_TOGETHER = 4 << 20
#: Words whose ids a worker remembers before it starts afresh; about 40 MB.
REMEMBERED = 200_000
#: Any ASCII mark but the apostrophe, with which endings such as 's begin.
_MARK_AFTER_LETTER = r"([a-z])([!-&(-/:-@\[-`{-~])"


class WaveletMatrix:
    """Tokens in bit-planes.  ``planes`` has the highest bit first, 64 bits to a word."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, words: np.ndarray, blocks: np.ndarray):
        self.size, self.zeros, self.planes = size, zeros, planes
        self.words, self.blocks = words, blocks  # ones before every 8th word since its block began; ones before each block

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(tokens.max(initial=0)).bit_length())
        n_words = -(-(len(tokens) + 1) // 512) * 8
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = np.zeros((bits, n_words), np.uint64)
        zeros = np.zeros(bits, np.int64)
        for level in range(bits):
            ones = (tokens >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[:len(packed)] = packed
            zeros[level] = len(ones) - np.count_nonzero(ones)
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
        ones = np.bitwise_count(planes).reshape(bits, -1, 8).sum(axis=2, dtype=np.int64)
        before = np.cumsum(ones, axis=1) - ones
        blocks = before[:, ::128]
        words = before - np.repeat(blocks, 128, axis=1)[:, :before.shape[1]]
        return cls(len(tokens), zeros, planes, words.astype(np.uint16), blocks.astype(np.uint32))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = (self.blocks[level][at >> 16].astype(np.int64) + self.words[level][word >> 3]
                + np.bitwise_count(self.planes[level][word] & below))
        for i in range(7):  # the whole words between
            ones += np.where(word & 7 > i, np.bitwise_count(self.planes[level][(word & ~7) + i]), 0)
        return ones

    def tokens(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given positions."""
        found = np.zeros(len(at), np.uint32)
        for level in range(len(self.planes)):
            bit = self.planes[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
            ones = self._ones(level, at)
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
            found = found << np.uint32(1) | bit.astype(np.uint32)
        return found

    def all_tokens(self) -> np.ndarray:
        """Every token in order, by undoing the sort of one plane after the other."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(found)
            above[~ones] = found[:self.zeros[level]]
            above[ones] = found[self.zeros[level]:] | found.dtype.type(1 << (len(self.planes) - 1 - level))
            found = above
        return found

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        """Where a token's occurrences between two positions lie after the last plane."""
        span = np.array([start, end])
        for level in range(len(self.planes)):
            ones = self._ones(level, span)
            span = self.zeros[level] + ones if token >> (len(self.planes) - 1 - level) & 1 else span - ones
        return span

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token from ``start`` to before ``end``."""
        if token >> len(self.planes):
            return 0
        first, last = self._range(token, start, self.size if end is None else end)
        return int(last - first)

    def occurrences(self, token: int) -> np.ndarray:
        """Positions of a token, ascending."""
        if token >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, 0, self.size))
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            low, high = np.zeros_like(at), np.full_like(at, self.size)
            while np.any(low < high):  # the last position with that many equal bits before it
                middle = (low + high + 1) // 2
                ones = self._ones(level, middle)
                fits = (ones if one else middle - ones) <= wanted
                low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
            at = low
        return at


def shard_bytes(order: tuple[int, int], ids: list[int | None], ends: list[int], tokens: np.ndarray) -> bytes:
    """One shard file: the matrix, each document's id and end, and the shard's place among all."""
    matrix, file = WaveletMatrix.build(tokens), io.BytesIO()
    np.savez(file, order=np.array(order), ids=np.array([i or 0 for i in ids], np.int64),
             no_id=np.array([i is None for i in ids]), ends=np.array(ends, np.int64), size=np.array(matrix.size),
             zeros=matrix.zeros, planes=matrix.planes, words=matrix.words, blocks=matrix.blocks)
    return file.getvalue()


def open_shard(content: bytes) -> tuple[dict[str, np.ndarray], WaveletMatrix]:
    """A shard's document table and its matrix."""
    parts = dict(np.load(io.BytesIO(content[:-1])))  # the writer ends files with a line end
    matrix = WaveletMatrix(int(parts["size"]), *(parts[k] for k in ("zeros", "planes", "words", "blocks")))
    return parts, matrix


class _Encoder:
    """Token ids by the ``tokenizers`` library; words are encoded once where white space only separates them."""

    def __init__(self, definition: str):
        # Spark already runs a worker per core; the library's own threads would each hold memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = not self._encoded([" \n\t\r"])[0]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        # The same model without the rules that leave words of a-z as they are.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        apart = b"".join(self._encoded(["plain", ",", "words"]))
        self.ignores_case = self.by_word and self._encoded(["PLAIN, words"]) == [apart] == [b"".join(self._words(
            self.plain, ["plain"]) + self._encoded([","]) + self._words(self.plain, ["words"]))]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, tokenizer, words: list[str]) -> list[bytes]:
        """Ids of each word, from one call for all where every word has one id that ends a word."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) != len(words) or ends[-1] != len(ids):
            return self._encoded(words)
        packed = ids.tobytes()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of letters together."""
        letters = [w for w in words if w.isalpha()]
        plain = [w for w in letters if w.isascii()] if self.ignores_case else []
        for encode, some in ((lambda w: self._words(self.plain, w), plain),
                             (lambda w: self._words(self.tokenizer, w), [w for w in letters if not (plain and w.isascii())]),
                             (self._encoded, [w for w in words if not w.isalpha()])):
            if some:
                self.known.update(zip(some, encode(some)))

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; a few MB of text are cut into words and looked up together."""
        while texts:
            size = np.cumsum(list(map(len, texts)))
            now = max(1, int(np.searchsorted(size, TEXTS_TOGETHER)))
            yield from self._looked_up(texts[:now]) if self.by_word else map(_ids, self._encoded(texts[:now]))
            texts = texts[now:]

    def _looked_up(self, texts: list[str]) -> Iterator[np.ndarray]:
        blank = pa.array([t.replace("\n", " ").replace("\t", " ").replace("\r", " ") for t in texts], pa.large_string())
        if self.ignores_case:  # and sets marks apart from letters, so "Word," is looked up as "word" and ","
            blank = pc.replace_substring_regex(pc.ascii_lower(blank), _MARK_AFTER_LETTER, r"\1 \2")
        split = pc.split_pattern(blank, " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([w for w in different if w not in self.known])
        encoded = [self.known[w] for w in different]
        table, lengths = _ids(b"".join(encoded)), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        # Each word's ids lie together in the table: copy them out in the order of the words.
        place = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[place])])
        shift = (np.cumsum(lengths) - lengths)[place] - ends[:-1]
        ids = table[np.arange(ends[-1]) + np.repeat(shift, lengths[place])]
        cuts = ends[split.offsets.to_numpy()]
        for text, start, end in zip(texts, cuts[:-1].tolist(), cuts[1:].tolist()):
            # Special tokens inside a text are found before anything else.
            yield _ids(self._encoded([text])[0]) if any(mark in text for mark in self.added) else ids[start:end]


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u4")


@cache
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2) -> None:
    """Encode every text, add ``end_id``, and write shard files below ``path`` in ascending order of ids.

    Null ids come first; rows with equal ids are ordered by text.  A null text
    is empty and has the end id only.  An empty table gives no shard.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, a few MB
    end = np.array([end_id], "<u4")

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = _encoder(definition.value), TaskContext.get().partitionId(), 0
        ids, ends, held, size = [], [], [], 0
        for rows in batches:
            for doc, tokens in zip(rows["id"], encode(rows["text"].tolist())):
                held += [tokens, end]
                size += len(tokens) + 1
                ids.append(None if pd.isna(doc) else int(doc))
                ends.append(size)
                if size >= SHARD_TOKENS:
                    yield pd.DataFrame({"shard": [shard_bytes((part, number), ids, ends, np.concatenate(held))]})
                    ids, ends, held, size, number = [], [], [], 0, number + 1
        if ids:
            yield pd.DataFrame({"shard": [shard_bytes((part, number), ids, ends, np.concatenate(held))]})

    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").mapInPandas(shards, "shard binary")
     .select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens are and their checksum, read from the shards below ``path``.

    The columns are ``id``, ``start`` (tokens of all documents before),
    ``n_tokens`` and ``ids_crc32``, of the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in filter(None, files["content"]):
                docs, matrix = open_shard(content)
                starts = np.concatenate([[0], docs["ends"][:-1]])
                tokens = matrix.all_tokens().astype("<u4")
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, docs["ends"])]
                yield pd.DataFrame({
                    "part": int(docs["order"][0]), "number": int(docs["order"][1]), "size": matrix.size,
                    "id": pd.Series(docs["ids"], dtype="Int64").mask(docs["no_id"]), "start": starts,
                    "n_tokens": docs["ends"] - starts, "ids_crc32": sums})

    rows = stored(spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        read, "part int, number int, size long, id long, start long, n_tokens long, ids_crc32 long"), "tokens")
    # One row per shard, so this window stays small.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("part", "number").agg(F.first("size").alias("size")).select(
        "part", "number", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(shards, ["part", "number"]).select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
