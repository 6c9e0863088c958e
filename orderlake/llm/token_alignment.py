"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE (A) and a SentencePiece BPE (B) cut a text at different places.
The byte offsets where tokens of both end cut the text into groups; within a
group, tokens whose bytes overlap are linked.  Linked ids are counted over all
texts, which tells for every id of B which id of A stands for it most often.

Neither tokenizer joins a word to the single space after it, so texts are taken
apart there and every different part is encoded and aligned once per block of
documents.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.ranking import nullable
from orderlake.session import stored

#: A block closes once it has this many different parts of texts; about 25 MB of memory.
BLOCK_PARTS = 50_000
#: How byte-level BPE files of this kind cut texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r" (?<=\S )(?=\S)")
_SPACE = "▁"


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Encodes parts of texts by both tokenizers and aligns their tokens."""

    def __init__(self, bpe: str, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        rules = json.loads(bpe)
        vocabulary, merges = rules["model"]["vocab"], rules["model"]["merges"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if rules["pre_tokenizer"]["type"] != "ByteLevel" or rules["normalizer"] or merged != sorted(merged):
            raise ValueError("only plain byte-level BPE files whose ids follow their merges can be aligned")
        alphabet, added = _byte_alphabet(), {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.encode_a = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.length_a = {i: len(token) for token, i in ranks.items()}
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("only vocabularies with all single bytes can be aligned")

        self.model = SentencePieceProcessor(model_proto=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError("only models without pieces that run over the end of a word can be aligned")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(_SPACE, " ").encode()
                        for i, name in enumerate(names)]
        self.length_b = list(map(len, self.bytes_b))
        self.names = list(map(str, range(max(len(names), *ranks.values()) + 1)))

    def align(self, parts: list[str]) -> Iterator[tuple[int, int, int, str, list[int]] | None]:
        """For each part, with a space before it: tokens of A and B, groups, the groups as text, and the links.

        A link is the id of A times 2^32 plus the id of B.  None stands for a
        part whose bytes B doesn't keep; A has a token for every byte.
        """
        # Parts that begin and end with a word are encoded together, as neither tokenizer joins them.
        edge = [i for i, part in enumerate(parts) if part[:1].isspace() or part[-1:].isspace()]
        for start, end in zip([0, *(i + 1 for i in edge)], [*edge, len(parts)]):
            if start < end:
                yield from self._aligned(parts[start:end])
            if end < len(parts):
                yield from self._aligned([parts[end]])

    def _aligned(self, parts: list[str]) -> Iterator[tuple[int, int, int, str, list[int]] | None]:
        name, length_a, bytes_b = self.names, self.length_a, self.bytes_b
        text = " ".join(parts)
        b = self.model.encode(text)
        tokens = [bytes_b[i] for i in b]
        if b"".join(tokens) != b" " + text.encode():
            if len(parts) == 1:
                yield None
            else:
                for part in parts:
                    yield from self._aligned([part])
            return
        a = self.encode_a(" " + text)
        ends_a = dict(zip(accumulate([length_a[i] for i in a]), count(1)))
        ends_b = dict(zip(accumulate(map(len, tokens)), count(1)))
        part_ends = accumulate([len(part.encode()) + 1 for part in parts])
        groups, links, from_a, from_b, part_end, part_a, part_b = [], [], 0, 0, next(part_ends), 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end], ends_b[end]
            if to_a == from_a + 1 and to_b == from_b + 1:
                groups.append(f"{name[a[from_a]]}|{name[b[from_b]]}")
                links.append(a[from_a] << 32 | b[from_b])
            else:
                ours, theirs = a[from_a:to_a], b[from_b:to_b]
                groups.append(f"{','.join([name[i] for i in ours])}|{','.join([name[i] for i in theirs])}")
                links += self._links(ours, theirs)
            from_a, from_b = to_a, to_b
            if end == part_end:
                yield to_a - part_a, to_b - part_b, len(groups), ";".join(groups), links
                groups, links, part_end, part_a, part_b = [], [], next(part_ends, -1), to_a, to_b

    def _links(self, ours: list[int], theirs: list[int]) -> list[int]:
        """Links of one group: pairs of tokens that share bytes."""
        if len(ours) == 1 or len(theirs) == 1:
            return [a << 32 | b for a in ours for b in theirs]
        links, i, j, end_a, end_b = [], 0, 0, self.length_a[ours[0]], self.length_b[theirs[0]]
        while True:  # the two never end together before the group does
            links.append(ours[i] << 32 | theirs[j])
            if i == len(ours) - 1 and j == len(theirs) - 1:
                return links
            if end_a < end_b:
                i += 1
                end_a += self.length_a[ours[i]]
            else:
                j += 1
                end_b += self.length_b[theirs[j]]


@cache
def _aligner(bpe: str, pieces: bytes) -> Aligner:
    return Aligner(bpe, pieces)


def _parts(text: str) -> Iterator[list[str]]:
    """The text cut at single spaces between words, in lists from at most 1 MB unless a part is longer."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + (1 << 20))
        yield _CUT.split(text[start:cut.start() if cut else len(text)])
        start = cut.end() if cut else len(text)


class _Block:
    """Documents whose parts are aligned together."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.numbers: dict[str, int] = {}  # of the parts
        self.groups: list[str | None] = []  # of each part, None where it can't be aligned
        self.sizes, self.links = array("q"), array("q")  # four figures a part; the links of all parts in order
        self.docs: list[tuple[int | None, str]] = []
        self.used: list[np.ndarray] = []

    def add(self, doc: int | None, text: str | None) -> None:
        used, digest, whole = [], hashlib.sha256(), bool(text)
        for parts in _parts(text or ""):
            new = [p for p in dict.fromkeys(parts) if p not in self.numbers]
            for part, found in zip(new, self.aligner.align(new)):
                n_a, n_b, n_groups, groups, links = found or (0, 0, 0, None, [])
                self.numbers[part] = len(self.groups)
                self.groups.append(groups)
                self.sizes.extend((n_a, n_b, n_groups, len(links)))
                self.links.extend(links)
            numbers = [self.numbers[p] for p in parts]
            groups = [self.groups[i] for i in numbers]
            if None in groups:
                whole = False
                break
            digest.update((";" * bool(used) + ";".join(groups)).encode())
            used.append(np.array(numbers, np.uint32))
        self.docs.append((doc, digest.hexdigest() if whole else ""))
        self.used.append(np.concatenate(used) if whole else np.zeros(0, np.uint32))

    def packed(self) -> pd.DataFrame:
        sizes = np.array(self.sizes, np.int64).reshape(-1, 4)
        used, used_ends = np.concatenate(self.used), np.cumsum(list(map(len, self.used)))
        uses = np.repeat(np.bincount(used, minlength=len(sizes)), sizes[:, 3])
        pairs, place = np.unique(np.array(self.links, np.int64), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, uses)
        ids, digests = zip(*self.docs)
        # The narrowest types that hold the values: these bytes are stored and then shuffled once.
        used, place = used.astype(np.min_scalar_type(len(sizes))), place.astype(np.min_scalar_type(len(pairs)))
        n_links = sizes[:, 3].astype(np.min_scalar_type(sizes[:, 3].max(initial=0)))
        file = io.BytesIO()
        np.savez(file, ids=np.array([i or 0 for i in ids], np.int64), no_id=np.array([i is None for i in ids]),
                 sizes=np.array([_sums(column[used], used_ends) for column in sizes.T]), digests=np.array(digests, "S64"),
                 used=used, used_ends=used_ends, links=place, n_links=n_links)
        return pd.DataFrame({"pairs": [pairs], "times": [times], "content": [file.getvalue()]})


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values before each end since the end before."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


_RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the figures of its alignment.

    ``n_a`` and ``n_b`` count the tokens of both, ``n_groups`` the groups and
    ``n_links`` the linked pairs of tokens.  A pair of ids counts as often as it
    is linked in all documents; ``count_sum`` adds that up over the links, and
    ``n_best`` counts the links whose ids are linked as often as any with that
    id of B.  ``groups_sha256`` is the digest of the groups, ``a1,a2|b1;a3|b2,b3``.

    A byte-level BPE file of the ``tokenizers`` library encodes the text after a
    space, a SentencePiece file the text itself; marks of special tokens inside
    a text are ordinary characters.  Texts that are null or empty, or that a
    tokenizer changes, have no tokens: their figures are 0 and the digest is empty.
    """
    with open(bpe_file, encoding="utf-8") as bpe, open(piece_file, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((bpe.read(), pieces.read()))  # vocabularies, a few MB

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*files.value)
        block = _Block(aligner)
        for rows in batches:
            for doc, text in zip(rows["id"], rows["text"]):
                block.add(None if pd.isna(doc) else int(doc), text)
                if len(block.groups) >= BLOCK_PARTS or len(block.docs) >= BLOCK_PARTS:
                    yield block.packed()
                    block = _Block(aligner)
        if block.docs:
            yield block.packed()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for content, pairs, counts, best in zip(*(rows[c] for c in ("content", "pair", "count", "best"))):
                block = np.load(io.BytesIO(content))
                order = np.argsort(pairs) if pairs is not None else []
                used, link_ends, figures = block["used"], np.cumsum(block["n_links"], dtype=np.int64), []
                for values in (best, counts):
                    links = np.asarray(values, np.int64)[order][block["links"]] if len(order) else np.zeros(0, np.int64)
                    figures.append(_sums(_sums(links, link_ends)[used], block["used_ends"]))
                yield pd.DataFrame({id_col: nullable(block["ids"], block["no_id"]),
                                    **dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
                                               [*block["sizes"], *figures])),
                                    "groups_sha256": block["digests"].astype(str)})

    # As text, so that large ids beside nulls stay exact.
    given = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    blocks = stored(given.mapInPandas(align, "pairs array<long>, times array<long>, content binary").withColumn(
        "block", F.monotonically_increasing_id()), "alignment")
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.times").alias("count"))
    # At most as many rows per id of B as A has ids.
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    counts = counts.withColumn("best", (F.col("count") == most).cast("long"))
    of_block = blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair").groupBy("block").agg(
        *[F.collect_list(c).alias(c) for c in ("pair", "count", "best")])  # the pairs of one block
    return blocks.select("block", "content").join(of_block, "block", "left").mapInPandas(
        score, f"`{id_col}` long, {_RESULT}")
