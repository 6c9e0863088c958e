"""Token counts without token ids: byte-pair merging that only counts.

The tokenizer file's own rules cut a text into pieces; within a piece, the
adjacent pair of lowest rank is merged until no pair has a rank.  Every merge
takes away one token, so a piece has as many tokens as symbols at the start
less its merges.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces whose counts a worker remembers before it starts afresh; about 100 MB.
REMEMBERED = 1_000_000


def merged_length(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens that merging leaves of ``piece``.

    Symbols form a linked list and a heap holds the ranked pairs, so even a
    piece of a million characters takes n log n steps.  A heap entry whose pair
    has changed meanwhile is skipped.
    """
    symbols: list[str | None] = list(piece)
    n = left = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h))
    return left


class TokenCounter:
    """Counts tokens by the rules of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        from tokenizers import pre_tokenizers

        rules = json.loads(definition)
        model, splitter = rules["model"], rules["pre_tokenizer"]
        if (model["type"], splitter["type"], rules["normalizer"]) != ("BPE", "ByteLevel", None) or any(
                model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
            raise ValueError("only plain byte-level BPE files can be counted")
        added = [t["content"] for t in rules["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]):
            raise ValueError("added tokens that take in white space or stand alone are not supported")
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.split = pre_tokenizers.ByteLevel(
            add_prefix_space=splitter["add_prefix_space"], use_regex=splitter["use_regex"]).pre_tokenize_str
        self.known: dict[str, int] = {}

    def chunk(self, chunk: str) -> int:
        n = self.known[chunk] = sum(merged_length(piece, self.ranks) for piece, _ in self.split(chunk))
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; an added token inside it, such as an end mark, counts as one."""
        if self.added and (marks := len(self.added.findall(text))):
            return marks + sum(map(self.count, self.added.split(text)))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # Splitting never joins a word to the blanks after it, so blanks and the word after them can be counted apart;
        # other white space follows rules of its own, and such a text is counted whole.
        chunks = [text] if _OTHER_SPACE.search(text) else _CHUNK.findall(text)
        known = self.known
        return sum([known[c] if c in known else self.chunk(c) for c in chunks])


_OTHER_SPACE = re.compile(r"[^\S \n]")
_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")


@cache
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the ``tokenizers`` library without added start and
    end tokens.  A null text counts as empty.  Columns of ``docs`` with these
    names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, a few MB

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(definition.value).count)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)}).withColumn(
        "over_limit", F.col("n_tokens") > limit)
