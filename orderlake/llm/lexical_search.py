"""Ranked word search over whole texts, by the Best Position Algorithm.

Documents are packed into blocks, each an inverted index of its own: for every
term the documents that hold it.  A search sorts the terms' lists by impact, the
score that a term gives a document, and reads them in step.  A document met in
one list is looked up in all others at once, and its places there count as seen.
The best position of a list is the last place before which all are seen.  An
unseen document stands behind every best position, so the impacts there bound its
score, and reading stops once the bound is below the kth best score.

Blocks of items meet blocks of documents; the best results of all blocks are
merged.  Impacts use statistics of all documents and are whole numbers, so
results don't depend on how documents are dealt to blocks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ranking import best_ranked, first_best, nullable
from orderlake.session import stored

#: A block closes once it has this many terms, repeats included, or documents; it takes about 100 MB to build.
BLOCK_TERMS, BLOCK_DOCS = 1_000_000, 50_000
#: Items, or terms whose documents are counted, that are sent to a block together.
ITEMS, TERMS = 512, 100_000
#: Places of every list that are read before the bound is looked at for the first time; doubled from step to step.
FIRST_READ = 32

#: Bytes of UTF-8 text by what they do to terms: ASCII letters are lower-cased, digits and all non-ASCII bytes stay,
#: everything else separates.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of some 100,000 at most unless a term is longer."""
    plain = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + (1 << 19))
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class _Block:
    """An inverted index in the making."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.sizes, self.parts = [], [], []
        self.size = 0

    def add(self, doc: int | None, text: str | None) -> None:
        found = [np.fromiter((self.numbers.setdefault(t, len(self.numbers)) for t in some), np.int64, len(some))
                 for some in terms(text)]
        size = sum(map(len, found))
        if size:
            terms_, times = np.unique(np.concatenate(found), return_counts=True)
            self.parts.append((terms_, np.full(len(terms_), len(self.ids)), times))
            self.ids.append(doc)
            self.sizes.append(size)
            self.size += size

    def packed(self) -> pd.DataFrame:
        term, doc, times = map(np.concatenate, zip(*self.parts))
        order = np.argsort(term, kind="stable")
        file = io.BytesIO()
        np.savez(file, ids=np.array([i or 0 for i in self.ids], np.int64), no_id=np.array([i is None for i in self.ids]),
                 sizes=np.array(self.sizes, np.int64), ends=np.cumsum(np.bincount(term)), docs=doc[order].astype(np.uint16),
                 times=times[order].astype(np.uint32))
        return pd.DataFrame({"n_docs": [len(self.ids)], "n_terms": [self.size], "vocabulary": [b" ".join(self.numbers)],
                             "lists": [file.getvalue()]})


def index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of an index: ``n_docs``, ``n_terms``, ``vocabulary`` and ``lists``.

    Documents without a term, null texts among them, are left out.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Block()
        for rows in batches:
            for doc, text in zip(rows["id"], rows["text"]):
                block.add(None if pd.isna(doc) else int(doc), text)
                if block.size >= BLOCK_TERMS or len(block.ids) == BLOCK_DOCS:
                    yield block.packed()
                    block = _Block()
        if block.size:
            yield block.packed()

    # As text, so that large ids beside nulls stay exact.
    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        build, "n_docs long, n_terms long, vocabulary binary, lists binary")


def _spans(vocabulary: bytes, ends: np.ndarray, wanted: set[bytes]) -> dict[bytes, slice]:
    """Where the lists of some terms lie in a block."""
    return {t: slice(int(ends[i - 1]) if i else 0, int(ends[i])) for i, t in enumerate(vocabulary.split(b" ")) if t in wanted}


class ImpactLists:
    """The lists of one block that some items need, sorted by impact."""

    def __init__(self, vocabulary: bytes, lists: bytes, wanted: set[bytes], n_docs: int, n_terms: int):
        parts = dict(np.load(io.BytesIO(lists)))
        self.ids, self.no_id = parts["ids"], parts["no_id"]
        self.order = np.where(self.no_id, np.iinfo(np.int64).max, self.ids)  # of equal scores
        # In Python's numbers, as this product may need more than 64 bits.
        length = np.array([25 + 75 * n * n_docs // n_terms for n in parts["sizes"].tolist()], np.int64)
        self.lists = {}
        for term, span in _spans(vocabulary, parts["ends"], wanted).items():
            docs, times = parts["docs"][span], parts["times"][span].astype(np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 8 * length[docs])
            order = np.argsort(-impact, kind="stable")
            self.lists[term] = docs[order], impact[order]

    def best(self, weights: dict[bytes, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and scores of the ``k`` best documents for weighted terms."""
        held = [(*self.lists[t], weight) for t, weight in weights.items() if weight and t in self.lists]
        found, scores = np.zeros(0, np.int64), np.zeros(len(self.ids), np.int64)
        if not held:
            return found, found
        # All lists one after the other: each entry's document, score and place in its list.
        lengths = np.array([len(docs) for docs, _, _ in held])
        starts = np.cumsum(lengths) - lengths
        docs = np.concatenate([docs for docs, _, _ in held])
        gains = np.concatenate([impact * weight for _, impact, weight in held])
        places = np.arange(len(docs)) - np.repeat(starts, lengths)
        seen, met = np.zeros(len(docs), bool), np.zeros(len(self.ids), bool)
        depth, step = 0, FIRST_READ
        while depth < lengths.max():
            new = np.zeros(len(self.ids), bool)
            new[docs[(places >= depth) & (places < depth + step)]] = True
            new &= ~met
            met |= new
            looked_up = new[docs]
            seen |= looked_up
            np.add.at(scores, docs[looked_up], gains[looked_up])
            found = np.concatenate([found, np.flatnonzero(new)])
            found = found[first_best(scores[found], self.order[found], k)]
            depth, step = depth + step, 2 * step
            unseen = np.minimum.reduceat(np.where(seen, len(docs), places), starts)
            open_ = unseen < lengths
            if len(found) == k and gains[(starts + unseen - 1)[open_]].sum() < scores[found[-1]]:
                break
        return found, scores[found]


def _item_terms(items: DataFrame) -> DataFrame:
    """``key``, ``term`` and ``times`` for every different term of an item."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, text in zip(rows["key"], rows["text"]):
                found, times = np.unique(np.array([t for some in terms(text) for t in some], object), return_counts=True)
                yield pd.DataFrame({"key": key, "term": found, "times": times})

    return items.select("key", "text").mapInPandas(count, "key long, term binary, times long")


def _packed(rows: DataFrame, columns: str, size: int) -> DataFrame:
    """Rows with arrays of at most ``size`` values each; ``columns`` gives the arrays' types."""
    names = [c.split()[0] for c in columns.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) >= size:
                yield pd.DataFrame({c: [held[c][:size].tolist()] for c in names})
                held = held[size:].reset_index(drop=True)
        if held is not None and len(held):
            yield pd.DataFrame({c: [held[c].tolist()] for c in names})

    return rows.select(*names).coalesce(rows.count() // size + 1).mapInPandas(pack, columns)


def _document_counts(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term`` and ``df``, the number of documents that hold it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for words, lists, wanted in zip(pairs["vocabulary"], pairs["lists"], pairs["term"]):
                spans = _spans(words, np.load(io.BytesIO(lists))["ends"], set(wanted))
                yield pd.DataFrame({"term": list(spans), "df": [s.stop - s.start for s in spans.values()]})

    chunks = stored(_packed(vocabulary, "term array<binary>", TERMS), "terms")
    return blocks.select("vocabulary", "lists").crossJoin(chunks).mapInPandas(count, "term binary, df long").groupBy(
        "term").agg(F.sum("df").alias("df"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every item its ``k`` documents of highest score above 0: ``item_id``, ``rank``, ``id_col`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  With N documents that have terms, L terms in all and df
    documents that hold a term, its weight is floor(1000 * ln((2N+2) / (2df+1)));
    a document of n terms that holds it tf times gets weight *
    (10^9 * tf div (1000 * tf + 8 * (25 + 75 * n * N div L))), once for every time
    the item has the term.  Equal scores are ranked by ascending id, documents
    without an id last.

    An item without a term that any document has gets no row, nor does one whose
    text is null.  Rows that repeat an item's id and text ask once; rows with the
    same id and other texts are ranked each by itself.  Rows that repeat a
    document are documents of their own.
    """
    blocks = stored(index(docs, id_col, text_col), "index")
    size = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    asked = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    asked = stored(asked.withColumn("key", F.monotonically_increasing_id()), "items")
    found = stored(_item_terms(asked), "items")
    n_docs, n_terms = size[0] or 0, size[1] or 0
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = found.join(_document_counts(blocks, found.select("term").distinct()), "term").groupBy("key").agg(
        F.collect_list("term").alias("terms"), F.collect_list(F.col("times") * weight).alias("weights"))  # one item's terms
    chunks = stored(_packed(weighted, "key array<long>, terms array<array<binary>>, weights array<array<long>>", ITEMS), "items")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for words, lists, *some in zip(*(pairs[c] for c in ("vocabulary", "lists", "key", "terms", "weights"))):
                wanted = {t for terms_ in some[1] for t in terms_}
                block = ImpactLists(words, lists, wanted, n_docs, n_terms)
                hits = [(key, *block.best(dict(zip(terms_, weights)), k)) for key, terms_, weights in zip(*some)]
                places = np.concatenate([docs for _, docs, _ in hits])
                yield pd.DataFrame({
                    "key": np.repeat([key for key, _, _ in hits], [len(docs) for _, docs, _ in hits]),
                    "id": nullable(block.ids[places], block.no_id[places]),
                    "score": np.concatenate([scores for _, _, scores in hits])})

    # The stated items against all documents, a block of each at a time.
    hits = blocks.select("vocabulary", "lists").crossJoin(chunks).mapInPandas(search, "key long, id long, score long")
    best = best_ranked(hits.where("score > 0"), "key", "id", k)
    return best.join(asked.select("key", F.col("id").alias(item_id)), "key").select(
        item_id, "rank", F.col("id").alias(id_col), "score")
