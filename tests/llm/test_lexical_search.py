import math
import re
from collections import Counter

from orderlake.llm import lexical_search
from orderlake.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def _expected(docs, items, k):
    counted = [(doc, terms) for doc, text in docs if (terms := _terms(text))]
    n, total = len(counted), sum(sum(t.values()) for _, t in counted)
    df = Counter(t for _, terms in counted for t in terms)
    result = []
    for item, text in set(items):
        scores = []
        for doc, terms in counted:
            length = 100 - 75 + 75 * sum(terms.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * length)) for t, times in _terms(text).items() if t in terms)
            if score > 0:
                scores.append((-score, doc is None, doc))
        result += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


def test_equals_scoring_every_document(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 5000)
    monkeypatch.setattr(lexical_search, "ITEMS", 4)
    monkeypatch.setattr(lexical_search, "TERMS", 10)
    texts = [r["text"] for r in documents.where("doc_id % 20 = 0").orderBy("doc_id").collect()]
    # Made up: repeated terms and rows, ids that repeat with other texts, no known term, no text, no id.
    odd = ["WÖRTER wörter, Hier! 42", "a b a_b", "unheardof", "", None, texts[0]]
    given = [(i, t[:400] if t else t) for i, t in enumerate([*texts, *odd])] + [(0, texts[0][:400]), (1, "one"), (None, "zwei one")]
    items = spark.createDataFrame(given, "item_id long, text string")
    found = best_documents(documents, items, k=6)
    docs = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, [g for g in given if g[1] is not None], 6)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert best_documents(documents.where("false"), items).count() == 0
    assert best_documents(documents, items.where("false")).count() == 0


def test_long_texts_are_read_in_pieces():
    text = "word, " * 300_000 + "x" * 2_000_000 + " end"
    assert sum(map(len, lexical_search.terms(text))) == 300_002
