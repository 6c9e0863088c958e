import os
import re
from collections import Counter

import pytest

from orderlake.llm.decontamination import contaminated_documents, drop_contaminated


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def best_similarity(text, item):
    """The best window of the item's length, over all windows; a shorter text is one window."""
    words, wanted = plain_words(text), plain_words(item)
    if not wanted or len(wanted) > 4 and not shingles(words).keys() & shingles(wanted).keys():
        return 0
    inside, n = shingles(wanted), len(wanted)
    return max((len(list((a := shingles(words[i:i + n]) & inside).elements())) / len(list(
        (shingles(words[i:i + n]) | inside).elements())) for i in range(max(1, len(words) - n + 1))), default=0)


@pytest.fixture(scope="module")
def benchmark(spark):
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "benchmark.parquet"))
    # Made-up items: short, empty and null ones, and one that repeats a phrase.
    odd = [(900, "Zwei Wörter"), (901, ""), (902, None), (903, "la la la la la la la la"), (None, "b a b, a?")]
    return given.unionByName(spark.createDataFrame(odd, "item_id long, text string")).cache()


def test_findings_equal_a_scan_of_all_windows(spark, documents, benchmark):
    items = {r["item_id"]: r["text"] for r in benchmark.collect()}
    long_item = items[1]
    words = long_item.split()
    altered = " ".join(words[:1] + ["other"] + words[2:])
    extra = spark.createDataFrame(
        [(8001, "before it " + altered + " after"), (8002, "before " + long_item.upper().replace(" ", "  ") + " after"),
         (8003, " ".join(words[:len(words) // 2])), (8004, "x la la la la la la la la la y")],
        "doc_id long, text string")
    docs = documents.select("doc_id", "text").where("doc_id is null or doc_id % 2 = 0 or doc_id > 9000").unionByName(extra)
    wanted = {(d["doc_id"], i): s for d in docs.collect() for i, t in items.items()
              if (s := best_similarity(d["text"], t)) >= 0.8}
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contaminated_documents(docs, benchmark).collect()}
    assert got == pytest.approx(wanted)
    assert {(8001, 1), (8002, 1), (8004, 903), (9007, 900), (9006, None)} <= set(got) and (8003, 1) not in got


def test_items_cut_at_the_edge_of_a_document(spark):
    words = [f"w{i}" for i in range(50)]
    more = [f"m{i}" for i in range(30)]
    texts = [words[1:] + more, more + words[:-1], words[:1] + words[2:] + more, more + words[:-2] + words[-1:],
             words[1:], words[:-1], words[2:-2], words[:25]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    item = " ".join(words)
    found = contaminated_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {r["doc_id"]: (r["similarity"], r["start_word"]) for r in found.collect()}
    assert {i: s for i, (s, _) in got.items()} == pytest.approx(
        {i: best_similarity(" ".join(t), item) for i, t in enumerate(texts[:7])})
    assert [got[i][1] for i in range(7)] == [0, 29, 0, 29, 0, 0, 0]


def test_clean_documents_stay(spark, documents, benchmark):
    found = {r["doc_id"] for r in contaminated_documents(documents, benchmark).collect()}
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in documents.collect()} - found


def test_empty_tables(spark, documents, benchmark):
    assert contaminated_documents(documents.where("false"), benchmark).count() == 0
    assert contaminated_documents(documents, benchmark.where("false")).count() == 0
    assert drop_contaminated(documents, benchmark.where("false")).count() == documents.count()
