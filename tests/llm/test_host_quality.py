import re
from collections import Counter

from pyspark.sql import functions as F

from orderlake.llm.host_quality import COUNTS, drop_low_quality, host_verdicts, judged, rule_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_plain_python(spark, documents):
    extra = spark.createDataFrame([(1, "a b c a b c a b\n\nx #<\nx #<\n x"), (2, "p q r\ns\np q r t p q r")],
                                  "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(extra)
    for row in rule_counts(docs).collect():
        counts = plain_counts(row["text"])
        assert tuple(row[c] for c in COUNTS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_hosts_are_judged_by_shrunken_rates(spark):
    # Made-up hosts: one always fails, one never does, one has a single failing document.
    rows = ([("bad", True)] * 200 + [("good", False)] * 200 + [("tiny", True)] + [(None, False)] * 50
            + [("bad", False)])
    counted = spark.createDataFrame(rows, "source string, base_failed boolean")
    hosts = {r["host"]: r for r in host_verdicts(counted).collect()}
    assert hosts["bad"]["host_failed"] and not hosts["good"]["host_failed"] and not hosts[None]["host_failed"]
    assert 0.5 < hosts["tiny"]["failure_rate"] < 0.99
    kept = judged(counted, host_verdicts(counted)).groupBy("source").agg(F.sum(F.col("kept").cast("int")).alias("n"))
    assert {r["source"]: r["n"] for r in kept.collect()} == {"bad": 0, "good": 200, "tiny": 0, None: 50}


def test_passing_documents_stay_as_they_are(spark, documents):
    docs = documents.withColumn("n_words", F.lit("kept")).withColumn("kept", F.lit(7))
    passed = drop_low_quality(docs)
    assert passed.columns == docs.columns
    wanted = {r["doc_id"] for r in documents.collect()
              if (c := plain_counts(r["text"]))[0] >= 50 and 100 * c[4] <= 50 * c[0]}
    assert {r["doc_id"] for r in passed.collect()} == wanted
    assert passed.where("n_words <> 'kept' or kept <> 7").count() == 0
    assert drop_low_quality(docs.where("false")).count() == 0


def test_texts_are_not_stored_to_judge_them(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert set(docs.inputFiles()) <= set(drop_low_quality(docs).inputFiles())
