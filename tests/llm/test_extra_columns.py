"""Operators that filter or copy documents leave columns of any name as they were."""

import pytest
from pyspark.sql import functions as F

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.host_quality import drop_low_quality
from orderlake.llm.simhash_dedup import drop_near_duplicates
from orderlake.llm.source_mix import mixed_documents

NAMES = ("_id", "_key", "_digest", "_copy", "_copies", "_size", "_source", "_print", "_words", "_host", "_c1", "n_words", "hash")


def _without_item(docs):
    benchmark = docs.sparkSession.createDataFrame([(1, "one")], "item_id long, text string")
    return drop_contaminated(docs, benchmark)


@pytest.mark.parametrize("operator", [drop_low_quality, drop_near_duplicates, _without_item, mixed_documents])
def test_columns_with_clashing_names_stay(documents, operator):
    extra = documents.withColumns({name: F.concat_ws(name, F.coalesce("doc_id", F.lit(-1)), F.lit("")) for name in NAMES})
    found = operator(extra)
    assert found.columns == extra.columns
    rows = found.collect()
    assert rows
    assert all(r[name] == f"{-1 if r['doc_id'] is None else r['doc_id']}{name}" for r in rows for name in NAMES)
    plain = sorted(map(str, operator(documents).collect()))
    assert sorted(str(r) for r in found.select(*documents.columns).collect()) == plain


def test_a_group_without_ids_keeps_one_document(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join([*words, "more"]), "something else"]  # made up for the test
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert drop_near_duplicates(docs, radius=12).count() == 2
    numbered = docs.unionByName(spark.createDataFrame([(7, texts[0])], docs.schema))
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(numbered, radius=12).collect()) == [0, 7]
