import random

from orderlake.llm.repeated_text import without_repeats


def plain_result(rows, length):
    """Every string of every document against the smallest id that has it."""
    first = {}
    for doc, text in rows:
        for i in range(len(text) - length + 1) if doc is not None else ():
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    result = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1) if doc is not None else ():
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        result.append((doc, len(text), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return result


def test_removal_equals_a_table_of_all_strings(spark, documents):
    # Made-up texts: passages at both ends and inside, just long enough and one byte short, periodic, repeated ids.
    passage = "The quick brown fox jumps over the lazy dog, näher und "
    odd = [(8001, passage), (8002, "x" + passage + "y"), (8003, passage.encode()[:50].decode()), (8004, passage[:48] + "!"),
           (8005, "ab" * 400), (8006, "b" + "ab" * 30 + "c"), (8007, "z" * 49), (8008, "z" * 50), (8009, "z" * 300),
           (8009, "same id " * 9), (8009, "same id " * 9), (8010, "other " + "same id " * 9)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    want = plain_result([(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()], 50)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert without_repeats(docs.where("false")).count() == 0


def test_removal_from_texts_made_of_shared_and_periodic_pieces(spark):
    pick = random.Random(5)
    pool = ["".join(pick.choices("abcdefgh ", k=200)) for _ in range(20)]

    def piece():
        kind = pick.random()
        if kind < 0.3:
            return "".join(pick.choices("ab", k=pick.randint(1, 4))) * pick.randint(5, 60)
        if kind < 0.6:
            return pick.choice(pool)[pick.randint(0, 40):pick.randint(60, 200)]
        return "".join(pick.choices("abcdefgh ", k=pick.randint(1, 80)))

    rows = [(i, "".join(piece() for _ in range(pick.randint(0, 12)))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in without_repeats(docs).collect()]
    assert sorted(got) == plain_result([(i, text.encode()) for i, text in rows], 50)
