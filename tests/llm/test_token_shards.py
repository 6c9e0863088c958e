import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm.token_shards import WaveletMatrix, read_documents, write_shards
from orderlake.session import fresh_folder


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (64, 2), (5000, 7), (200_000, 50_000)])
def test_wavelet_matrix_against_plain_arrays(size, top):
    rng = np.random.default_rng(size)
    tokens = np.minimum(rng.integers(0, top, size), rng.integers(0, top, size)).astype(np.uint32)
    matrix = WaveletMatrix.build(tokens)
    assert np.array_equal(matrix.tokens(np.arange(size)), tokens)
    for token in {*tokens[:5].tolist(), 0, top, 1 << 20}:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(tokens == token))
        assert matrix.count(token) == np.count_nonzero(tokens == token)
        assert matrix.count(token, size // 3, size // 2) == np.count_nonzero(tokens[size // 3:size // 2] == token)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_what_the_library_encodes(spark, documents, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Made-up texts: marks inside text, other white space, marks that combine with letters.
    odd = spark.createDataFrame([(9100, "A<|endoftext|>b c\x1cd"), (9101, "é ́x   İI ΑΣ")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(odd)
    path = fresh_folder(spark, "test_shards")
    write_shards(docs, path, file)
    library, start, want = Tokenizer.from_file(file), 0, []
    for row in sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        want.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_documents(spark, path).orderBy("start").collect()]
    assert got == want


def test_empty_table(spark, documents):
    path = fresh_folder(spark, "test_shards")
    write_shards(documents.where("false"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_documents(spark, path).count() == 0
