import hashlib
import os
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import token_alignment
from orderlake.llm.token_alignment import align_tokens

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _expected(texts):
    """Whole texts encoded by the libraries; every pair of tokens of a group compared."""
    library, model = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    alphabet = token_alignment._byte_alphabet()
    bytes_a = {i: bytes(alphabet[c] for c in t) for t, i in library.get_vocab().items() if t != "<|endoftext|>"}

    def bytes_b(i):
        name = model.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        parts = [[bytes_a[i] for i in a], [bytes_b(i) for i in b]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            found.append((0, 0, 0, [], ""))
            continue
        ends_a, ends_b = ([0, *accumulate(map(len, p))] for p in parts)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a[1:]) & set(ends_b[1:])):
            to_i, to_j = ends_a.index(end), ends_b.index(end)
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links += [(a[x], b[y]) for x in range(i, to_i) for y in range(j, to_j)
                      if max(ends_a[x], ends_b[y]) < min(ends_a[x + 1], ends_b[y + 1])]
            i, j = to_i, to_j
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*sizes, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for *sizes, links, digest in found]


def test_equals_whole_texts_compared_pair_by_pair(spark, documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PARTS", 2000)
    # Made up: marks of special tokens, runs of blanks, characters of many bytes, and one that the second tokenizer changes.
    texts = ["a<|endoftext|>b <s> </s>", "  two  blanks \n\n  lines\t x ", " ", "\n", "日本語のテキスト 🙂🙂 é", "half▁block here",
             "x" * 3000, "nul\x00 byte", "a b c\x1c d", "don't we'll 12345 ½ ²", "é ﬁ Ａ"]
    docs = documents.where("doc_id % 4 = 0 or doc_id > 9000 or doc_id is null").select("doc_id", "text").unionByName(
        spark.createDataFrame(list(enumerate(texts, 20_000)), "doc_id long, text string"))
    rows = docs.collect()
    found = [tuple(r) for r in align_tokens(docs, BPE, PIECES).select("doc_id", *COLUMNS).collect()]
    assert sorted(found, key=str) == sorted(((r["doc_id"], *e) for r, e in zip(rows, _expected([r["text"] for r in rows]))), key=str)


def test_long_texts_and_empty_tables(spark, documents):
    text = "some words, in  lines\n" * 60_000
    parts = list(token_alignment._parts(text))
    assert len(parts) > 1 and " ".join(" ".join(p) for p in parts) == text
    assert align_tokens(documents.where("false"), BPE, PIECES).count() == 0
