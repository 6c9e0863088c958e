import os

import pytest
from tokenizers import Tokenizer

from orderlake.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, documents):
    library = Tokenizer.from_file(FILE)
    for row in count_tokens(documents, FILE).collect():
        text = row["text"] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len(text.encode()), n > 512)
    assert count_tokens(documents.where("false"), FILE).count() == 0


@pytest.mark.parametrize("text", [
    "a<|endoftext|>b <|endoftext|><|endoftext|>", "  two  blanks \n\n  lines\n x", "tab\t\tand\r\n more\x1c!\x1c a  \n b",
    "don't we'll I'D 12345 ½ ²", "x" * 5000 + "‍" * 300, "日本語のテキスト 🙂🙂 é", " ", "\n", " \n ", "a \n", ""])
def test_odd_texts(text):
    with open(FILE) as file:
        counter = TokenCounter(file.read())
    assert counter.count(text) == len(Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids)
