import os

import pytest

from orderlake.session import build_session

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "orderlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Input documents plus rows made up for the tests: null and blank texts, a null id, repeats, a very long text."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    first = given.orderBy("doc_id").first()["text"]
    odd = [(9001, None, "en", "src1", None), (9002, "", None, None, 0), (9003, " \n\t ", "en", "src2", 4),
           (9004, first, "en", None, len(first)), (None, first + " more", "en", "src3", 1), (9005, "one", "en", "a", 3),
           (9006, "a b a b a b a b " * 1000, "en", "a", 1), (9007, "zwei Wörter hier", "de", "ä", 1)]
    return given.select("doc_id", "text", "lang", "source", "n_chars").unionByName(
        spark.createDataFrame(odd, DOCUMENT)).cache()
