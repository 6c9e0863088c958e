"""Find benchmark items inside documents.

An item counts as found where a window of the document, as long as the item in
words, has a weighted shingle similarity of at least ``similarity`` with it.  A
document shorter than the item is a single window.

Windows that share no shingle with any item cannot be similar, so only windows
lined up with a shared shingle are looked at, moved inside the document where
they reach over its edge; the shingles of the benchmark are tested inside the
scan and no text is shuffled for that.  These windows get SimHash fingerprints.
Fingerprints and items meet through a multi-index: cut into ``radius + 1``
blocks, two fingerprints within ``radius`` bits agree on at least one block.
What remains is compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import computed, numbered
from orderlake.session import stored

#: Shingles of benchmark items that one pass over the documents looks for; larger benchmarks take several passes.
SHINGLES_PER_PASS = 100_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits: punctuation, case and layout don't hide a copy."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def _shingles(words: Column, start: Column, n: Column, size: int) -> Column:
    """Hashes of the shingles of ``n`` words from ``start``; a shorter window is one shingle."""
    short = F.when(n == 1, F.array(_shingle(words, start, 1)))
    for k in range(2, size):
        short = short.when(n == k, F.array(_shingle(words, start, k)))
    return short.otherwise(F.transform(F.sequence(start, start + n - size), lambda i: _shingle(words, i, size)))


def _simhash(hashes: Column) -> Column:
    """The bits that more than half of the hashes have."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(
        2 * F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) > F.size(hashes),
        F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """Number and value of each of the ``radius + 1`` blocks of a fingerprint."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two hash arrays, each hash weighing as often as it occurs."""
    def count(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_items(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                    shingle: int = 5) -> DataFrame:
    """Items with their ``length`` in words, ``hashes`` and ``fingerprint``; items without words are left out."""
    items = benchmark.select(F.col(item_col).alias("item_id"), plain_words(F.col(text_col)).alias("words")).distinct()
    return (items.withColumn("length", F.size("words")).where("length > 0")
            .withColumn("hashes", _shingles(F.col("words"), F.lit(0), F.col("length"), shingle))
            .withColumn("fingerprint", _simhash(F.col("hashes"))).drop("words"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", shingle: int = 5, similarity: float = 0.8,
                           radius: int = 23) -> DataFrame:
    """Documents and the items found in them, with the similarity of the best window and its first word.

    The default radius is so wide that windows at the similarity limit are
    found with near certainty.  Null and empty texts contain nothing, null and
    empty items are in no text.  Rows with a repeated or null id are matched
    one by one and reported under that id; equal findings are one row.  If
    either table is empty, so is the result.
    """
    items = stored(benchmark_items(benchmark, item_col, "text", shingle), "benchmark")
    wanted = items.select("length", F.explode("hashes").alias("hash")).select(
        F.least("length", F.lit(shingle)).alias("size"), "hash").distinct()
    passes = stored(wanted.withColumn("pass", F.pmod(F.xxhash64("hash"), F.lit(
        1 + wanted.count() // (SHINGLES_PER_PASS // 2)))), "benchmark")
    texts = computed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "words",
                     plain_words(F.col("text"))).drop("text")
    found = _hits(texts.where("false"), {})
    for (number,) in passes.select("pass").distinct().sort("pass").toLocalIterator():
        hashes: dict[int, list[int]] = {}
        for row in passes.where(F.col("pass") == number).collect():  # bounded by SHINGLES_PER_PASS
            hashes.setdefault(row["size"], []).append(row["hash"])
        found = found.unionByName(_hits(texts, hashes))
    texts = stored(found, "suspects").withColumn("row", F.monotonically_increasing_id())
    places = items.select("length", F.posexplode("hashes").alias("offset", "hash")).distinct()
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("length")))
    starts = (texts.select("row", F.size("words").alias("n"), F.explode("hits").alias("hit")).select("row", "n", "hit.*")
              .join(places, "hash").select("row", "length", start.alias("start")).groupBy("row").agg(
                  F.collect_set(F.struct("length", "start")).alias("starts")))  # at most a few per word of one text
    windows = texts.join(starts, "row").select("id", F.explode(F.transform("starts", lambda s: F.struct(
        s["length"].alias("length"), s["start"].alias("start"),
        _shingles(F.col("words"), s["start"], F.least(s["length"], F.size("words")), shingle).alias("window")))).alias("w")
        ).select("id", "w.*")
    windows = windows.withColumn("print", _simhash(F.col("window"))).withColumn(
        "key", F.explode(_blocks(F.col("print"), radius)))
    keyed = items.withColumn("key", F.explode(_blocks(F.col("fingerprint"), radius)))
    near = (windows.join(keyed, ["length", "key"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= radius)
            .withColumn("similarity", _similarity(F.col("window"), F.col("hashes")))
            .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return near.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id_col), "item_id", "best.similarity", (-F.col("best.start")).alias("start_word"))


def _hits(texts: DataFrame, hashes: dict[int, list[int]]) -> DataFrame:
    """Texts that contain one of the shingles (hashes by shingle size), with the places where they do."""
    def places(size: int, known: list[int]) -> Column:
        # As SQL text, because thousands of literals are slow to send one by one.
        shingle = "xxhash64(" + ", ".join(f"get(words, i + {k})" for k in range(size)) + ")"
        return F.expr(f"""
            case when size(words) < {size} then array() else transform(
                filter(sequence(0, size(words) - {size}), i -> {shingle} in ({", ".join(f"{h}L" for h in known)})),
                i -> named_struct('at', i, 'hash', {shingle})) end""").cast(kind)

    kind = "array<struct<at:int,hash:bigint>>"
    hits = F.concat(F.array().cast(kind), *(places(size, known) for size, known in hashes.items()))
    return computed(texts, "hits", hits).where(F.size("hits") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """Documents in which no benchmark item was found, with all their columns.

    Rows are told apart by their text, so a null or repeated id never takes a clean document with it.
    """
    given, (text_col,) = numbered(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = given.withColumn("_digest", F.struct(F.xxhash64(text), F.crc32(text)))
    found = contaminated_documents(keyed, benchmark, "_digest", text_col, **settings).select("_digest").distinct()
    return keyed.join(found, "_digest", "left_anti").select(*given.columns).toDF(*docs.columns)
