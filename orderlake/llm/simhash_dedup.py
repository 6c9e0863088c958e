"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles.  Documents link
when their fingerprints differ in at most ``radius`` bits, and linked documents
form one group.

The comparison is exact.  Distinct fingerprints are sorted into tiles by the
population counts of their four 16-bit quarters.  One differing bit changes one
of the counts by one, so two tiles whose counts differ by more than ``radius``
in total cannot hold a link and are never paired.  Tiles are cut into blocks
of at most :data:`BLOCK` fingerprints; a pair of blocks is compared with
exclusive-or and bit counts, and only a spanning forest of its links leaves the
task.  Fingerprints of many equal documents are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.words import numbered
from orderlake.operators.components import connected_components
from orderlake.session import stored

#: Fingerprints per block: a pair of blocks takes a few MB to compare.
BLOCK = 4096
QUARTERS = 4


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over the XXH64 values of all word shingles, repeats included.

    A text with fewer words than ``shingle`` is one shingle; a text without
    words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return of(text.cast("binary"))


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within ``radius`` bits, as pairs of fingerprints."""
    nodes = np.concatenate([left, right])
    parent = np.arange(len(nodes))
    for start in range(0, len(left), 64):
        near = np.bitwise_count(left[start:start + 64, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        a, b = a + start, b + len(left)
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := parent[parent], parent):
                parent = up
    joined = nodes != nodes[parent]
    return nodes[joined], nodes[parent[joined]]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of fingerprints of one tile each, from rows sorted by tile."""
    tile, held = None, []

    def block() -> pd.DataFrame:
        values = np.array(held, dtype=np.int64)
        return pd.DataFrame({"tile": [tile], "block": [int(values[0])], "prints": [values.tobytes()]})

    for rows in batches:
        for now, value in zip(rows["tile"], rows["print"]):
            if held and (now != tile or len(held) == BLOCK):
                yield block()
                held = []
            tile = now
            held.append(value)
    if held:
        yield block()


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all pairs within ``radius`` bits."""
    spark = prints.sparkSession
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    tile = sum((n * 32 ** q for q, n in enumerate(quarters)), F.lit(0)).cast("int")
    blocks = stored(
        prints.select("print", tile.alias("tile")).repartitionByRange("tile", "print")
        .sortWithinPartitions("tile", "print").mapInPandas(_blocks, "tile int, block long, prints binary"), "tiles")
    # Differences of the quarters' counts that two fingerprints within the radius can have, one of each +- pair.
    steps = sorted({sum(d * 32 ** q for q, d in enumerate(diff))
                    for diff in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, diff)) <= radius})
    steps = [s for s in steps if s >= 0]
    left = blocks.withColumn("step", F.explode(F.array(*map(F.lit, steps)))).select(
        (F.col("tile") + F.col("step")).alias("tile"), "step", F.col("block").alias("other"),
        F.col("prints").alias("others"))
    pairs = blocks.join(left, "tile").where("step > 0 or other <= block").select("prints", "others")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for ours, theirs in zip(rows["prints"], rows["others"]):
                a, b = _links(np.frombuffer(ours, np.uint64), np.frombuffer(theirs, np.uint64), radius)
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.mapInPandas(compare, "a long, b long") if steps else spark.createDataFrame([], "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          radius: int = 2) -> DataFrame:
    """One row per document: its id, ``print``, ``group_print`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group and
    ``group_print`` the group's smallest fingerprint, which tells groups apart
    when ids are null.  Null, empty and blank texts have fingerprint 0 and link
    like any other.  Repeated ids are separate rows of one group or of several.
    An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("print")),
                    "fingerprints")
    return _grouped(prints, radius).withColumnRenamed("id", id_col)


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Rows of ``id`` and ``print`` with the group of each."""
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("low")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("print"), radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("group_print"))
    lowest = grouped.groupBy("group_print").agg(F.min("low").alias("component_id"))
    groups = grouped.join(lowest, "group_print").select("print", "group_print", "component_id")
    return prints.join(groups, "print").select("id", "print", "group_print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         radius: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    A document without an id stays only if its whole group has none.  Of rows
    that repeat the chosen id and its fingerprint, one stays.
    """
    given, (id_col, text_col) = numbered(docs, id_col, text_col)
    # A text key, so that null ids are told from others and share the join's partitioning.
    keyed = stored(given.select("*", F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_key"),
                                fingerprints(F.col(text_col), shingle).alias("_print")), "fingerprints")
    groups = _grouped(keyed.select(F.col(id_col).alias("id"), F.col("_print").alias("print")), radius)
    first = groups.groupBy("group_print").agg(F.min(F.struct(F.col("id").isNull(), "id", "print")).alias("first"))
    kept = first.select(F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias("_key"),
                        F.col("first.print").alias("_print"))
    key = ["_key", "_print"]
    return (keyed.join(kept, key, "left_semi")
            .withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*key))).where("_copy = 1")
            .select(*given.columns).toDF(*docs.columns))
