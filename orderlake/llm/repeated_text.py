"""Remove passages that an earlier document already has.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Nothing is compared pair by pair:

* Every such string has an anchor, the smallest hash among the short strings in
  it.  Equal strings have equal anchors.  Neighbouring strings mostly share
  theirs, so a text falls into runs of about twenty strings.
* A run that an earlier document has as a whole goes as a whole.  This settles
  copies, near copies and the inside of copied passages.
* Where different runs share an anchor, as at the edges of a passage, the
  strings in them are compared one by one.  A common string also reaches over
  the bytes before or after the anchor, so only strings on a side that
  another run has too take part.

Strings and runs are compared by 64-bit hashes.  A task settles what its own
documents repeat before anything is shuffled, so a passage that a third of all
documents share leaves each task as few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import stored


#: Bytes of the short strings whose hashes serve as anchors, 9 to 16: two words of eight bytes cover them.
ANCHOR = 12
#: Bytes of text hashed at once; a longer text is hashed by itself.
CHUNK = 1 << 18
#: Rows that a task gathers before it settles repeats among them.
ROWS = 1 << 18
#: Flags in the high bits of a run's sides: it has its anchor repeatedly; an earlier document in the task has it.
SEVERAL, SETTLED = 1 << 62, 1 << 61


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one and in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _short_hashes(text: bytes) -> np.ndarray:
    """Hash of the :data:`ANCHOR` bytes from each position on."""
    octets = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)
    eight = np.ascontiguousarray(octets).view("<u8").ravel()
    return _mixed(_mixed(eight[:8 - ANCHOR] + np.uint64(0x9E3779B97F4A7C15)) + eight[ANCHOR - 8:])


def _hashes(short: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each string from ``starts`` to ``ends``, made of the short strings that cover it."""
    hashes = (ends - starts).astype(np.uint64)
    left = np.arange(len(starts))
    offset = 0
    while len(left):
        at = np.minimum(starts[left] + offset, ends[left] - ANCHOR)
        hashes[left] = _mixed(hashes[left] * np.uint64(0x9E3779B97F4A7C15) + short[at])
        offset += ANCHOR
        left = left[starts[left] + offset < ends[left]]
    return hashes


def _runs(short: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document number, anchor, start and end of the runs of joined texts; ``bounds`` are the texts' limits."""
    low, width, wanted = short, 1, length - ANCHOR + 1
    while width < wanted:  # minimum over ever wider stretches
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    long_enough = np.flatnonzero(np.diff(bounds) >= length)
    begins = np.union1d(np.flatnonzero(low[1:] != low[:-1]) + 1, bounds[long_enough])
    doc = np.searchsorted(bounds, begins, "right") - 1
    stops = np.minimum(np.append(begins[1:], len(low)), bounds[doc + 1] - length + 1)
    inside = begins < stops  # other strings would reach into the next text
    return doc[inside], low[begins[inside]], begins[inside], stops[inside] + length - 1


def _sides(short: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           length: int) -> np.ndarray:
    """What is around a run's anchor.

    From the high bits down: :data:`SEVERAL`, how far into the run the anchor is, and 16 hash bits each of the bytes
    before and after.
    """
    window = np.arange(length - ANCHOR + 1)
    first = starts + np.argmax(short[starts[:, None] + window] == anchors[:, None], axis=1)
    last = ends - ANCHOR - np.argmax(short[(ends - ANCHOR)[:, None] - window] == anchors[:, None], axis=1)
    before, after = short[np.maximum(first - ANCHOR, 0)], short[np.minimum(first + ANCHOR, len(short) - 1)]
    sides = (before >> np.uint64(48) << np.uint64(16)) + (after >> np.uint64(48))
    return np.where(first != last, SEVERAL, 0) + (first - starts << 32) + sides.astype(np.int64)


def _chunks(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with about :data:`CHUNK` bytes of text, the texts' limits when joined, and their short hashes."""
    sizes = np.fromiter(map(len, rows["text"]), np.int64, len(rows))
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        joined = b"".join(rows["text"].iloc[a:b])
        if len(joined) >= ANCHOR:
            yield rows.iloc[a:b], np.concatenate([[0], np.cumsum(sizes[a:b])]), _short_hashes(joined)


def _settled(frames: Iterator[pd.DataFrame], value: str, group: str) -> Iterator[pd.DataFrame]:
    """Mark rows whose ``value`` a smaller id in the same task has, and take them out of their ``group``.

    They get a group of their own, so only the smallest id of a task meets
    those of other tasks.
    """
    def marked() -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        ids, values = rows["id"].to_numpy(), rows[value].to_numpy()
        order = np.lexsort((ids, values))
        ordered = values[order]
        first = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
        lowest = np.empty_like(ids)
        lowest[order] = np.repeat(ids[order[first]], np.diff(np.append(first, len(ids))))
        rows["settled"] = ids > lowest
        rows[group] = np.where(rows["settled"], (ids << 32) + rows["start"].to_numpy(), rows[group])
        return rows

    held, count = [], 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        if count >= ROWS:
            yield marked()
            held, count = [], 0
    if count:
        yield marked()


def removed_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans to remove from rows of ``id``, ``key`` and ``text`` (binary), as ``id``, ``key``, ``start``, ``end``.

    Rows with a negative ``key`` take no part.
    """
    if length < 3 * ANCHOR - 1:  # a shorter string may reach over neither side of its anchor
        raise ValueError(f"passages need at least {3 * ANCHOR - 1} bytes")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frames() -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rows, bounds, short in _chunks(batch):
                    if bounds[-1] >= length:
                        doc, anchors, starts, ends = _runs(short, bounds, length)
                        yield pd.DataFrame({
                            "id": rows["id"].to_numpy()[doc], "key": rows["key"].to_numpy()[doc],
                            "sides": _sides(short, anchors, starts, ends, length),
                            "anchor": anchors.view(np.int64), "run": _hashes(short, starts, ends).view(np.int64),
                            "start": starts - bounds[doc], "end": ends - bounds[doc]})

        for rows in _settled(frames(), "run", "anchor"):
            # Few columns, as these rows are the bulk of what is shuffled.
            rows["sides"] += np.where(rows.pop("settled"), SETTLED, 0)
            rows["span"] = rows.pop("start").to_numpy() * (1 << 32) + rows.pop("end")
            yield rows

    parts = docs.where("key >= 0").mapInPandas(cut, "id long, key long, sides long, anchor long, run long, span long")

    def differ(*group: str | Column) -> Column:
        same = Window.partitionBy("anchor", *group)
        return F.min("run").over(same) != F.max("run").over(same)

    several = F.max("sides").over(Window.partitionBy("anchor")) >= SEVERAL
    sides = parts.withColumn("whole", several & differ()).withColumn(
        "before", F.col("whole") | differ(F.shiftright("sides", 16).bitwiseAND(F.lit(0xFFFF)))).withColumn(
        "after", F.col("whole") | differ(F.col("sides").bitwiseAND(F.lit(0xFFFF))))
    start, end = F.shiftright("span", 32).cast("int"), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    offset = F.shiftright("sides", 32).bitwiseAND(F.lit((SETTLED >> 32) - 1)).cast("int")
    judged = stored(
        sides.withColumn("first", F.min("id").over(Window.partitionBy("anchor", "run")))
        .withColumn("gone", (F.col("sides").bitwiseAND(F.lit(SETTLED)) != 0) | F.expr("first < id"))
        .where("gone or before or after").withColumns({"start": start, "end": end, "at": start + offset})
        .select("id", "key", "gone",
                F.when(F.expr("gone or before"), F.col("start")).otherwise(
                    F.greatest("start", F.col("at") - ANCHOR + 1)).alias("start"),
                F.when(F.expr("gone or after"), F.col("end")).otherwise(
                    F.least("end", F.col("at") + 2 * ANCHOR - 1)).alias("end"))
        .where(F.col("end") - F.col("start") >= length), "runs")
    open_ = judged.where("not gone").groupBy("id", "key").agg(F.collect_list(_packed("start", "end")).alias("open"))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frames() -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rows, bounds, short in _chunks(batch):
                    spans = np.concatenate(rows["open"].to_list())
                    doc = np.repeat(np.arange(len(rows)), rows["open"].map(len))
                    starts, counts = spans >> 32, (spans & 0xFFFFFFFF) - (spans >> 32) - length + 1
                    doc, begin = np.repeat(doc, counts), np.repeat(starts - np.cumsum(counts) + counts, counts)
                    begin += np.arange(len(begin))
                    at = begin + bounds[doc]
                    # The two columns that change from row to row stand together: shuffle files compress better.
                    yield pd.DataFrame({"id": rows["id"].to_numpy()[doc], "key": rows["key"].to_numpy()[doc],
                                        "string": _hashes(short, at, at + length).view(np.int64), "start": begin})

        return _settled(frames(), "string", "string")

    single = docs.join(open_, ["id", "key"]).mapInPandas(
        strings, "id long, key long, string long, start int, settled boolean")
    single = single.withColumn("first", F.min("id").over(Window.partitionBy("string"))).where("settled or first < id")
    return judged.where("gone").select("id", "key", "start", "end").unionByName(
        single.select("id", "key", "start", (F.col("start") + length).alias("end")))


def _packed(start: str, end: str) -> Column:
    """A span as one number."""
    return F.shiftleft(F.col(start).cast("long"), 32) + F.col(end)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Texts are UTF-8 bytes and a null text is empty.  Strings are judged on the
    texts as given, and never reach across documents.  Rows with equal ids
    don't take text from each other.  A row without an id is left whole and
    takes nothing from others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.col(id_col).cast("long")
    # Without nulls, both joins with the texts have the same plan on this side, and Spark shuffles the texts once.
    rows = docs.select(F.coalesce(doc, F.lit(0)).alias("id"), F.when(doc.isNull(), -1).otherwise(F.crc32(text)).alias("key"),
                       text.cast("binary").alias("text"))
    spans = removed_spans(rows, length).groupBy("id", "key").agg(
        F.collect_list(_packed("start", "end")).alias("spans"))  # no document has more of them than bytes

    @F.pandas_udf("n_spans long, kept binary")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, packed in zip(texts, spans):
            if packed is None or not len(packed):
                found.append((0, text))
                continue
            packed = np.asarray(packed, np.int64)
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, packed >> 32, 1)
            np.add.at(change, packed & 0xFFFFFFFF, -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            found.append((begins, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(found, columns=["n_spans", "kept"])

    done = rows.join(spans, ["id", "key"], "left").select(
        F.when(F.col("key") >= 0, F.col("id")).alias("id"), F.octet_length("text").cast("long").alias("n_bytes"),
        keep("text", "spans").alias("result"))
    return done.select(F.col("id").alias(id_col), "n_bytes", (F.col("n_bytes") - F.octet_length("result.kept"))
                       .alias("n_removed"), "result.n_spans", "result.kept")
