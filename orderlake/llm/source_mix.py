"""Mix documents of many sources to target shares of words.

Sources get weights; a share of all words is divided among them by weight, no
source beyond ``most`` times its own size.  A source's target over its size is
the copy rate of its documents.  The whole part of a rate is certain, the
fraction a probability, and pivotal rounding turns the probabilities into
copies: two documents meet, mass moves between them at random until one of them
has probability 0 or 1, and the other goes on.  Mass is counted in words, so a
source's total stays what it was, up to one last document per source.

Documents meet in a reduction tree.  Each bucket of about
:data:`BUCKET` documents leaves one undecided document, and the leftovers of
:data:`FAN_IN` buckets meet on the next level.  No task ever holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.words import n_words, numbered
from orderlake.session import stored

BUCKET = 128
FAN_IN = 64
_UNIT = ("id", "size", "rows", "base", "p", "mass")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn.  All
    words times ``share`` are divided by weight; what exceeds ``most`` times a
    source's size goes to the others by weight.  The columns are ``source``,
    ``source_size``, ``target`` and ``documents``.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
                                          F.count("*").alias("documents"))
    # These windows see one row per source, never documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    everything = Window.partitionBy()
    sources = (sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
               .withColumn("cap", most * F.col("source_size")))
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    # Words per unit of weight if exactly the sources with lower caps stay at their caps; the true level is the highest.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"),
                    "documents"))


def _chance(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone, so reruns and retried tasks agree."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def _meet(state: Column, unit: Column, seed: int) -> Column:
    """Move mass between the undecided document and the next until one is decided."""
    a, b = state["open"], unit
    up = F.least((1 - a["p"]) * a["mass"], b["p"] * b["mass"])
    down = F.least(a["p"] * a["mass"], (1 - b["p"]) * b["mass"])
    rises = _chance(a["id"], a["size"], b["id"], b["size"], F.lit(seed)) * (up + down) < down
    moved = F.when(rises, up).otherwise(-down)
    a_done = F.when(rises, (1 - a["p"]) * a["mass"] <= b["p"] * b["mass"]).otherwise(
        a["p"] * a["mass"] <= (1 - b["p"]) * b["mass"])

    def with_p(x: Column, p: Column) -> Column:
        return F.struct(*((p if c == "p" else x[c]).alias(c) for c in _UNIT))

    # The decided document goes to 1 if mass moved towards it.
    done = with_p(F.when(a_done, a).otherwise(b), F.when(rises == a_done, 1.0).otherwise(0.0))
    left = F.when(a_done, with_p(b, b["p"] - moved / b["mass"])).otherwise(with_p(a, a["p"] + moved / a["mass"]))
    return F.struct(left.alias("open"), F.array_append(state["done"], done).alias("done"))


def _round(units: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: per source and bucket the decided documents and the one left open."""
    unit = F.struct(*_UNIT)
    # Sorted, so that the order in which a shuffle delivers rows doesn't matter.
    grouped = units.groupBy("source", "bucket").agg(F.sort_array(F.collect_list(unit)).alias("units"))
    start = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
    folded = F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, lambda s, u: _meet(s, u, seed))
    return stored(grouped.select("source", "bucket", folded.alias("fold")).select("source", "bucket", "fold.*"), "mix")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    The columns are ``id``, ``source``, ``size`` (words), ``rows``, ``copies``,
    ``source_size`` and ``target``.  Rows with equal id, source and size are
    one entry with their number in ``rows``, and are copied alike.  Texts
    without words, null ones included, carry no mass; they get the whole part
    of their source's rate.  A null source is a source of its own.  An empty
    table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               n_words(F.col(text_col)).alias("size")), "mix")
    targets = stored(source_targets(sizes, weights, share, most), "mix")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (_with_source(sizes.groupBy("source", "id", "size").agg(F.count("*").alias("rows")), targets)
             .withColumn("base", F.floor(rate)).withColumn("p", rate - F.floor(rate))
             .withColumn("mass", (F.col("size") * F.col("rows")).cast("double")))
    open_ = "p > 0 and mass > 0"
    decided = [units.where(f"not ({open_})").withColumn("p", F.lit(0.0)).select("source", *_UNIT)]
    buckets = math.ceil((targets.agg(F.max("documents")).first()[0] or 0) / BUCKET)
    level = units.where(open_).select("source", *_UNIT, F.pmod(
        F.xxhash64("id", "size", F.lit(seed)), F.ceil(F.col("documents") / BUCKET)).alias("bucket"))
    while buckets:
        folded = _round(level, seed)
        decided.append(folded.select("source", F.explode("done").alias("unit")).select("source", "unit.*"))
        level = folded.select("source", "open.*", F.floor(F.col("bucket") / FAN_IN).alias("bucket"))
        buckets = math.ceil(buckets / FAN_IN) if buckets > 1 else 0
    last = F.when(_chance(F.col("id"), F.col("size"), F.lit(seed)) < F.col("p"), 1.0).otherwise(0.0)
    # The last meeting may decide both documents: one left with probability 0 keeps its certain copies.
    decided.append(level.withColumn("p", last).select("source", *_UNIT))
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    return _with_source(every.select("id", "source", "size", "rows", (F.col("base") + F.col("p")).cast("int")
                                     .alias("copies")), targets).drop("documents")


def _with_source(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the columns of a row's source, null matching null."""
    own = targets.withColumnRenamed("source", "_source")
    return rows.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, with all its columns."""
    given, (id_col, text_col, source_col) = numbered(docs, id_col, text_col, source_col)
    copies = mix_sources(given, id_col, text_col, source_col, **settings).where("copies > 0").select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.array_repeat(F.lit(1), F.col("copies")).alias("_copies"))
    same = (F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source"))
            & (n_words(F.col(text_col)) == F.col("_size")))
    return given.join(copies, same).withColumn("_copy", F.explode("_copies")).select(*given.columns).toDF(*docs.columns)
