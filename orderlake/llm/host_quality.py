"""Quality rules for documents, with a verdict per host.

Rules count what poor texts have too much or too little of.  A host whose
documents mostly fail is rejected as a whole.  Small hosts say little by
themselves, so each failure rate is drawn towards the rate of all hosts by a
beta prior fitted to the spread between hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import SPACES, characters_in, computed, numbered, words
from orderlake.session import stored

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts in :data:`COUNTS` and ``base_failed``.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text, each word once.  Windows are compared by their
    64-bit hashes.  A null text counts as empty.  Columns of ``docs`` with the
    same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = computed(docs, "_words", words(text)).withColumns({
        "_lines": lines,
        "n_symbols": characters_in(text, SYMBOLS),
        "word_chars": (F.char_length(text) - characters_in(text, SPACES)).cast("long"),
    })
    at = F.sequence(F.lit(0), F.size("_words") - 3)
    window = F.transform(at, lambda i: F.struct(
        F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(3))).alias("hash"), i.alias("at")))
    rows = computed(rows, "_windows", F.when(F.size("_words") >= 3, F.sort_array(window)))
    twice = F.filter("_windows", lambda w, i: (
        F.coalesce(F.get(F.col("_windows"), i + 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get(F.col("_windows"), i - 1)["hash"] == w["hash"], F.lit(False))))
    rows = computed(rows, "_repeats", F.sort_array(F.transform(twice, lambda w: w["at"])))
    # A repeated window covers three words, or as many as lie before the next one.
    covered = F.transform("_repeats", lambda p, i: F.least(
        F.lit(3), F.coalesce(F.get(F.col("_repeats"), i + 1) - p, F.lit(3))))
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
    }).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).drop(
        "_words", "_lines", "_windows", "_repeats")


def host_verdicts(counted: DataFrame, host_col: str = "source", most_failing: float = 0.8) -> DataFrame:
    """One row per host: ``host``, ``failure_rate`` after shrinking, ``host_failed``.

    The prior is fitted by the first two moments of the hosts' own rates; when
    they differ no more than chance explains, every host gets the common rate.
    A null host is a host of its own.  A single host has no others to compare
    with and never fails as a whole.
    """
    hosts = stored(counted.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")), "hosts")
    documents, failures = hosts.agg(F.sum("documents"), F.sum("failures")).first()
    mean = failures / documents if documents else 0.0
    own = F.col("failures") / F.col("documents")
    between = hosts.agg(F.avg(F.pow(own - mean, F.lit(2)) - mean * (1 - mean) / F.col("documents"))).first()[0] or 0.0
    strength = max(mean * (1 - mean) / between - 1, 0.0) if between > 0 else None
    rate = F.lit(mean) if strength is None else (
        (F.col("failures") + mean * strength) / (F.col("documents") + strength))
    return hosts.select("host", rate.alias("failure_rate"),
                        (F.lit(strength is not None) & (rate > most_failing)).alias("host_failed"))


def judged(counted: DataFrame, hosts: DataFrame, host_col: str = "source") -> DataFrame:
    """``counted`` with ``failure_rate``, ``host_failed`` and ``kept``."""
    own = hosts.withColumnRenamed("host", "_host")
    return counted.join(own, F.col(host_col).eqNullSafe(F.col("_host"))).drop("_host").withColumn(
        "kept", F.expr("not base_failed and not host_failed"))


def drop_low_quality(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Documents that pass the rules and whose host does, with their columns as they were."""
    given, (text, host) = numbered(docs, text_col, host_col)
    # Counted for the hosts and again for the documents: a table of the counts would hold every text once more.
    counted = rule_counts(given, text)
    return judged(counted, host_verdicts(counted, host), host).where("kept").select(*given.columns).toDF(*docs.columns)
