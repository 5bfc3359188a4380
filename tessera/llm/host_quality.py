"""Quality rules for documents, judged together with the host they come from.

Each document is measured and held against a few rules.  The share of a
host's documents that break a rule is shrunk towards the corpus-wide share
with a beta prior fitted to all hosts, so that a host with few documents is
not judged by chance.  The rate decides how far a document may exceed the
limits: up to twice on an ordinary host, less on a host that fails more often
than the corpus as a whole, more on a better one.  Documents that break no rule
stay, whatever their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import SPACE
from tessera.sources.steps import write_step

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_repeat_words", "n_excess_repeats"]
# Short phrases count as repetition only within so many words, as any long text uses some of them again.
NEAR = 1000
# Passages of twice this many windows count wherever they are repeated; chance hardly makes ones that long.
LONG = 10
# One line of up to so many words may stand in a text twice.
LINE_WORDS = 12


def _removed(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _covered(starts: str) -> Column:
    """How many words lie in the three-word windows that begin at the sorted places ``starts``."""
    return F.aggregate(F.transform(starts, lambda s, j: F.least(
        F.coalesce(F.get(starts, j + 1) - s, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n)


def _longest_passage(starts: str) -> Column:
    """Words of the longest unbroken run of windows, 0 without any."""
    first = F.filter(starts, lambda s, j: F.coalesce(F.get(starts, j - 1) < s - 1, F.lit(True)))
    last = F.filter(starts, lambda s, j: F.coalesce(F.get(starts, j + 1) > s + 1, F.lit(True)))
    return F.coalesce(F.array_max(F.zip_with(first, last, lambda a, b: b - a + 3)), F.lit(0))


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id, host`` and the counts in ``MEASURES``, all computed by built-in functions.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text.  The windows of a text are sorted by hash, so
    equal ones stand side by side and long texts take n log n steps.
    ``n_excess_repeats`` leaves out what clean texts repeat as well: phrases
    that return only far away, and one line that stands there twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), text.alias("text")).withColumn(
        "words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    windows = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    count = F.size("words")
    words = words.withColumn("windows", F.sort_array(F.slice(windows, 1, F.greatest(count - 2, F.lit(0)))))
    same = lambda j, w: F.coalesce(F.get("windows", j)["h"] == w["h"], F.lit(False))
    near = lambda j, w: same(j, w) & (F.abs(F.get("windows", j)["i"] - w["i"]) < NEAR)
    places = lambda test: F.sort_array(F.transform(
        F.filter("windows", lambda w, j: test(j - 1, w) | test(j + 1, w)), lambda w: w["i"]))
    words = words.withColumn("starts", places(same)).withColumn("near", places(near))
    passages = F.filter("starts", lambda s, j: F.coalesce(F.get("starts", j + LONG) == s + LONG, F.lit(False))
                        | F.coalesce(F.get("starts", j - LONG) == s - LONG, F.lit(False)))
    words = words.withColumn("excess", F.sort_array(F.array_union("near", passages)))
    one_line = 2 * F.least(_longest_passage("excess"), F.lit(LINE_WORDS))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return words.select(
        "doc_id", "host", count.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"), _removed(F.col("text"), "!").alias("n_marks"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _covered("starts").cast("long").alias("n_repeat_words"),
        F.greatest(_covered("excess") - one_line, F.lit(0)).cast("long").alias("n_excess_repeats"))


def times_limits(max_symbols: float = 0.1, max_marks: float = 0.3, max_repeated: float = 0.2,
                 max_dup_lines: float = 0.05) -> Column:
    """How many times its limit each measure of a document is, as an array; the limits are shares of its number of words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(*[F.col(column) / (words * limit) for column, limit in (
        ("n_symbols", max_symbols), ("n_marks", max_marks), ("n_excess_repeats", max_repeated), ("n_dup_lines", max_dup_lines))])


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate, corpus_rate`` for rows of ``host, failed``.

    ``failure_rate`` is the mean of the host's beta posterior.  The prior's
    mean and weight come from all hosts by the method of moments (its weight
    stays between 1 and 1,000 documents).  What hosts differ by chance, small
    ones most, does not count as a difference between them.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    failed, docs = F.col("n_failed").cast("double"), F.col("n_docs").cast("double")
    # A single row of moments over all hosts.
    prior = hosts.agg((F.sum(failed) / F.sum(docs)).alias("mean"), F.sum(docs).alias("docs"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(failed * failed / docs).alias("squares"))
    one = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-9))
    spread = (F.col("squares") - F.col("docs") * F.col("mean") * F.col("mean")) / one - (F.col("hosts") - 1)
    weight = 1 / F.least(F.greatest(spread / F.greatest(F.col("docs") - F.col("hosts"), F.lit(1.0)), F.lit(1 / 1001)), F.lit(0.5)) - 1
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("mean") * weight) / (F.col("n_docs") + weight)).alias("failure_rate"),
        F.col("mean").alias("corpus_rate"))


def host_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 min_words: int = 50, max_repeat_percent: int = 50, leeway: float = 2.0) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``broken``, ``excess``, ``failure_rate`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them in repeated three-word windows; those
    are never kept.  ``broken`` counts the rules a text breaks, and ``excess``
    is how many times its limit the worst measure is.  A text that breaks a
    rule goes when ``excess`` is above ``leeway``, divided by the host's odds
    of failure relative to those of the whole corpus.  A NULL text has no
    words and fails; NULL is a host of its own; repeated rows are judged each for itself; an empty table gives an
    empty result.  Other columns of ``docs`` are not read.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = write_step(measure_texts(docs, id_col, text_col, host_col)
                        .withColumn("base_failed", base).withColumn("times", times_limits())
                        .withColumn("broken", F.size(F.filter("times", lambda t: t > 1)))
                        .withColumn("excess", F.array_max("times")).drop("times")
                        .withColumn("failed", F.col("base_failed") | (F.col("broken") > 0)), "quality")
    rates = host_failure_rates(judged).select(F.col("host").alias("of"), "failure_rate", "corpus_rate")
    own, whole = F.col("failure_rate"), F.col("corpus_rate")
    too_much = (F.col("broken") > 0) & (F.col("excess") * own * (1 - whole) > leeway * whole * (1 - own))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("of")))
            .select("doc_id", "host", *MEASURES, "base_failed", "broken", "excess", "failure_rate",
                    (~F.col("base_failed") & ~too_much).alias("kept")))
