"""Quality rules judged per document and, with shrunken failure rates, per host.

Everything is DataFrame functions: a text's words stay one array inside its
row, so measuring a text needs no shuffle, and only one small row per document
takes part in the host statistics.

A host with few documents can fail a rule on all of them by chance.  Its
failure rate is therefore shrunk towards the rate usual among the other hosts,
with a beta prior whose mean and strength are estimated from them.  A host whose
shrunken rate certainly lies far above that prior for any rule is rejected with
all its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.tables import stored
from armscope.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Further rules that only count against hosts: symbols per 100 word characters, repeated lines per 100 lines.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 50
#: A host is rejected when its shrunken failure rate, less CERTAINTY standard errors, lies more than HOST_DEVIATIONS
#: standard deviations above the other hosts' mean.
#: The limit is never below MIN_HOST_RATE, as most documents of such a host are good, nor above MAX_HOST_RATE.
HOST_DEVIATIONS = 3
CERTAINTY = 2
MIN_HOST_RATE = 0.2
MAX_HOST_RATE = 0.6
#: From this many documents on, hosts count alike in the prior; smaller ones count by their documents.
FULL_HOST = 50
RULES = ("short", "repetitive", "symbols", "dup_lines")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once although body names it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _right(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _left(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of `size` words that occur twice or more in the array.

    Each window becomes one number, its hash with the position in the lowest
    bits.  After sorting, equal windows are neighbours; their words are compared
    too, so that equal hashes alone don't count.
    """
    def counted(w: Column, bits: Column) -> Column:
        n = F.size(w)
        at = lambda key: (key - _left(_right(key, bits), bits)).cast("int")
        window = lambda i: F.struct(*[F.get(w, i + k).alias(f"w{k}") for k in range(size)])
        keys = F.sort_array(F.transform(
            F.sequence(F.lit(0), n - size),
            lambda i: _left(_right(F.xxhash64(*[F.get(w, i + k) for k in range(size)]), bits), bits) + i))

        def repeated(keys: Column) -> Column:
            pairs = F.filter(F.sequence(F.lit(0), n - size - 1), lambda j: F.call_function(
                "shiftrightunsigned", F.get(keys, j).bitwiseXOR(F.get(keys, j + 1)), bits) == 0)
            pairs = F.filter(pairs, lambda j: window(at(F.get(keys, j))) == window(at(F.get(keys, j + 1))))
            return _let(pairs, lambda p: F.transform(
                F.array_distinct(F.concat(p, F.transform(p, lambda j: j + 1))), lambda j: at(F.get(keys, j))))

        starts = F.when(n > size, F.sort_array(_let(keys, repeated))).otherwise(F.array().cast("array<int>"))
        covered = _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(s, j + 1) - p, F.lit(size)))),
            F.lit(0), lambda a, b: a + b))
        return F.when(n >= size, covered).otherwise(0)

    return _let(words, lambda w: _let(F.length(F.bin(F.size(w).cast("long"))),
                                      lambda bits: counted(w, bits))).cast("long")


def document_measures(docs: DataFrame, text: str = "text") -> list[Column]:
    """Columns n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words of a text (null: empty)."""
    t = F.coalesce(docs[text], F.lit(""))
    words = F.array_remove(F.split(t, r"[ \t\n\x0B\f\r]+"), "")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    measured = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    counted = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(t, F.lit(f"[{SYMBOLS}]"))
    return [measured.alias("_words"), counted.alias("_lines"), symbols.cast("long").alias("n_symbols")]


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, and for each rule the failures, the shrunken failure rate and its limit.

    The prior of a rule is the beta distribution with the mean and variance of
    the other hosts' rates, less the variance that chance alone gives hosts of
    their sizes.  Where nothing is left of it the hosts are alike, and the prior
    weighs as much as an average host.  With fewer than three hosts it weighs as
    much as one document, and the limit is max_rate.
    """
    hosts = (measured.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n_docs"),
                  *[F.sum(F.col(f"failed_{r}").cast("long")).alias(f"n_{r}") for r in RULES]))
    size = F.col("n_docs")
    part = F.least(size, F.lit(FULL_HOST)) / FULL_HOST
    rate = {r: F.col(f"n_{r}") / size for r in RULES}
    totals = hosts.agg(F.struct(
        F.count(F.lit(1)).alias("hosts"), F.sum("n_docs").alias("docs"), F.sum(part).alias("parts"),
        F.sum(part / size).alias("chance"), *[F.sum(part * rate[r]).alias(f"sum_{r}") for r in RULES],
        *[F.sum(part * rate[r] * rate[r]).alias(f"squares_{r}") for r in RULES]).alias("t")).scalar()
    hosts = hosts.withColumn("_t", totals)
    others, parts = F.col("_t.hosts") - 1, F.col("_t.parts") - part
    for r in RULES:
        mean = F.when(others > 0, (F.col(f"_t.sum_{r}") - part * rate[r]) / parts).otherwise(rate[r])
        squares = (F.col(f"_t.squares_{r}") - part * rate[r] * rate[r]) / parts
        chance = mean * (1 - mean) * (F.col("_t.chance") - part / size) / parts
        spread = F.when(others > 1, F.greatest(
            F.lit(0.0), (squares - mean * mean) * others / (others - 1) - chance))
        hosts = hosts.withColumn("_mean", mean).withColumn("_spread", spread)
        mean, spread = F.col("_mean"), F.col("_spread")
        average = (F.col("_t.docs") - size) / others
        weight = F.when(spread > 0, F.least(average, mean * (1 - mean) / spread - 1)).when(spread == 0, average)
        weight = F.greatest(F.lit(1.0), weight)  # also where there is no spread
        limit = F.greatest(F.lit(MIN_HOST_RATE), mean + HOST_DEVIATIONS * F.sqrt(spread))
        shrunken = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col(f"n_{r}") + weight * mean) / (size + weight)))
        hosts = hosts.withColumn(f"rate_{r}", shrunken)
        error = F.sqrt(F.col(f"rate_{r}") * (1 - F.col(f"rate_{r}")) / (size + weight + 1))
        hosts = (hosts.withColumn(f"limit_{r}", F.when(spread.isNull(), max_rate).otherwise(F.least(F.lit(max_rate), limit)))
                 .withColumn(f"kept_{r}", F.col(f"rate_{r}") - CERTAINTY * error <= F.col(f"limit_{r}")))
    return (hosts.withColumn("host_kept", reduce(and_, [F.col(f"kept_{r}") for r in RULES]))
            .drop("_t", "_mean", "_spread", *[f"kept_{r}" for r in RULES]))


def host_filtered(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of each row of docs: doc_id, host, the measures, base_failed, host_kept, kept.

    A null or empty text has no words and fails.  A row without a host is
    judged by its own rules alone.  Repeated rows are judged like any other;
    other columns of docs are ignored, whatever their names.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[host].alias("host"), *document_measures(docs, text))
    rows = rows.select("doc_id", "host", "_words.*", "_lines.*", "n_symbols")
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    measured = stored(rows.select(
        "*", (short | repetitive).alias("base_failed"),
        short.alias("failed_short"), repetitive.alias("failed_repetitive"),
        (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")).alias("failed_symbols"),
        (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines")).alias("failed_dup_lines")),
        "host-rules")
    verdicts = host_verdicts(measured, max_rate).select("host", "host_kept")
    return (measured.join(verdicts, "host", "left")
            .withColumn("host_kept", F.coalesce("host_kept", F.lit(True)))
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")))


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the rules and their sources' records keep, with each text's measures."""
    return host_filtered(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
