"""Quality rules with risk-controlled cutoffs.

Each rule rejects a document when a statistic of its text exceeds a cutoff.
Cutoffs are chosen on labelled documents: a cutoff is safe when, if it rejected
more than the share ``risk`` of good documents, seeing as few rejected ones as
the labels show would be an event of probability below the allowed error (an
exact binomial bound).  Every stratum of text lengths has its own cutoffs.  The
allowed error is divided by the number of rules times strata, and within one
of them cutoffs are tried from the mildest to the strictest until the first
fails, so all chosen cutoffs hold together with probability ``1 - error``.

Only DataFrame functions are used; texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5

#: Greatest share of good documents that one rule may reject in a stratum, and the chance that any rule does.
RISK, ERROR = 0.01, 0.05
#: Smallest word count of each stratum of text lengths.
STRATA = (0, 50, 200, 1000)
#: Cutoffs tried per rule, from the mildest down; all statistics are shares or means scaled to 0..1.
CUTOFFS = tuple(round(0.9 * 0.85 ** k, 6) for k in range(36))


def _covered(positions: Column, size: int) -> Column:
    """Number of places covered by runs of ``size`` places starting at ascending ``positions``."""
    after = F.slice(positions, 2, F.greatest(F.size(positions), F.lit(1)))
    return F.aggregate(F.zip_with(positions, after, lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size))),
                       F.lit(0), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur at least twice in the text."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WINDOW)]))

    def positions(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(all_runs: Column) -> Column:
            def same(i: Column) -> Column:
                return F.get(all_runs, i)["h"]

            twice = F.filter(all_runs, lambda run, i: F.coalesce(same(i - 1) == run["h"], F.lit(False))
                             | F.coalesce(same(i + 1) == run["h"], F.lit(False)))
            return F.array_sort(F.transform(twice, lambda run: run["i"]))

        return F.get(F.transform(F.array(ordered), repeated), F.lit(0))

    # Most texts repeat no run at all; only the others are sorted.
    return F.get(F.transform(F.array(runs), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(positions(h), WINDOW))), F.lit(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text; a null text has no words and zero counts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words in 5-word runs found twice or more), ``n_capitals`` (A-Z behind
    another capital) and ``n_marks`` (exclamation and question marks).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.select(F.col(id_col), text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                      lines.alias("_lines"))

    def removed(pattern: str) -> Column:
        return (F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))).cast("long")

    return cut.select(
        id_col, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        removed("(?<=[A-Z])[A-Z]+").alias("n_capitals"), removed("[!?]+").alias("n_marks"))


def rule_values() -> dict[str, Column]:
    """Each rule's statistic, from the counts of :func:`text_statistics`; 0 for texts without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {"symbols": share("n_symbols", "word_chars"), "repeats": share("n_repeat_words", "n_words"),
            "capitals": share("n_capitals", "word_chars"), "marks": share("n_marks", "word_chars")}


def stratum(n_words: Column) -> Column:
    found = F.lit(0)
    for number, least in enumerate(STRATA[1:], start=1):
        found = F.when(n_words >= least, F.lit(number)).otherwise(found)
    return found


def binomial_tail(rejected: Column, total: Column, risk: float) -> Column:
    """Probability of at most ``rejected`` hits in ``total`` draws of chance ``risk``; 1 above the mean.

    Terms are added as multiples of the first one, whose logarithm is applied last, so large totals do not underflow.
    """
    odds = risk / (1 - risk)
    log_first = total * F.lit(math.log1p(-risk))
    start = F.struct(F.lit(0.0).alias("log_term"), F.lit(0.0).alias("log_sum"))

    def add(state: Column, j: Column) -> Column:
        term = state["log_term"] + F.log((total - j + 1) / j * F.lit(odds))
        high, low = F.greatest(term, state["log_sum"]), F.least(term, state["log_sum"])
        return F.struct(term.alias("log_term"), (high + F.log1p(F.exp(low - high))).alias("log_sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected.cast("long"))).otherwise(
        F.array().cast("array<long>"))
    tail = F.exp(F.aggregate(steps, start, add, lambda state: state["log_sum"]) + log_first)
    return F.when(rejected > total * F.lit(risk), F.lit(1.0)).otherwise(tail)


def safe_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``(stratum, rule, cutoff)`` from good documents' rows ``(stratum, <rule statistics>)``.

    The cutoff is the strictest one reached in order before the first unsafe one.  Where even the mildest is not
    shown to be safe (too few labels), the rule has no row and rejects nothing in that stratum.
    """
    rules = list(rule_values())
    # Documents above each cutoff, counted per bin of the statistic first: one row per stratum, rule and bin.
    bins = labelled.select("stratum", F.posexplode(F.array(*rules)).alias("_rule", "_value")).select(
        "stratum", "_rule", F.size(F.filter(F.array(*[F.lit(c) for c in CUTOFFS]),
                                            lambda c: F.col("_value") <= c)).alias("_bin"))
    counts = bins.groupBy("stratum", "_rule", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    # A document in bin b exceeds the cutoffs numbered b and up (they fall), so b cutoffs leave it alone.
    tried = F.posexplode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("_at", "cutoff")
    table = counts.select("*", tried).groupBy("stratum", "_rule", "_at", "cutoff").agg(
        F.sum("_n").alias("_total"), F.sum(F.when(F.col("_at") >= F.col("_bin"), F.col("_n")).otherwise(0)).alias("_hit"))
    allowed = error / (len(rules) * len(STRATA))
    judged = table.withColumn("_safe", binomial_tail(F.col("_hit"), F.col("_total"), risk) <= allowed)
    first_unsafe = F.min(F.when(~F.col("_safe"), F.col("_at")))
    return judged.groupBy("stratum", "_rule").agg(
        F.coalesce(first_unsafe, F.lit(len(CUTOFFS))).alias("_stop")).filter("_stop > 0").select(
        "stratum", F.element_at(F.array(*[F.lit(r) for r in rules]), F.col("_rule") + 1).alias("rule"),
        F.element_at(F.array(*[F.lit(c) for c in CUTOFFS]), F.col("_stop")).alias("cutoff"))


def apply_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to text statistics.

    A document fails the base rule with fewer than 10 words or more than a fifth of its words in repeated runs.  It
    is kept if it passes that and no rule's cutoff for its stratum is exceeded.  Cutoffs come from documents that
    ``labels`` marks 1; without such labels only the base rule rejects.
    """
    checkpoint_root(statistics.sparkSession)
    rated = statistics.select("*", *[v.alias(k) for k, v in rule_values().items()],
                              stratum(F.col("n_words")).alias("stratum")).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).checkpoint()
    good = labels.filter(F.col(label_col) == 1).select(id_col).distinct()
    cutoffs = safe_cutoffs(rated.filter("not base_failed").join(good, id_col, "left_semi"), risk, error)
    per_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cut"))
    exceeded = F.lit(False)
    for rule in rule_values():
        exceeded = exceeded | F.coalesce(F.col(rule) > F.col("cut")[rule], F.lit(False))
    return rated.join(F.broadcast(per_stratum), "stratum", "left").select(
        *statistics.columns, "base_failed", (~F.col("base_failed") & ~exceeded).alias("kept"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all ``documents`` and whether the quality rules keep them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_rules(text_statistics(docs), labels).drop("n_capitals", "n_marks")
