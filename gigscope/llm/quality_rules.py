"""Learned decision lists for text quality, applied as Spark conditional expressions.

Rules are conjunctions of thresholds on text statistics.  Sequential covering
learns them from labelled documents: a rule grows by the condition with the best
information gain, is pruned on held-back rows, and the rows it covers are set
aside before the next rule.  Counting runs in Spark over a table of statistics;
only counts per threshold reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigscope.llm.text_stats import SYMBOLS, count_signs, let, repeated_lines, repeated_words, words
from gigscope.session import new_run_dir

#: At most so many labelled documents are learnt from, the first by a hash of their id.
LABELLED_ROWS = 20_000
CUTS = 16
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right about so much of what it rejects among held-back rows.
LEAST_PRECISION = 0.9
LEAST_ROWS = 5

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["n_words", "word_length", "symbol_share", "repeat_share", "dup_lines", "upper_share", "mark_share",
            "digit_share"]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts of a text, ``base_failed`` and the features that rules use.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_s", let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"))))
    counted = counted.select(
        *docs.columns, "_s.*", count_signs(text, SYMBOLS).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"), count_signs(text, UPPER).alias("_upper"),
        count_signs(text, "!?").alias("_marks"), count_signs(text, "0123456789").alias("_digits"))
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))) \
        .withColumn("features", F.array(*(x.cast("double") for x in (
            F.col("n_words"), F.col("word_chars") / n, F.col("n_symbols") / chars, F.col("n_repeat_words") / n,
            F.col("n_dup_lines"), F.col("_upper") / chars, F.col("_marks") / chars, F.col("_digits") / chars)))) \
        .drop("_upper", "_marks", "_digits")


Condition = tuple[int, bool, float]  # feature, whether it must be above, threshold


def holds(rule: list[Condition], features: Column) -> Column:
    """Whether all conditions of a rule hold; a rule without conditions always does."""
    found = F.lit(True)
    for feature, above, cut in rule:
        found = found & (features[feature] > cut if above else features[feature] <= cut)
    return found


def verdict(rules: list[list[Condition]], features: Column) -> Column:
    """The decision list: the first rule that holds rejects a text, and any other text is kept."""
    found = F.lit(True)
    for rule in reversed(rules):
        found = F.when(holds(rule, features), F.lit(False)).otherwise(found)
    return found


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Learn a decision list from ``features`` and ``bad`` (boolean); without bad rows it is empty."""
    spark, path = labelled.sparkSession, new_run_dir(labelled.sparkSession, "quality-rules")
    labelled.select("features", "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")).write.parquet(path)
    rows = spark.read.parquet(path)
    shares = [k / CUTS for k in range(1, CUTS)] + [0.98, 0.99]
    per_class = rows.groupBy("bad").agg(*(F.percentile_approx(F.col("features")[k], shares, 10_000).alias(str(k))
                                          for k in range(len(FEATURES)))).collect()
    cuts = [sorted({x for r in per_class for x in r[str(k)] or ()}) for k in range(len(FEATURES))]
    bins = F.array(*(_cuts_below(F.col("features")[k], c) for k, c in enumerate(cuts)))
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = rows.where(verdict(rules, F.col("features")))
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            counts = left.where(~F.col("held") & holds(rule, F.col("features"))) \
                .select("bad", F.posexplode(bins).alias("feature", "bin")) \
                .groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
            best = _best_condition(counts, cuts)
            if not best:
                break
            rule.append(best)
        checks = left.where("held").agg(*(x for n in range(1, len(rule) + 1) for x in (
            F.count_if(holds(rule[:n], F.col("features")) & F.col("bad")).alias(f"bad{n}"),
            F.count_if(holds(rule[:n], F.col("features"))).alias(f"all{n}")))).first() if rule else None
        worth = [((checks[f"bad{n}"] + 1) / (checks[f"all{n}"] + 2), -n) for n in range(1, len(rule) + 1)]
        if not worth:
            break
        kept = -max(worth)[1]
        if checks[f"bad{kept}"] < LEAST_PRECISION * checks[f"all{kept}"] or checks[f"bad{kept}"] < LEAST_ROWS:
            break
        rules.append(rule[:kept])
    return rules


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return sum(((value > cut).cast("int") for cut in cuts), F.lit(0))


def _best_condition(counts: list, cuts: list[list[float]]) -> Condition | None:
    best, most = None, 1e-9
    for feature, own in enumerate(cuts):
        bins = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["feature"] == feature}
        total = [sum(b[i] for b in bins.values()) for i in (0, 1)]
        if not total[0] or not total[1]:
            continue
        below = [0, 0]
        for k, cut in enumerate(own):  # bin k holds values above k cuts
            below = [below[i] + bins.get(k, (0, 0))[i] for i in (0, 1)]
            for above in (False, True):
                bad, good = (total[0] - below[0], total[1] - below[1]) if above else below
                if (gain := _gain(bad, good, *total)) > most:
                    best, most = (feature, above, cut), gain
    return best


def apply_rules(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """Learn rules from labelled documents and judge all: statistics, ``base_failed`` and ``kept`` are added.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad); null qualities are left
    out.  Columns of ``docs`` with the names of statistics are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "features", "_s"]
    docs = docs.drop(*added)
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # Written first: otherwise the filter on the statistics moves below the join and computes them for all documents.
    path = new_run_dir(docs.sparkSession, "quality-rules")
    docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").write.parquet(path)
    sample = with_statistics(docs.sparkSession.read.parquet(path))
    rules = learn_rules(sample.where(~F.col("base_failed")))
    judged = with_statistics(docs)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules, F.col("features"))).drop("features")
