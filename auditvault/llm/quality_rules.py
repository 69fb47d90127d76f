"""Quality rules for texts, with cutoffs that provably spare good documents.

Each rule measures a document and rejects it above a cutoff.  Cutoffs come from labelled documents: within
a stratum (a language, say), all rules are tightened together along one fixed sequence of steps, and the
strictest step is taken for which an exact binomial test shows that at most a given share of good documents
is rejected by any rule.  Steps are tried from the loosest on, stopping at the first that fails, so each is
tested at the whole level of its stratum; the level is divided among strata, so all guarantees hold together.
A stratum with too few labels (217 good documents for a share of 0.02, a level of 0.05 and four strata) gets
no cutoff and rejects nothing.

Everything is built-in functions.  Defined results: NULL texts are empty; a NULL stratum is one of its own.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.llm.columns import let

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rules: name, measure of a document, cutoffs from the loosest to the strictest.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", (4.0, 2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    "word_length": ("word_chars / greatest(n_words, 1)", (100.0, 50.0, 25.0, 18.0, 14.0, 12.0, 10.0)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.29, 0.25, 0.2, 0.15, 0.1)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
}
#: The fixed sequence: each step tightens one rule (rule, cutoff), and all rules move from loose to strict at an even pace.
STEPS = [
    (rule, cutoff)
    for _, rule, cutoff in sorted(((i + 1) / len(tried), rule, cutoff) for rule, (_, tried) in RULES.items() for i, cutoff in enumerate(tried))
]


def measured(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The columns `keep` and the counts that the rules use."""
    without = lambda c, chars: F.length(F.translate(c, chars, ""))
    docs = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__t"))
    lines = F.filter(F.split("__t", "\n", -1), lambda line: F.translate(line, _SPACE, "") != "")
    words = F.transform(F.filter(F.split("__t", r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), lambda w: F.xxhash64(w))
    count = lambda c, name: c.cast("long").alias(name)
    return docs.select(
        *keep,
        count(without(F.col("__t"), _SPACE), "word_chars"),
        count(F.length("__t") - without(F.col("__t"), _SYMBOLS), "n_symbols"),
        count(F.length("__t") - without(F.col("__t"), string.ascii_uppercase), "n_capitals"),
        let(lines, lambda x: F.struct(count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))).alias("__l"),
        let(words, lambda x: F.struct(count(F.size(x), "n_words"), count(repeated_words(x), "n_repeat_words"))).alias("__w"),
    ).select(*keep, "word_chars", "n_symbols", "n_capitals", "__l.*", "__w.*")


def repeated_words(words: Column) -> Column:
    """Of an array of word hashes, how many lie in a window of words that occurs at least twice."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    # a window's hash covers its words in order
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda s: let(_repeats(s), _covered))
    )
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, counted))


def _repeats(windows: Column) -> Column:
    """Positions, in order, of the windows whose hash a neighbour shares; the windows are sorted by hash."""
    same = lambda i: F.coalesce(F.get(windows, i)["h"] == F.get(windows, i + 1)["h"], F.lit(False))
    return F.sort_array(F.transform(F.filter(windows, lambda _, i: same(i) | same(i - 1)), lambda s: s["i"]))


def _covered(at: Column) -> Column:
    """Words covered by the windows at these positions: each counts up to the next one."""
    own = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
    return F.aggregate(own, F.lit(0), lambda a, x: a + x)


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def at_most(k: Column, n: Column, share: float) -> Column:
    """Probability of at most k successes in n trials that each succeed with probability `share`; 1 above the mean."""
    odds = share / (1 - share)
    step = lambda a, i: F.struct(
        (a["log"] + F.log((n - i + 1) / i * odds)).alias("log"),
        (a["sum"] + F.exp(a["log"] + F.log((n - i + 1) / i * odds))).alias("sum"),
    )
    none = n * math.log1p(-share)
    total = F.aggregate(F.sequence(F.lit(1).cast("long"), k), F.struct(none.alias("log"), F.exp(none).alias("sum")), step, lambda a: a["sum"])
    return F.when(k > n * share, 1.0).when(k == 0, F.exp(none)).otherwise(total)


def cutoffs(good: DataFrame, stratum: str, share: float, level: float) -> DataFrame:
    """One row per stratum of measured good documents: each rule's cutoff at the strictest step that passes its test, or NULL.

    All rules of a stratum together reject at most `share` of its good documents, in all strata at once with
    probability 1 - `level`.
    """
    strata = good.select(stratum).distinct().agg(F.count(F.lit(1)).alias("strata"))
    # the first step that rejects a document; all later ones do, too
    first = F.least(*(F.coalesce(*(F.when(F.expr(RULES[rule][0]) > cutoff, i) for i, (rule, cutoff) in enumerate(STEPS) if rule == own)) for own in RULES))
    over = [F.count_if(F.col("first") <= i).alias(f"over_{i}") for i in range(len(STEPS))]
    counts = good.select(stratum, first.alias("first")).groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *over).join(F.broadcast(strata))
    passes = [at_most(F.col(f"over_{i}"), F.col("n"), share) <= level / F.col("strata") for i in range(len(STEPS))]
    counts = counts.withColumn("step", F.coalesce(*(F.when(passes[i], i) for i in reversed(range(len(STEPS))))))
    best = [
        F.coalesce(*(F.when(F.col("step") >= i, cutoff) for i, (rule, cutoff) in reversed(list(enumerate(STEPS))) if rule == own)).alias(f"{own}_cutoff")
        for own in RULES
    ]
    return counts.select(stratum, *best)


def judge(docs: DataFrame, limits: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed and kept to measured documents."""
    limits = limits.withColumnRenamed(stratum, "__stratum")
    docs = docs.join(limits, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    rejected = [F.coalesce(F.expr(measure) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule, (measure, _) in RULES.items()]
    any_rule = rejected[0]
    for r in rejected[1:]:
        any_rule = any_rule | r
    return docs.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~any_rule)
