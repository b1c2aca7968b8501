"""Text quality by weak supervision: rules vote, their accuracies are estimated, texts get odds.

No rule decides alone. Each votes good, bad or abstains; expectation maximisation over the
patterns of votes in the whole corpus estimates how often each rule is right; the posterior
probability of good quality is what a threshold is set on. Everything is DataFrame
expressions; only the table of vote patterns, whose size the number of rules bounds, is
looked at on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import saved

_SPACE = r"[\x20\x09-\x0D]"
ROUNDS = 50
PRIOR_GOOD = 0.75
# Chance of a good vote on a good text and on a bad one: most bad texts break few rules.
PRIOR_VOTES = (0.99, 0.75)
PRIOR_WEIGHT = 0.05


def _pairs(items: Column) -> Column:
    """Each element of an array with the next one; the last is left out."""
    return F.arrays_zip(F.slice(items, F.lit(1), F.greatest(F.size(items) - 1, F.lit(0))).alias("a"),
                        F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))).alias("b"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, one row for every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines`` and ``n_dup_lines``, lines with a word and those equal to an
    earlier one; ``n_repeat_words``, words within three-word windows that occur twice or more;
    ``n_capitals``, ``n_digits`` and ``n_letters``; ``n_distinct_words``. Null texts count 0 of all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        F.array_remove(F.split("text", f"{_SPACE}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    # Windows as hashes with their places; equal ones are neighbours once sorted.
    width = F.greatest(n - 2, F.lit(0))
    windows = F.transform(
        F.arrays_zip(F.slice("words", F.lit(1), width).alias("a"), F.slice("words", F.lit(2), width).alias("b"),
                     F.slice("words", F.lit(3), width).alias("c")),
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")))
    counted = base.select(
        "doc_id", n.cast("long").alias("n_words"), without(f"{_SPACE}+").cast("long").alias("word_chars"),
        (F.length("text") - without(r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.length("text") - without(r"\p{Lu}+")).cast("long").alias("n_capitals"),
        (F.length("text") - without(r"[0-9]+")).cast("long").alias("n_digits"),
        (F.length("text") - without(r"\p{L}+")).cast("long").alias("n_letters"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.array_sort(windows).alias("windows"))
    equal = F.filter(_pairs(F.col("windows")), lambda p: p["a"]["h"] == p["b"]["h"])
    places = F.array_sort(F.array_distinct(F.flatten(
        F.transform(equal, lambda p: F.array(p["a"]["i"], p["b"]["i"])))))
    counted = counted.withColumn("places", places)
    covered = F.aggregate(_pairs(F.col("places")), F.lit(3), lambda total, p: total + F.least(
        p["b"] - p["a"], F.lit(3)))
    return counted.withColumn("n_repeat_words", F.when(F.size("places") > 0, covered).otherwise(0)
                              .cast("long")).drop("windows", "places")


def rules() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_statistics``: 1 good, 0 bad, null abstains."""
    words = F.greatest("n_words", F.lit(1))
    letters = F.greatest("n_letters", F.lit(1))

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(F.col("n_words") == 0, 0).when(bad, 0).when(good, 1)

    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    length, capitals = F.col("word_chars") / words, F.col("n_capitals") / letters
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    variety = F.col("n_distinct_words") / words
    plain = F.col("n_letters") / F.greatest("word_chars", F.lit(1))
    return {
        "few_symbols": vote(symbols, symbols < 0.05, symbols > 0.2),
        "few_repeats": vote(repeats, repeats < 0.2, repeats > 0.4),
        "word_length": vote(length, length.between(3, 9), ~length.between(2.5, 14)),
        "lower_case": vote(capitals, capitals < 0.2, capitals > 0.5),
        "own_lines": vote(lines, lines < 0.1, lines > 0.3),
        "variety": vote(variety, variety > 0.3, variety < 0.15),
        "mostly_letters": vote(plain, plain > 0.85, plain < 0.7),
    }


def estimate(patterns: list[tuple[tuple[int | None, ...], int]]) -> dict[tuple, float]:
    """The posterior probability of good quality of each pattern of votes.

    The model has a share of good texts and, for each rule, the chance of a good vote on good
    and on bad texts. Votes of texts with equal patterns count together. Priors that weigh
    ``PRIOR_WEIGHT`` of the corpus hold that most texts are good and that a bad vote tells more
    than a good one.
    """
    total = sum(n for _, n in patterns)
    width, extra = len(patterns[0][0]) if patterns else 0, PRIOR_WEIGHT * total + 1
    share, right = PRIOR_GOOD, [PRIOR_VOTES] * width
    posterior: dict[tuple, float] = {}
    for _ in range(ROUNDS):
        for votes, _n in patterns:
            odds = math.log(share / (1 - share))
            for vote, (good, bad) in zip(votes, right):
                if vote is not None:
                    odds += math.log(good / bad if vote else (1 - good) / (1 - bad))
            posterior[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        share = (sum(n * posterior[v] for v, n in patterns) + extra * PRIOR_GOOD) / (total + extra)
        right = []
        for k in range(width):
            cast = [(v[k], n * posterior[v], n * (1 - posterior[v])) for v, n in patterns if v[k] is not None]
            right.append(tuple(
                (sum(c[side] for c in cast if c[0]) + extra * prior) / (sum(c[side] for c in cast) + extra)
                for side, prior in zip((1, 2), PRIOR_VOTES)))
    return posterior


def quality(docs: DataFrame) -> DataFrame:
    """``text_statistics`` of every row of ``docs`` with ``p_good``, its quality probability.

    A text without words gets a bad vote from every rule. An empty table gives an empty
    result; repeated rows count as texts of their own.
    """
    votes = rules()
    voted = saved(text_statistics(docs).withColumn("votes", F.array(*votes.values())), "quality-votes")
    counts = [(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().collect()]
    known = [(list(v), p) for v, p in estimate(counts).items()]
    table = docs.sparkSession.createDataFrame(known, "_votes array<int>, p_good double")
    return voted.join(F.broadcast(table), F.col("votes").eqNullSafe(F.col("_votes"))).drop("votes", "_votes")
