"""Document quality from rules that vote, weighed by weak supervision.

Each rule looks at one figure of a text and votes for it, votes against it, or
abstains where the figure says little. No rule can reject a text alone. How far
each rule can be trusted is estimated by expectation-maximisation from how the
rules agree over all documents; no labels are needed. The posterior probability
that a text is good then replaces the usual "passes every filter".

Everything runs on DataFrame functions. Votes of all documents are counted by
pattern, at most three to the power of the number of rules, so the estimation
itself works on a small table whatever the corpus size.

Defined cases: null and empty texts have no words and fail the base conditions;
texts with fewer than five words have no repeated windows; an empty table gives
an empty result; repeated rows get equal answers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import cut_lineage, scratch_path

SPACES = "[ \\t-\\r]+"
#: A word that ends in a letter or digit, perhaps with punctuation after it.
PLAIN_END = "[\\p{L}\\p{N}][.,;:!?)\"']*(?=[ \\t-\\r]|$)"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def _windows(words: Column) -> Column:
    return F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeat_starts(windows: Column) -> Column:
    """Sorted places of windows that occur twice or more."""
    in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), in_order)


def measure(texts: DataFrame, text: str = "text") -> DataFrame:
    """Adds a struct column ``figures`` with the counts the rules look at."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    step = texts.withColumns({"_words": F.array_remove(F.split(whole, SPACES), ""), "_lines": lines})
    step = step.withColumn("_windows", _windows(F.col("_words")))
    step = step.withColumn("_sorted", _repeat_starts(F.col("_windows")))
    twice = F.filter(
        F.col("_sorted"),
        lambda x, i: (x.h == F.get("_sorted", i - 1).h) | F.coalesce(x.h == F.get("_sorted", i + 1).h, F.lit(False)),
    )
    step = step.withColumn("_starts", F.array_sort(F.transform(twice, lambda x: x.i)))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen.n + F.least(F.lit(WINDOW), i - seen.last)).alias("n")),
        lambda seen: seen.n,
    )
    symbols = F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))
    figures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count(whole, F.lit(PLAIN_END)).cast("long").alias("n_plain_words"),
    )
    # A generator of one row: filters on the figures stay above it, so nothing is counted twice.
    return step.withColumn("figures", F.explode(F.array(figures))).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def rules(f: Column) -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes for a text and when against it."""
    words = F.greatest(f.n_words, F.lit(1))
    return {
        "repetition": (f.n_repeat_words * 50 <= words, f.n_repeat_words * 10 > words),
        "symbols": (f.n_symbols * 50 <= words, f.n_symbols * 4 > words),
        "plain_words": (f.n_plain_words * 10 >= words * 9, f.n_plain_words * 4 < words * 3),
        "lines": (f.n_dup_lines == 0, f.n_dup_lines * 3 > f.n_lines),
        "word_length": (f.word_chars.between(words * 3, words * 9), ~f.word_chars.between(words * 2, words * 14)),
        "length": (f.n_words >= 40, f.n_words < LEAST_WORDS),
    }


def base_failed(f: Column) -> Column:
    return (f.n_words < LEAST_WORDS) | (f.n_repeat_words * 100 > f.n_words * MOST_REPEATED_PERCENT)


def votes(f: Column) -> list[Column]:
    """1 for, -1 against, 0 abstained; one column for each rule."""
    return [F.when(good, 1).when(bad, -1).otherwise(0).alias(name) for name, (good, bad) in rules(f).items()]


#: How often a rule is expected to vote for, abstain and vote against, by class.
EXPECTED = {1: (0.5, 0.9), 0: (0.2, 0.08), -1: (0.3, 0.02)}


@dataclass
class VoteModel:
    """``rates[k][vote]``: how often rule k votes so on bad and on good texts."""

    good: float
    rates: list[dict[int, tuple[float, float]]]

    def weight(self, rule: int, vote: int) -> float:
        """Evidence of one vote, as log odds that the text is good."""
        bad, good = self.rates[rule][vote]
        return math.log(good / bad)

    def log_odds(self, pattern: tuple[int, ...]) -> float:
        return math.log(self.good / (1 - self.good)) + sum(self.weight(k, vote) for k, vote in enumerate(pattern))

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a text with these votes is good."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for k, vote in enumerate(votes):
            total += F.when(vote == 1, self.weight(k, 1)).when(vote == -1, self.weight(k, -1)).otherwise(self.weight(k, 0))
        return 1 / (1 + F.exp(-total))


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over counted vote patterns.

    It starts from ``EXPECTED``, which also counts as one text in fifty; so the
    two classes keep their meaning where the rules hardly disagree.
    """
    width, total = len(next(iter(patterns), ())), sum(patterns.values())
    prior = 0.02 * total + 1
    model = VoteModel(0.8, [dict(EXPECTED) for _ in range(width)])
    for _ in range(rounds):
        good = {p: n / (1 + math.exp(-model.log_odds(p))) for p, n in patterns.items()}
        all_good = sum(good.values())
        rates = []
        for k in range(width):
            rate = {}
            for vote, (bad_share, good_share) in EXPECTED.items():
                voted = sum(n for p, n in patterns.items() if p[k] == vote)
                voted_good = sum(n for p, n in good.items() if p[k] == vote)
                rate[vote] = (
                    (voted - voted_good + prior * bad_share) / (total - all_good + prior),
                    (voted_good + prior * good_share) / (all_good + prior),
                )
            rates.append(rate)
        model = VoteModel((all_good + 0.8 * prior) / (total + prior), rates)
    return model


def fit(measured: DataFrame) -> VoteModel:
    """Estimates the rules' accuracies from the votes on all measured texts."""
    names = list(rules(F.col("figures")))
    counted = measured.select(*votes(F.col("figures"))).groupBy(*names).count().collect()
    return estimate({tuple(row[:-1]): row[-1] for row in counted} or {(0,) * len(names): 0})


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that meet the base conditions and are good more likely than not."""
    figures = F.col("figures")
    rows = documents.select(F.struct("*").alias("row"), "text")  # whatever columns there are can't clash with the figures
    path = scratch_path(documents.sparkSession, "measured")
    measure(rows).select("row", "figures").write.parquet(path)  # measuring costs far more than storing
    measured = documents.sparkSession.read.parquet(path)
    return measured.where(~base_failed(figures) & (fit(measured).posterior(votes(figures)) >= 0.5)).select("row.*")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base conditions and the voted verdict for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    measured = cut_lineage(measure(documents).select("doc_id", "figures"))
    figures = F.col("figures")
    posterior = fit(measured).posterior(votes(figures))
    return measured.select(
        "doc_id",
        *(f"figures.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(figures).alias("base_failed"),
        (~base_failed(figures) & (posterior >= 0.5)).alias("kept"),
        posterior.alias("quality"),
    )
