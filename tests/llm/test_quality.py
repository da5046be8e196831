import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents, prose
from tickflow.llm.quality import estimate, keep_good, measure


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_figures_equal_counting_by_hand(spark):
    passage = prose(3, 12)
    texts = ODD_TEXTS + [prose(1, 100), f"{passage} {prose(2, 40)} {passage}", "a b c d e f " * 9, "same\n same\nsame \nsame\n", f"{passage}\n{passage}\n{passage}"]
    rows = measure(documents(spark, texts)).select("doc_id", "figures.*").collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: counts(text) for i, text in enumerate(texts)}


def test_estimated_accuracies_follow_agreement():
    patterns = {(1, 1, 1): 700, (-1, -1, 1): 90, (-1, -1, -1): 100, (1, 1, -1): 80, (0, 1, 1): 30}
    model = estimate(patterns)
    assert 0.6 < model.good < 0.95
    assert model.weight(0, -1) < model.weight(2, -1) < 0  # the third rule often disagrees with the others
    assert model.log_odds((1, 1, -1)) > 0 > model.log_odds((-1, -1, 1))


def test_clean_texts_stay_and_poor_ones_go(spark):
    rng = random.Random(1)
    clean = [" ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(60)) + "." for _ in range(20)]
    poor = [None, "", "few words", "buy now " * 50, "## $$ %% || ** && << >> " * 10]
    rows = documents(spark, clean + poor).withColumn("figures", F.lit("mine")).withColumn("_words", F.lit(1)).withColumn("ROW", F.lit(2))
    kept = keep_good(rows)
    assert kept.columns == rows.columns
    found = kept.collect()
    assert {r.doc_id for r in found} == set(range(20)) and {r.figures for r in found} == {"mine"}


def test_empty_table(spark):
    assert keep_good(documents(spark, [])).count() == 0
