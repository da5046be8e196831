import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents
from tickflow.llm.spelling_variants import count_words, find_variants, group_variants, near_pairs


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _grouped(counts: dict[str, int], times: int) -> set[tuple]:
    """Compares all words with each other."""
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(1)
    for letters, longest, n in (("ab", 7, 200), ("abé", 6, 300), ("abcdefgh", 5, 400)):
        words = {"".join(rng.choices(letters, k=rng.randrange(1, longest + 1))) for _ in range(n)}
        counts = {word: rng.choice([1, 1, 2, 5, 5, 9, 30, 200, 5000]) for word in words}
        vocabulary = spark.createDataFrame(list(counts.items()), "word string, n bigint")
        pairs = near_pairs(vocabulary).collect()
        assert Counter((r.word, r.near, r.near_n) for r in pairs) == Counter((a, b, counts[b]) for a in words for b in words if _near(a, b))
        assert {tuple(r) for r in group_variants(vocabulary, times=2).collect()} == _grouped(counts, 2)


def test_words_of_odd_documents(spark):
    texts = ODD_TEXTS * 2 + ["Colour colour COLOUR, colours_colour7colour", "ÀÉÎÕÜß×÷", "x" * 100_000]
    expected: Counter = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 6)
    found = count_words(documents(spark, texts).withColumn("word", F.lit(1)).withColumn("n", F.lit(1)))
    assert {r.word: r.n for r in found.collect()} == expected


def test_variants_lead_to_the_common_form(spark):
    # made-up misspellings
    texts = ["separate " * 250 + "seperate " * 50 + "seperat " * 10 + "seperates " * 5 + "unlike " * 5 + "rare"]
    rows = {r.word: r for r in find_variants(documents(spark, texts)).collect()}
    assert set(rows) == {"separate", "seperate", "seperat", "seperates", "unlike"}
    assert (rows["seperat"].form, rows["seperat"].root, rows["seperat"].form_n) == ("seperate", "separate", 50)
    assert (rows["separate"].form, rows["separate"].root, rows["separate"].n_near) == (None, "separate", 1)
    assert rows["seperate"].n_near == 3 and rows["unlike"].n_near == 0


def test_very_long_words_and_an_empty_table(spark):
    long = "ab" * 20_000
    vocabulary = spark.createDataFrame([(long, 50), (long[:-1], 5), (long + "c", 3)], "word string, n bigint")
    assert {(r.n, r.form_n, r.n_near) for r in group_variants(vocabulary).collect()} == {(50, None, 2), (5, 50, 1), (3, 50, 1)}
    assert find_variants(documents(spark, [])).count() == 0
