import random

from rows import ODD_TEXTS, documents, prose
from tickflow.llm.decontamination import ItemIndex, drop_contaminated, find_passages, fingerprints


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_finds_planted_passages_and_leaves_others(spark):
    items = [(k, prose(1000 + k, 12 + 3 * k)) for k in range(12)]
    changed = items[11][1].split()
    changed[-2] = "other"  # two of its 41 shingles
    texts = ODD_TEXTS + [
        f"{prose(1, 300)} {items[3][1]} {prose(2, 300)}",
        f"{prose(3, 80)}\n\n\"{items[5][1].upper()}!\" {prose(4, 5)} {items[6][1]}",
        f"{prose(5, 80)} {' '.join(changed)} {prose(6, 80)}",
        items[0][1],
        prose(7, 900),
        f"{prose(8, 50)} {' '.join(items[9][1].split()[:15])} {prose(9, 50)}",  # less than half of an item
    ]
    odd = [(90, None), (91, ""), (92, "too short"), (None, items[1][1])]
    at = len(ODD_TEXTS)
    found = {(r.doc_id, r.item_id) for r in find_passages(documents(spark, texts), benchmark(spark, items + odd)).collect()}
    assert found == {(at, 3), (at + 1, 5), (at + 1, 6), (at + 2, 11), (at + 3, 0)}
    kept = drop_contaminated(documents(spark, texts), benchmark(spark, items + odd))
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {at, at + 1, at + 2, at + 3}


def test_index_lists_every_fingerprint_within_the_radius():
    index = ItemIndex([(k, prose(k, 20)) for k in range(300)])
    rng = random.Random(4)
    for item in range(0, 300, 20):
        changed = index.prints[item].copy()
        for bit in rng.sample(range(128), 31):
            changed[bit // 16] ^= 1 << bit % 16
        assert item in index.within_radius(changed)


def test_passes_and_empty_tables(spark, monkeypatch):
    items = [(k, prose(1000 + k, 20)) for k in range(9)]
    texts = [f"{prose(k, 30)} {text}" for k, text in items]
    monkeypatch.setattr("tickflow.llm.decontamination.ITEMS_PER_PASS", 2)
    found = find_passages(documents(spark, texts), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(9)}
    assert find_passages(documents(spark, []), benchmark(spark, items)).count() == 0
    assert drop_contaminated(documents(spark, texts), benchmark(spark, [])).count() == 9
