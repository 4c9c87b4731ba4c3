import random

from landfall.llm import contamination


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_finds_exactly_the_contained_items(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(k, text(rng.choice([3, 5, 6, 12, 30, 70]))) for k in range(40)] + [(7, None), (None, text(20)), (41, " ")]
    docs = []
    for k in range(150):
        words = text(rng.randint(0, 300)).split()
        inside = (items[rng.randrange(40)][1]).split()
        for _ in range(rng.randrange(4)):  # some copies are damaged, about to the limit
            inside[rng.randrange(len(inside))] = "changed"
        at = rng.randint(0, len(words))
        docs.append((k, " ".join(words[:at] + inside + words[at:]) if k % 3 else " ".join(inside).upper()))
    docs += [docs[1], (200, None), (201, ""), (None, items[0][1]), (202, items[-2][1])]
    expected = {(d, i, len(shingles(b)), len(shingles(a) & shingles(b))) for d, a in docs for i, b in items
                if d is not None and shingles(b) and 100 * len(shingles(a) & shingles(b)) >= 75 * len(shingles(b))}
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS item", "3 AS hash")
    found = contamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(expected) > 60
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in found} == expected
    assert contamination.find_items(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert contamination.find_items(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0
