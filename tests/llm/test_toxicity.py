import random

import numpy as np

from landfall.llm import toxicity


def invented_texts(count, seed):
    """Texts of made-up words; every fourth also holds words from one made-up insulting family."""
    rng = random.Random(seed)
    syllables = ["an", "the", "or", "ti", "on", "wh", "re", "ly", "ou", "en", "st", "ha"]
    texts, labels = [], []
    for k in range(count):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        labels.append(int(k % 4 == 0))
        if labels[-1]:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), "zugblop" + rng.choice(syllables))
        texts.append(" ".join(words))
    return texts, np.array(labels)


def trained(spark, texts, labels):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    return toxicity.train(docs, spark.createDataFrame([(k, int(y)) for k, y in enumerate(labels)], "doc_id int, toxic int"))


def test_held_out_accuracy_on_words_never_seen_whole(spark):
    model = trained(spark, *invented_texts(1100, 1))
    texts, labels = invented_texts(300, 2)
    assert ((model.score(texts) >= 0.5) == labels).mean() > 0.95


def test_learns_from_the_end_of_long_texts(spark):
    texts, labels = invented_texts(400, 3)
    filler = " ".join(invented_texts(1, 4)[0][0].replace("zugblop", "").split() * 60)
    long = [f"{filler[:20_000]} {text}" for text in texts]  # what makes a text toxic comes after 20,000 characters
    model = trained(spark, long, labels)
    assert ((model.score(long) >= 0.5) == labels).mean() > 0.9


def test_scores_for_odd_rows_and_without_labels(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "x")], "doc_id int, text string") \
        .selectExpr("*", "'a' AS toxicity", "1 AS toxic")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 0)], "doc_id int, toxic int")
    model = toxicity.train(df, labels)
    scores = [r.toxicity for r in toxicity.score_toxicity(df, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(df.limit(0), toxicity.train(df.limit(0), labels.limit(0))).count() == 0
