import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with copies, edits, shared and repeated passages, and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(70)
    texts = [text(rng.randint(1, 150)) for _ in range(40)]
    for i in range(25):
        edited = texts[i % 6].split(" ")
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [f"{text(i)} {passage} {text(9 - i)}" for i in range(10)] + [f"{text(5)} {passage}\n{passage}"]
    texts += [None, "", " \n\t", "one", "one", "two Words", "TWO words", "x" * 450, "x" * 199, "ab" * 150, texts[0], None]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (5, "another text with a known id", "clash"), (None, texts[1], "clash"), (None, None, None)]
    # further columns named like results
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)


