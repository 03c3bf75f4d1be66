"""Small documents made up for the tests of the text operators."""

import random

ODD = "doc_id long, text string, lang string, kept string, hash string, row string"


def prose(seed: int, n_words: int) -> str:
    """Random words in sentences; equal seeds give equal texts."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "an", "su"]) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", "", ","]) for _ in range(n_words))


def odd_documents(spark):
    """Nulls, empty, long and repeated texts, repeated and missing ids, and columns with names that clash."""
    texts = [None, "", " \n\t", "eins", prose(1, 40), prose(1, 40), prose(2, 60) + "\n" + prose(3, 30), "é🙂 " * 30, prose(4, 9000), "%$# " * 50]
    rows = [(i, t, "xx", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(1, 40), None, None, None, None), (None, None, None, None, None, None)], ODD)
