"""Small tables of made-up texts with the odd rows that every text operator must take."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, score string, spans string"


def odd_rows(seed=5, n=200):
    """Random texts, edited and embedded copies, repeated rows, null ids and texts, empty and one long text."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        letters = rng.choice(["ab", "abcdefghijklmnopqrstuvwxyz", "a", "XYzé"])
        own = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(0, 110))]
        if texts and rng.random() < 0.6:
            old = rng.choice(texts).split()
            if rng.random() < 0.5:
                own = [w if rng.random() > 0.02 else "new" for w in old]
            else:
                k = rng.randrange(len(old) + 1)
                own = own[:30] + old[k:k + 80] + own[30:45]
        texts.append(rng.choice([" ", "\n", " \t "]).join(own))
    rows = [(i + 10, t) for i, t in enumerate(texts)]
    rows += [(None, None), (1, ""), (2, "  \n "), (15, texts[5]), (15, texts[5]), (None, texts[9]),
             (3, "long " * 30_000), (4, "0 a 1 " * 4_000)]
    return rows


def odd_docs(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(5)
