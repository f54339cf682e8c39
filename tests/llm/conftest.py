import random

import pytest

WORDS = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel", "india", "juliet",
         "kilo", "lima", "mike", "november", "oscar", "papa", "quebec", "romeo", "sierra", "tango"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeated lines, and odd ones."""
    r = random.Random(5)

    def line(n):
        return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n)) + "."

    base = ["\n".join(line(r.randrange(3, 40)) for _ in range(r.randrange(1, 8))) for _ in range(40)]
    shared = line(60)
    near = [t.replace(" ", " changed ", 1) for t in base[:8]]
    return base + base[:10] + near + [shared + "\n" + line(12) for _ in range(5)] + [
        None, "", " \n\t ", "word", "é ß Ü 中文 😀", "same line of five words\n" * 30, line(9000), "a" * 5000, "42 !!"]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [(i, t, "x" if i % 2 else None, i % 3, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, shard string")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
