"""Small document tables made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, source string, size string, key string, kept int"


def documents(spark, rows):
    """Documents with extra columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, s, "x", "y", 7) for i, t, s in rows], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


ODD = [
    (1, "Same Text", "a"), (2, "same text", "a"), (2, "same text", "a"), (None, "SAME TEXT", None),
    (3, None, "b"), (4, "", "b"), (5, "É", "b"), (6, "é", "b"), (7, "x" * 9000, "c"), (8, "x" * 8999 + "y", "c"), (9, "X" * 9000, "c"),
]
