"""Small corpora that the tests of the corpus operators share. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

#: An id, a text, and columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, text_key string, score double, component string, list int, start long, row string"


def words(seed: int, n: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choice("abcdefghijklmnop") for _ in range(random_.randint(2, 9))) for _ in range(n)]


def twins() -> list[str]:
    """Two different words of 1,024 letters that agree in every polynomial hash modulo a power of two."""
    order = [bin(i).count("1") % 2 for i in range(1024)]
    return ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]


def texts() -> list[tuple[int | None, str | None]]:
    """Exact and near copies, shared passages, repeated rows, and null, empty, odd and long texts."""
    base, passage = words(1, 120), words(2, 80)
    near = base[:60] + ["changed"] + base[61:]
    half = base[:60] + words(3, 60)
    long = words(4, 30_000)
    return [
        (5, " ".join(base)), (3, " ".join(base)), (9, " ".join(near)), (11, " ".join(half)),
        (20, " ".join(words(5, 40) + passage + words(6, 40))), (21, "\n".join(words(7, 10) + passage) + "\n"), (22, " ".join(passage)),
        (30, None), (31, ""), (32, " \t\n "), (33, "One"), (34, "one"), (35, "ÀÉ ü 漢字 🙂 é"),
        (40, " ".join(long)), (41, "x" * 5000), (42, "na " * 700),
        (50, "again and again and again we see the same few words here"), (50, "again and again and again we see the same few words here"),
        *((60 + i, " ".join([*words(9, 12), word, *words(9, 12)])) for i, word in enumerate(twins())),
        (None, " ".join(words(8, 30))), (None, " ".join(base)), (51, "AGAIN and again and again we see the same few words here"),
    ]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]] | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "k", 0.5, "c", 1, 2, "r") for i, t in rows], SCHEMA).repartition(3)
