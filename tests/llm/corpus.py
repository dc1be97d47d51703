"""Small made-up corpora with odd rows, and plain-Python readings of their texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "ba de ki lo mu né or ste".split() for b in "ra ti no ß va se".split()]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def prose(rng: random.Random, n: int, per_line: int = 12) -> str:
    made = [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n)]
    return "\n".join(" ".join(made[i:i + per_line]) for i in range(0, n, per_line))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Prose with exact and near copies, shared lines, nulls, and white space of all kinds."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(n)]
    shared = "\tShared NOTICE at the foot of many pages É "
    made = []
    for i, text in enumerate(texts):
        if i % 5 == 0:
            text = f"{text}\n{shared.upper() if i % 2 else shared}\nown end {i}"
        if i % 7 == 0:
            text = texts[0]
        if i % 11 == 0:
            text = text.replace(" ", " \r\x0b ", 3)
        made.append((i * 3 + 1, text, "en", f"s{i % 4}" if i % 9 else "s0", len(text)))
    made += [
        (100000, None, None, None, None), (100001, "", "en", "s1", 0), (100002, " \n\t\n ", None, "é", 5),
        (100003, "one", "en", None, 3), (100004, " ".join(["again"] * 40), "en", "s2", 239),
        (100005, "\n".join([prose(rng, 15, 15)] * 4), "en", "s2", None),
        (100006, prose(rng, 6000), "en", "s3", None), (-5, texts[3] + " \x1f", "en", "s3", 1),
    ]
    return made


def table(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def written(spark: SparkSession, data: list[tuple], folder) -> str:
    """The rows as a table folder, for functions that read one."""
    table(spark, data).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
