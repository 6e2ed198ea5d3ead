"""Small corpora for the tests. All texts are made up from random words."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(seed: int = 0, size: int = 120) -> list[tuple]:
    """Rows of documents with shared passages, exact and near copies, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñß한") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [say(n) for n in (50, 51, 80, 49, 120)]
    texts: list[str | None] = [None, "", "   \n\t ", "one", "x" * 5000, " ".join(["same"] * 200), " ".join(say(9000)),
                               " lead" + " and trail ", "a b c\x1cd"]
    while len(texts) < size:
        kind = rng.randrange(6)
        if kind == 0 and len(texts) > 20:
            texts.append(rng.choice(texts))
        elif kind == 1 and len(texts) > 20:
            near = words(rng.choice(texts))
            if near:
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        else:
            own = say(rng.randrange(1, 200))
            if kind > 3:
                at = rng.randrange(len(own))
                own[at:at] = rng.choice(passages)
            texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  ", ".\n"]) for w in own))
    ids = rng.sample(range(10 * size), size)
    sources = [None, "hub", "hub", "hub", "a", "é", "z"]
    return [(i, t, "xx", rng.choice(sources), len(t or "")) for i, t in zip(ids, texts)]


def frame(spark: SparkSession, rows: list[tuple], parts: int = 3) -> DataFrame:
    return spark.createDataFrame(rows, COLUMNS).repartition(parts)


def saved(spark: SparkSession, rows: list[tuple], folder) -> str:
    """The rows as the documents table of a new table folder."""
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
