"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns the documents it keeps; the last one returns token ids. Stages are written to
Parquet and read again, so each starts from a table whose size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.bpe import encode_documents, load_ranks
from platewise.llm.exact_dedup import drop_copies
from platewise.llm.mixing import mix_documents
from platewise.llm.near_dedup import drop_similar
from platewise.llm.quality import clean_documents
from platewise.llm.storage import stored
from platewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents of a source share, and documents that fail the rules."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return drop_similar(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources have their target weights."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return encode_documents(docs, load_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near-duplicate join", near_copies),
    ("source mix", source_mix),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
