"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables. Its result is written before the next stage reads it, so
that a stage can be run again by itself. Documents may have nulls in any column,
empty texts and repeated rows; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlab.llm.exact_dedup import exact_duplicates
from seasonlab.llm.jobs import documents, vocabulary
from seasonlab.llm.language import fit_languages, label_languages
from seasonlab.llm.mixing import mixed_documents
from seasonlab.llm.near_dedup import near_duplicates
from seasonlab.llm.packing import pack_in_order
from seasonlab.llm.rows import keep_rows
from seasonlab.session import new_work_dir


# Documents stay if at least this share of their letters is in scripts that the
# languages of the corpus use.
KNOWN_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that may be in one of the languages of the corpus, which are those
    that its documents name. Texts in other scripts or without letters go; a
    document that doesn't name its language gets the one that was found."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    kept = label_languages(rows, fit_languages(docs)).where(F.col("language.known") >= KNOWN_SHARE)
    found = F.coalesce("row.lang", "language.lang").alias("lang")
    return kept.select(*[found if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_rows(docs, near_duplicates(docs).where("kept"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of training, those of small sources up to twice."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens, which keep
    the order of mixing."""
    return pack_in_order(docs, vocabulary())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, with a written table after each but the last."""
    docs, folder = documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
