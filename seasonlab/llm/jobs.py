"""The corpus operations over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlab.llm.byte_model import score_texts
from seasonlab.llm.exact_dedup import exact_duplicates
from seasonlab.llm.language import fit_languages, label_languages
from seasonlab.llm.licenses import labels_of, mark_licenses
from seasonlab.llm.line_dedup import drop_repeated_lines
from seasonlab.llm.mixing import mix_sources
from seasonlab.llm.near_dedup import near_duplicates
from seasonlab.llm.packing import Vocabulary, pack_documents
from seasonlab.llm.personal_data import KINDS, joined_spans, mark_personal_data


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(path: str | None = None) -> Vocabulary:
    """A byte-level vocabulary file; by default the one in the folder TOKENIZER_DIR.
    The file of the same name that ends in .json holds its added tokens."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        added = json.load(tokenizer)["added_tokens"]
        return Vocabulary(ranks.read(), tuple((token["content"], token["id"]) for token in added))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order and number of times in which to show the documents of all sources."""
    return mix_sources(documents(spark, tables_dir))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(documents(spark, tables_dir))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near duplicates it belongs to."""
    return near_duplicates(documents(spark, tables_dir))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), vocabulary())


def mark_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
        F.size("language.spans").alias("n_spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = mark_personal_data(documents(spark, tables_dir)).select("doc_id", "personal")
    count = lambda kind: F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    general = F.filter("personal", lambda x: x["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(joined_spans(general), 256).alias("base_sha256"),
                        joined_spans(F.col("personal")).alias("spans"))


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with at least four others."""
    return drop_repeated_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document's text, learned from nine tenths of the documents."""
    return score_texts(documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = mark_licenses(documents(spark, tables_dir)).select("doc_id", "licenses.*")
    names = F.filter("matches", lambda m: m["kind"] == "name")
    starts = F.transform(names, lambda m: m["start"])
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels_of(names).alias("base_labels"), labels_of(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
