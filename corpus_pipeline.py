"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), docs being what the stage before kept,
and returns a DataFrame.  All but the last return the columns of documents, whatever
further ones there are and however they are named.  Null and empty texts pass as
texts without words, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.contamination import find_contamination
from ledgerflow.llm.jobs import GOOD, tokenizer_file
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import fit_quality, labelled_sample, score_quality
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.llm.substrings import remove_repeated_passages
from ledgerflow.sources.feeds import read_table
from ledgerflow.sources.store import new_run_root


def _apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): all other columns in one, so that none clashes with an operator's own."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")] or ["doc_id"]
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_apart`` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c)
                         for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; without labels it rejects none."""
    model = fit_quality(labelled_sample(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels")))
    return _together(score_quality(_apart(docs), model, "score").filter(F.col("score") >= GOOD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat an id and its text one stays.  Rows without an id stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle=3, most=3)
    kept = docs.join(found.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns)
                            .dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    kept = remove_repeated_passages(_apart(docs), window=13)
    kept = _together(kept.filter((F.col("removal.n_removed") == 0) | (F.col("text") != "")), docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_contamination(_apart(docs), read_table(spark, data_dir, "benchmark"))
    return _together(found.filter(F.size("contamination") == 0), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 2048; an empty text is one end id."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written and read again."""
    folder = new_run_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
