"""Runnable jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``benchmark`` and ``labels`` as Parquet tables.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.contamination import find_contamination
from ledgerflow.llm.fill_middle import fill_in_middle, restored_text
from ledgerflow.llm.language import fit_language, identify_language
from ledgerflow.llm.licenses import find_licenses
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import fit_quality, labelled_sample, score_quality
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.llm.source_audit import audit_sources
from ledgerflow.llm.substrings import remove_repeated_passages
from ledgerflow.llm.suffix_tree import score_texts
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.sources.feeds import read_table
from ledgerflow.sources.store import new_run_root

#: Probability of good quality from which a document is kept.
GOOD = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file; every machine needs it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_crc() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, score, start_word, end_word): benchmark items found in documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("contamination").alias("found")).select("doc_id", "found.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; held-out ones taught nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return score_quality(docs, model, "score").select(
        "doc_id", (_id_crc() % 5 == 0).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups of all documents."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, most=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): documents without passages of earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_words = F.trim(F.regexp_replace("text", r"[\x09-\x0D\x20]+", " "))
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "removal.n_words", "removal.n_removed",
        F.sha2(kept_words.cast("binary"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, license, containment, start_word): license notices found in documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (find_licenses(docs).select("doc_id", F.explode("licenses").alias("found"))
            .select("doc_id", "found.*"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32), read back from files of packed token ids."""
    folder = new_run_root(spark, "token-files")
    files = write_token_files(read_table(spark, data_dir, "documents"),
                              tokenizer_file("byte_bpe_50k.json"), folder, end_id=0)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document; held-out ones taught nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_crc() % 4 == 2
    model = fit_language(docs.filter(~held_out).select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form, sizes and hashes of each document's fill-in-the-middle example."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    def sha(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)
    example = F.col("example")
    return fill_in_middle(docs).select(
        "doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
        sha(example["output"]).alias("output_sha256"), sha(restored_text(example)).alias("restored_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every text by the suffix tree and by word frequencies alone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _id_crc() % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "likelihood.*")
