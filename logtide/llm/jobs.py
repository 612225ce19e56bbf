"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import chat, infill, language, mixing, neardup, negatives, pieces, pii, quality, search, sharding, tokenfiles
from logtide.llm.store import stored
from logtide.session import new_run_dir
from logtide.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document into binary files and describe each from the files."""
    folder = f"{new_run_dir(spark, 'token-files')}/files"
    files = stored(tokenfiles.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json")), "token-manifest")
    return tokenfiles.read_token_index(spark, folder, files)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and failed rules of every document, and the verdict of the current policy."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"),
        (quality.passes("base") & quality.passes("v2")).alias("kept"), "failed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    sizes = stored(mixing.document_sizes(read_table(spark, data_dir, "documents")), "document-sizes")
    mixed = mixing.with_copies(sizes, stored(mixing.source_plan(sizes), "mix-plan"))
    return mixed.select("doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of two folds in three."""
    docs = read_table(spark, data_dir, "documents")
    found = language.predict_language(docs, docs.where(~language.held_out()))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near-equal bytes; equal texts stay together."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors closest to every hundredth vector by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), search.whole_numbers(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, F.col("id") % 100 == 0, k=10)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, decoded again as a check."""
    return pieces.sample_and_restore(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings(vec_id, label, embedding)``."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), "label", search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write ``turns(conv_id, turn, role, text)`` in the chat template and describe each conversation as read back."""
    found = chat.read_conversations(stored(chat.format_reply_trees(stored(chat.chains(turns), "messages")), "conversations"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, with digests of the example and of the text restored from it."""
    found = infill.restore_texts(infill.infill_examples(read_table(spark, data_dir, "documents")))
    return found.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
