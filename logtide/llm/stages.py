"""Stages of a corpus pipeline: (spark, docs, data_dir) to the documents kept.

Every stage works on all documents it is given and returns the columns it was
given, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import mixing, neardup, pieces, pii, quality
from logtide.llm.store import stored


#: Most document ids that are broadcast.
BROADCAST_IDS = 2_000_000


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.filter_documents(docs, "v2")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Of a row that occurs several times, one stays.
    """
    groups = stored(neardup.near_duplicates(docs), "near-duplicate-groups")
    extra = groups.where("not kept").select("doc_id").distinct()
    if extra.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:  # then no text is shuffled
        extra = F.broadcast(extra)
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    again = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(again, "doc_id", "left_semi").select(docs.columns).distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    plan = stored(mixing.source_plan(stored(mixing.document_sizes(docs), "document-sizes")), "mix-plan")
    return mixing.with_copies(docs, plan).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document: doc_id, n_pieces, ids, restored.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return pieces.sample_and_restore(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
