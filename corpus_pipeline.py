"""Prepare a text corpus for training: the stages in order, each over what the last one kept.

``run(spark, data_dir)`` applies the stages to the documents table.  Each stage
reads the documents that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import stages
from logtide.llm.store import stored
from logtide.sources.tables import read_table

STAGES = [
    ("quality rules", stages.keep_good_text),
    ("near duplicates", stages.keep_one_of_each_group),
    ("personal data", stages.mask_personal_data),
    ("mix sources", stages.mix_sources),
    ("encode pieces", stages.encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the last result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
