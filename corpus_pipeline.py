"""Turns a folder of raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept, as a table written to shared
storage, so a failed run loses one stage at most:

1. text that a model of trusted documents predicts badly is rejected,
2. lines that many documents share stay in one of them,
3. of near copies one document stays,
4. documents that hold benchmark items are removed,
5. the rest is packed into sequences of 4096 token ids.

``python corpus_pipeline.py FOLDER OUTPUT`` runs it and stores the packing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.common import read_table, saved
from clickpulse.llm.contamination import drop_leaks
from clickpulse.llm.fingerprints import drop_near_duplicates
from clickpulse.llm.jobs import default_vocabulary
from clickpulse.llm.language_model import drop_low_quality
from clickpulse.llm.lines import drop_common_lines
from clickpulse.llm.packing import pack_documents
from clickpulse.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_common_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def unseen_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, default_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_text),
    ("lines", own_lines),
    ("near copies", one_of_each),
    ("benchmark", unseen_tests),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder; returns the place of each piece in its sequence."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
