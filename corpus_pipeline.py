"""Prepare a corpus for training: filter, deduplicate, mix and tokenise documents.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of the documents table. :func:`run` writes each stage's
result to the shared folder and gives what it reads back to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cluster_anomaly.llm import mixing, pieces, repeated_text, simhash, toxicity
from cluster_anomaly.llm.tables import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the lexicon finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_from_corpus(spark, docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return simhash.keep_one_per_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once."""
    return repeated_text.remove_repeats(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until well-written and rough text have their target shares."""
    return mixing.repeat_to_targets(docs, mixing.quality_domains(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every document into token ids."""
    return pieces.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_to_targets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
