"""Prepare a document corpus for training, stage by stage.

Every stage works on all documents that the one before it kept. Its result is
written as Parquet under the session's shared checkpoint folder and read again,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm.components import stored
from loglens.llm.decontamination import drop_contaminated
from loglens.llm.jaccard_join import keep_one_per_group
from loglens.llm.language_id import keep_identified
from loglens.llm.mixing import apply_mix
from loglens.llm.secrets import redact_secrets
from loglens.sources.tables import read_table

#: Languages that the mix is made for; documents in any other go.
LANGUAGES = ("de", "en", "es", "fr")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in the languages of the mix."""
    return keep_identified(docs, LANGUAGES)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials within texts."""
    return redact_secrets(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return apply_mix(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made of the ``documents`` table, with that table's columns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
