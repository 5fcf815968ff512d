"""From raw documents to packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_PATH

`DATA_DIR` contains `documents`, `labels` and `benchmark`. Each stage reads the full output of the
previous stage and is written as Parquet to shared storage, so losing an executor recomputes at most
one stage. All stages except the last preserve their input columns. Rows with a null `doc_id` are
dropped, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.corpus import read_table
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.jaccard import SimilarityConfig, drop_near_duplicates
from doorstep.llm.quality import keep_selected
from doorstep.llm.reports import build_packing_plan
from doorstep.llm.secret_scan import redact_secrets
from doorstep.llm.steps import save_result, working_tables
from doorstep.session import create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by importance resampling: low-quality, toxic or without words."""
    return keep_selected(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied examples. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a sequence."""
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables() as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return save_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_path", help="a new folder for the packed pieces")
    given = parser.parse_args()
    run(create_session(), given.data_dir).write.parquet(given.output_path)
