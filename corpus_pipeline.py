"""Turns raw documents into a training mix: filtered, deduplicated, decontaminated and shuffled.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last only filter rows and preserve the columns of
``docs``. Null text is treated as empty, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cataloom import build_session
from cataloom.llm.decontamination import drop_contaminated
from cataloom.llm.exact_dedup import drop_exact_duplicates
from cataloom.llm.mixing import mix_sources
from cataloom.llm.queries import quality_model, read_table
from cataloom.llm.simhash import drop_near_duplicates
from cataloom.plans.staging import release_staged, stage_result, staging_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Rows are scored independently, regardless of ID, so duplicates are all kept or all dropped.
    """
    return quality_model(spark, sf_dir).keep_good(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after whitespace normalization.

    The row with the smallest ID is kept, with nulls ordered last. Identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates.

    All rows with the component's smallest ID are kept. Rows with a null ID are kept only if the
    component has no non-null ID.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its own text, even with null or duplicate IDs. Rows are not deduplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that no source dominates, then shuffle them.

    Null IDs and sources are treated as ordinary values, and duplicate rows are sampled identically.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage_fn in filter_stages:
        previous_docs = docs
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        release_staged(previous_docs)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the training mix, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    with staging_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
