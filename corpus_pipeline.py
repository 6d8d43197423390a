"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.
Every stage except the last preserves its input columns. See each operator for its handling of nulls and
duplicates. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import jaccard, jobs, lines, mixing, quality
from waymark.llm.frames import freeing_shuffles, read
from waymark.runtime import scratch_path
from waymark.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, jobs.quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines, drop boilerplate-only documents and update ``n_chars``.

    Revisions of the same text are left intact so that the next stage can detect and deduplicate them.
    """
    cleaned_df = lines.drop_boilerplate(docs, drop_emptied=True, spare_revisions=True)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their ID."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, treating each copy of a document independently."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


@freeing_shuffles()
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet to a new subdirectory, which the next stage reads."""
    output_dir = output_dir or scratch_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder that receives one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
