import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df, replace_random_words, prose

FOOTER = "ka lo mi su ven"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: prose with a footer, duplicates (IDs 100+), low-quality text (200+) and edge cases."""
    rng = random.Random(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 200) for _ in range(60)]
    rows = [
        (index, f"{text}\n{FOOTER}", "abc"[index % 3])
        for index, text in enumerate(texts)
    ]
    rows += [(100, texts[0], "b"), (101, replace_random_words(rng, texts[1], 2), "c")]
    rows += [
        (200 + index, "!! ".join(prose(rng, 80).upper().split()), "a")
        for index in range(20)
    ]
    rows += [
        rows[2],
        (None, prose(rng, 100), None),
        (60, prose(rng, 5000), "a"),
        (300, None, None),
        (301, "", "a"),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 200)) for doc_id in (*range(40), *range(200, 215))]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir, tmp_path):
    manifest_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    filtered_df, cleaned_df, deduped_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(
        stage_df.dtypes == input_df.dtypes
        for stage_df in (filtered_df, cleaned_df, deduped_df, mixed_df)
    )

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))

    assert set(count_ids(filtered_df)) - {300, 301} == {None, *range(61), 100, 101}
    assert count_ids(cleaned_df) == count_ids(filtered_df)
    assert cleaned_df.filter(
        F.col("text").endswith("\n" + FOOTER) | (F.length("text") != F.col("n_chars"))
    ).isEmpty()
    assert count_ids(deduped_df) == Counter(set(count_ids(cleaned_df)) - {100, 101})
    assert (
        set(count_ids(mixed_df)) < set(count_ids(deduped_df))
        and 1 < max(count_ids(mixed_df).values()) <= 3
    )
    assert count_ids(manifest_df.filter("piece = 0")) == count_ids(mixed_df)


@pytest.mark.parametrize("n_edits", [0, 2])
def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark, data_dir, n_edits):
    rng = random.Random(17)
    article = "\n".join(prose(rng, 40) for _ in range(8))
    unique_texts = [prose(rng, 100) for _ in range(60)]
    texts = [
        *unique_texts,
        article,
        *(replace_random_words(rng, article, n_edits) for _ in range(29)),
    ]
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(
        spark, create_documents_df(spark, enumerate(texts)), data_dir
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, data_dir)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate([*unique_texts, article])
    )


def test_strips_shared_template_without_dropping_pages(spark, data_dir):
    rng = random.Random(19)
    template = "\n".join(prose(rng, 10) for _ in range(20))
    bodies = [prose(rng, 20) for _ in range(200)]
    docs_df = create_documents_df(
        spark, [(index, f"{template}\n{text}") for index, text in enumerate(bodies)]
    )
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(spark, docs_df, data_dir)
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, data_dir)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(enumerate(bodies))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_empty_output_for_empty_input(spark, data_dir, tmp_path, stage):
    spark.read.parquet(f"{data_dir}/documents.parquet").limit(0).write.parquet(
        f"{tmp_path}/in"
    )
    stage(spark, spark.read.parquet(f"{tmp_path}/in"), data_dir).write.parquet(
        f"{tmp_path}/out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 0
