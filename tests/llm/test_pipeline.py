"""Test that each pipeline stage's changes propagate to the packed sequences."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeworks.llm import queries, tables
from tests.llm.corpus import (
    make_low_quality_text,
    make_edge_case_rows,
    make_clean_text,
    table,
)

# Synthetic email address for testing.
EMAIL_ADDRESS = "jo@mail.example.com"
CORPUS = [
    (n, make_low_quality_text(n) if n % 7 == 0 else make_clean_text(n, 80 + n % 50 * 9))
    for n in range(100, 300)
]
INJECTED_DOCS = [
    (300, CORPUS[0][1].replace(" ", "  ")),
    (301, CORPUS[1][1].lower()),
    (302, f"{make_clean_text(302, 400)} Write to {EMAIL_ADDRESS} now."),
]


def write_tables(spark, data_dir, rows):
    docs = table(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labelled_docs = docs.filter("doc_id BETWEEN 100 AND 299")
    labels_df = labelled_docs.select(
        "doc_id", (col("doc_id") % 7 != 0).cast("int").alias("quality")
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_stages_drop_expected_documents_and_preserve_schema(spark, tmp_path):
    write_tables(spark, tmp_path, CORPUS + INJECTED_DOCS + make_edge_case_rows()[:-2])
    docs = source_df = tables.read_documents(spark, str(tmp_path))
    ids_by_stage, texts = [], {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        texts = {row.doc_id: row.text for row in docs.collect()}
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            {row.doc_id for row in docs.collect()} & set(range(100, 303))
        )
    clean_ids = {doc_id for doc_id, _ in CORPUS if doc_id % 7} | {302}
    assert ids_by_stage == [
        clean_ids | {300, 301},
        clean_ids | {301},
        clean_ids,
        clean_ids,
        clean_ids,
    ]
    assert (
        EMAIL_ADDRESS not in texts[302]
        and "@" in texts[302]
        and texts[100] == CORPUS[0][1]
    )
    tokenizer = Tokenizer.from_file(
        tables.get_tokenizer_path(queries.PACKING_VOCABULARY)
    )
    packed_ids = b"".join(
        row.ids for row in docs.filter("doc_id = 302").orderBy("start").collect()
    )
    assert np.frombuffer(packed_ids, "<u4").tolist() == [
        *tokenizer.encode(texts[302]).ids,
        2,
    ]


@pytest.mark.parametrize("rows, pieces", [([], 0), ([(None, None)] * 3, 1)])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows, pieces):
    write_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces
