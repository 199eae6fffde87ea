"""Integration tests for the queries and the pipeline, using the sample corpus."""

import os
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hourbook.llm import queries
from hourbook.sources.scratch import materialize, get_scratch_dir
from tests.llm.corpus import counted, documents, edge_case_documents
from tests.support import assert_rows

SQL_FILES = sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda file: file.stem)
def test_query_matches_reference_sql(spark, sample_folder, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.register(name, sample(sample_folder, name))
    expected = connection.sql(statement.read_text())
    result_df = getattr(queries, statement.stem)(spark, sample_folder)
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows(result_df, expected_rows)


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    labels = sample(data_root / "sf0.1", "labels").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    scores = queries.toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    confusion_matrix = counted(
        (held_out[row.doc_id], row.predicted)
        for row in scores
        if row.doc_id in held_out
    )
    assert confusion_matrix.total() == len(held_out)
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_each_stage_takes_effect_with_edge_case_rows(spark, sample_folder):
    toxic_by_id = {
        row["doc_id"]: row["toxic"]
        for row in sample(sample_folder, "labels").to_pylist()
    }
    toxic_text = next(
        row["text"]
        for row in sample(sample_folder, "documents").to_pylist()
        if toxic_by_id.get(row["doc_id"]) and row["lang"] == "en"
    )
    clean_text = " ".join(f"the word{i} of" for i in range(40))
    # The email address is synthetic.
    pii_text = "write to someone@example.com"
    texts = [
        toxic_text,
        clean_text,
        clean_text + " too",
        sample(sample_folder, "benchmark")["text"][0].as_py(),
        pii_text,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), *edge_case_documents(10, clean_text)]
    )
    input_dtypes, ids_after_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        if name == "tokenization":
            assert docs_df.where("doc_id = 4").first().text != pii_text
        docs_df = materialize(stage(spark, docs_df, sample_folder))
        ids_after_stage.append(
            sorted(row.doc_id for row in docs_df.where("doc_id < 10").collect())
        )
    assert ids_after_stage == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4], [1, 4]]
    assert docs_df.where("n_tokens = 0").count() == 4


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_leaves_no_text_column_in_scratch_tables(
    spark, data_root, tmp_path, rows
):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            sample(data_root / "sf0.001", name)[:rows], tmp_path / f"{name}.parquet"
        )
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    existing_tables = set(os.listdir(scratch_dir))
    assert (
        0.6 * rows <= corpus_pipeline.run(spark, str(tmp_path)).count() <= 0.95 * rows
    )
    for name in set(os.listdir(scratch_dir)) - existing_tables:
        assert "text" not in spark.read.parquet(f"{scratch_dir}/{name}").columns
