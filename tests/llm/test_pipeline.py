"""End-to-end tests of the five pipeline stages on sample data, edge-case rows and empty tables."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from draftlens.llm.__main__ import main
from draftlens.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_packing import expected_segments, extract_packed_segments
from tests.support import make_arrow_table, rows, get_sample_dir


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    sample_docs = {doc["doc_id"]: doc for doc in read_sample_rows("documents")}
    toxic_text = next(
        sample_docs[label["doc_id"]]["text"]
        for label in read_sample_rows("labels")
        if label["toxic"] and sample_docs[label["doc_id"]]["lang"] == "en"
    )
    clean_docs = [
        (100 + seed, generate_text(200, seed), "en", "abc"[seed % 3])
        for seed in range(90)
    ]
    benchmark_text = read_sample_rows("benchmark")[0]["text"]
    injected_docs = [
        (50, toxic_text),
        (200, f"{clean_docs[0][1]} again"),
        (51, f"{generate_text(99, 99)} {benchmark_text}"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + clean_docs + injected_docs)
    columns = docs_df.columns
    stage_rows = [Counter(rows(docs_df, "doc_id", "text"))]

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, get_sample_dir("sf0.01")).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns
        stage_rows.append(Counter(rows(docs_df, "doc_id", "text")))

    dropped_ids = [
        [doc_id for doc_id, _ in (before - after).elements()]
        for before, after in zip(stage_rows, stage_rows[1:4])
    ]
    assert [sorted(ids) for ids in dropped_ids] == [[50], [9, 10, 200], [51]]
    assert set(stage_rows[4]) <= set(stage_rows[3]) and max(stage_rows[4].values()) == 3
    sequences = pack_stage(spark, docs_df, get_sample_dir("sf0.01")).collect()
    assert extract_packed_segments(sequences, 2_048) == expected_segments(
        stage_rows[4].elements(), 2_048
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_query_output(spark, tmp_path):
    main(
        [
            "contamination",
            "--input",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "leaks"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "leaks")).count() == len(
        read_sample_rows("documents", "sf0.001")
    )
