"""End-to-end tests for the corpus pipeline, with synthetic cases injected into the sample documents."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from basketlens.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    read_sample_rows,
    read_sample_texts,
    with_colliding_columns,
)


def make_data_dir(rows, data_dir, target_dir):
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    schema = pq.read_schema(f"{data_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), target_dir / "documents.parquet")
    return str(target_dir)


def test_each_stage_drops_its_target_and_keeps_clean_document(
    spark, data_dir, tmp_path, monkeypatch
):
    texts = read_sample_texts(data_dir)
    quality_words = " ".join(
        texts[row["doc_id"]]
        for row in read_sample_rows(data_dir, "labels")
        if row["quality"]
    ).split()[::-1]
    benchmark_text = max(
        (row["text"] for row in read_sample_rows(data_dir, "benchmark")), key=len
    )
    # Synthetic documents from reordered high-quality text: clean, low quality, exact duplicate, near duplicate, contaminated.
    injected_docs = {
        9001: " ".join(quality_words[:300]),
        9002: "!! ".join(quality_words[300:600]).upper(),
        9003: " ".join(quality_words[:300]),
        9004: "  ".join(quality_words[:300]),
        9005: " ".join([*quality_words[600:700], *benchmark_text.split()]),
    }
    extra_rows = [
        *injected_docs.items(),
        *((doc_id and 8000 + doc_id, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    rows = read_sample_rows(data_dir, "documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in extra_rows
    ]
    stage_outputs = []

    def spy_on_stage(stage):
        def run(spark, docs_df, sf_dir):
            docs_df = with_colliding_columns(docs_df)
            filtered_df = materialize(stage(spark, docs_df, sf_dir))
            assert filtered_df.dtypes == docs_df.dtypes
            stage_outputs.append(collect_by_doc_id(filtered_df, "text", "n_chars"))
            return filtered_df

        return run

    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *((name, spy_on_stage(stage)) for name, stage in filter_stages),
            packing_stage,
        ],
    )
    packed_df = corpus_pipeline.run(spark, make_data_dir(rows, data_dir, tmp_path))

    remaining_ids = [
        sorted(injected_docs.keys() & stage_output.keys())
        for stage_output in stage_outputs
    ]
    assert remaining_ids == [
        [9001, 9003, 9004, 9005],
        [9001, 9004, 9005],
        [9001, 9005],
        [9001],
    ]
    assert all(
        n_chars == (None if text is None else len(text))
        for text, n_chars in stage_outputs[-1].values()
    )
    assert len(stage_outputs[-1]) > 0.7 * len(texts)
    assert collect_by_doc_id(packed_df.filter("piece = 0"), "start") == dict.fromkeys(
        stage_outputs[-1], 0
    )


def test_empty_input_produces_empty_output(spark, data_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_dir([], data_dir, tmp_path)).collect()
        == []
    )
