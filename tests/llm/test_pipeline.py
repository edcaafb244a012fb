"""End-to-end tests for the five-stage corpus pipeline."""

import corpus_pipeline
from tallyloom.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import get_sample_dir, collect_tuples


def test_filter_stages_reduce_corpus_and_preserve_schema(spark, data_dir):
    edge_case_docs = documents(
        spark, [(i and i + 10_000, text) for i, text in make_edge_case_rows()]
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet").unionByName(edge_case_docs)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        before, after = (
            collect_tuples(df.select("doc_id", "text")) for df in (docs, filtered_docs)
        )
        sizes = [sum(len(text or "") for _, text in rows) for rows in (before, after)]
        assert (
            filtered_docs.dtypes == docs.dtypes
            and dict(after).keys() <= dict(before).keys()
        )
        assert 0.3 * sizes[0] < sizes[1] < sizes[0]
        docs = filtered_docs
    assert {piece.doc_id for piece in pack(spark, docs, data_dir).collect()} == set(
        dict(after)
    )


def test_run_returns_all_pieces_of_each_document(spark):
    pieces_by_doc = (
        corpus_pipeline.run(spark, get_sample_dir("sf0.001"))
        .toPandas()
        .groupby("doc_id")
    )
    assert (
        len(pieces_by_doc) > 30
        and (pieces_by_doc.length.sum() == pieces_by_doc.doc_tokens.max()).all()
    )
