"""Tests that the corpus pipeline applies every stage and retains clean documents. All texts and secrets are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from meterhouse.llm.packing import ID_TYPE
from meterhouse.llm.tokenization import load_tokenizer
from meterhouse.sources.frames import create_small_df
from tests.llm.corpus import make_numbered_documents, prose

BENCHMARK_ITEM = prose(1000, 14)


@pytest.fixture
def dataset(spark, tmp_path) -> str:
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM), (2, prose(9))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_packed_sequences_contain_exactly_the_clean_documents(spark, dataset):
    rejected_texts = [
        "too short",
        None,
        prose(2).replace(" ", "$$$ "),
        prose(0),
        f"{prose(3)} {BENCHMARK_ITEM} the end.",
    ]
    texts = [
        prose(0),
        f"password: hunter22 {prose(1)}",
        prose(4, 3000),
        *rejected_texts,
    ]
    make_numbered_documents(spark, texts).write.parquet(f"{dataset}/documents.parquet")
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, dataset).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    decoded = {
        doc_id: load_tokenizer().decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {0: texts[0], 1: f"password: [REDACTED] {prose(1)}", 2: texts[2]}


@pytest.mark.parametrize(
    ("stage", "dropped_ids"),
    [
        (corpus_pipeline.keep_good_documents, {1, 2, 3, 4, 5, None, -10, 12, 13}),
        (corpus_pipeline.keep_one_of_each_group, {2, 3, 7}),
        (corpus_pipeline.drop_benchmark_passages, {None}),
        (corpus_pipeline.redact_secrets, set()),
        (corpus_pipeline.pack_sequences, set()),
    ],
)
def test_each_stage_handles_edge_case_rows(
    spark, dataset, awkward_docs, awkward_rows, stage, dropped_ids
):
    result_df = stage(spark, awkward_docs, dataset)
    assert {doc_id for (doc_id,) in result_df.select("doc_id").collect()} == dict(
        awkward_rows
    ).keys() - dropped_ids
    assert (
        result_df.dtypes == awkward_docs.dtypes
        or stage is corpus_pipeline.STAGES[-1][1]
    )
