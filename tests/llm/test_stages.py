"""Test each pipeline stage on edge-case rows that upstream stages would have removed. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_ITEM = generate_text(999, 20)
CLEAN_DOCS = [(100 + i, generate_text(100 + i, 80)) for i in range(80)]
TOXIC_DOCS = [
    (200 + i, generate_text(200 + i, 60) + " you utter nitwit") for i in range(30)
]
CONTAMINATED_DOC = (None, f"{generate_text(400, 20_000)} {BENCHMARK_ITEM}")
TEXTS = [
    *make_edge_case_rows(),
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    TOXIC_DOCS[0],
    (None, TOXIC_DOCS[1][1]),
    CONTAMINATED_DOC,
    CONTAMINATED_DOC,
]
ROWS = [(*row, source) for row, source in zip(TEXTS, cycle(["a", "a", None]))]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("stages")
    labels = [{"doc_id": i, "toxic": int(i >= 200)} for i, _ in CLEAN_DOCS + TOXIC_DOCS]
    labels += [{"doc_id": None, "toxic": 1}, {"doc_id": 5, "toxic": None}]
    pq.write_table(pa.Table.from_pylist(labels), path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [None, 1, 1], "text": [BENCHMARK_ITEM, None, ""]}),
        path / "benchmark.parquet",
    )
    return str(path)


@pytest.fixture
def docs(spark):
    return documents(spark, ROWS, SCHEMA)


@pytest.mark.parametrize(
    ("stage", "unwanted"),
    [
        (corpus_pipeline.detoxify, "nitwit"),
        (corpus_pipeline.decontaminate, BENCHMARK_ITEM),
    ],
    ids=["toxicity", "decontamination"],
)
def test_filter_stage_drops_exactly_the_matching_rows(
    spark, docs, folder, stage, unwanted
):
    expected = {
        row: count
        for row, count in collect_row_multiset(docs).items()
        if unwanted not in (row[1] or "")
    }
    assert collect_row_multiset(stage(spark, docs, folder)) == expected


def test_deduplication_keeps_one_row_per_text_regardless_of_partitioning(
    spark, docs, folder
):
    deduped = collect_row_multiset(corpus_pipeline.deduplicate(spark, docs, folder))
    assert deduped <= collect_row_multiset(docs)
    assert sorted((row[1] or "").strip() for row in deduped.elements()) == sorted(
        {(t or "").strip() for _, t in TEXTS}
    )
    assert (
        collect_row_multiset(
            corpus_pipeline.deduplicate(spark, docs.repartition(7), folder)
        )
        == deduped
    )


def test_mix_upsamples_by_50_percent_with_at_most_two_copies_per_row(
    spark, docs, folder
):
    input_rows = collect_row_multiset(docs)
    mixed_rows = collect_row_multiset(corpus_pipeline.mix(spark, docs, folder))
    sizes, sampled_sizes = (
        [len((row[1] or "").encode().split()) for row in rows.elements()]
        for rows in (input_rows, mixed_rows)
    )
    assert mixed_rows <= input_rows + input_rows
    assert abs(sum(sampled_sizes) - 1.5 * sum(sizes)) <= max(sizes)


def test_tokenizes_every_row_with_contiguous_offsets(spark, docs, folder):
    docs = docs.orderBy("doc_id", ascending=False)
    results = corpus_pipeline.tokenize(spark, docs, folder).orderBy("start").collect()
    assert [row.doc_id for row in results] == [row.doc_id for row in docs.collect()]
    assert [row.start for row in results] == [
        *accumulate((row.n_tokens for row in results[:-1]), initial=0)
    ]
    assert Counter(row.doc_id for row in results if row.n_tokens == 1) == Counter(
        i for i, text in TEXTS if not text
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_corpus_produces_no_rows(spark, folder, stage):
    docs = documents(spark, [], SCHEMA)
    result_df = stage(spark, docs, folder)
    assert result_df.isEmpty()
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs.dtypes
