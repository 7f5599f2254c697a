"""Test the corpus queries and the pipeline on shared, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import accumulate, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries, sql
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.token_files import TokenFiles
from tallyhouse.sinks.versions import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_multiset,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_matches_sql, data_folder, run_selected_jobs

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = {query.__name__: query for query in (*queries.QUERIES, corpus_pipeline.run)}


def table(folder: str, name: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def of_nothing(request, spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return run_selected_jobs(
        request, lambda name: QUERIES[name](spark, str(folder)).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows(of_nothing, name):
    assert of_nothing[name].result() == []


def test_queries_match_reference_sql(spark, generated):
    assert_matches_sql(
        queries.nearest_vectors(spark, generated), sql.NEAREST_VECTORS, generated
    )
    assert_matches_sql(
        queries.benchmark_contamination(spark, generated),
        sql.BENCHMARK_CONTAMINATION,
        generated,
    )


def test_token_counts_and_checksums_match_reference_tokenizer(spark, generated):
    docs = table(generated)
    token_ids = encode_texts([doc["text"] for doc in docs])
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 512)
        for doc, ids in zip(docs, token_ids)
    ]
    assert collect_row_multiset(queries.token_counts(spark, generated)) == Counter(
        counts
    )
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for ids in token_ids]
    lengths = [len(ids) + 1 for ids in token_ids]
    export_rows = zip(
        (doc["doc_id"] for doc in docs),
        accumulate(lengths, initial=0),
        lengths,
        checksums,
    )
    assert collect_row_multiset(queries.token_export(spark, generated)) == Counter(
        export_rows
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, generated):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc in table(generated):
        sizes[doc["source"]] += (size := len(doc["text"].encode().split()))
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], size)
    targets = brute_force.capped_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    for row in queries.source_mix(spark, generated).collect():
        sampled_sizes[row.source] += row.taken
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_repeated_substrings_match_brute_force(spark, small):
    docs, expected = table(small), Counter()
    texts = [doc["text"].encode() for doc in docs]
    for doc, text, spans in zip(
        docs, texts, brute_force.find_duplicate_spans(texts, 200, keep_first=False)
    ):
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        deduped = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected[
            doc["doc_id"],
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        ] += 1
    assert collect_row_multiset(queries.repeated_substrings(spark, small)) == expected


def test_near_duplicate_groups_match_brute_force(spark, small):
    fingerprints = {
        doc["doc_id"]: brute_force.simhash(doc["text"]) for doc in table(small)
    }
    components = brute_force.hamming_components(set(fingerprints.values()), 4)
    expected = [
        (
            i,
            f"{fp:016x}",
            min(j for j in fingerprints if fingerprints[j] in components[fp]),
        )
        for i, fp in fingerprints.items()
    ]
    assert collect_row_multiset(queries.near_duplicate_groups(spark, small)) == Counter(
        expected
    )


def test_license_scan_finds_all_notices_without_false_positives(spark, generated):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "MIT": "released under the mit license",
    }
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split()) for doc in table(generated)
    }
    expected = {
        i: ",".join(name for name in phrases if phrases[name] in text)
        for i, text in texts.items()
    }
    assert (
        dict(
            queries.license_scan(spark, generated)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
    assert set(phrases) <= set(expected.values())


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "rare"),
    [
        (queries.quality_scores, "quality", 2, 4, 0),
        (queries.toxicity_scores, "toxic", 1, 3, 1),
    ],
)
def test_classifiers_detect_minority_class_in_held_out_rows(
    spark, tmp_path, query, label, fold, folds, rare
):
    folder = data_folder("sf0.1")
    true_labels = {row["doc_id"]: row[label] for row in table(folder, "labels")}
    held_out_ids = {
        i for i in true_labels if zlib.crc32(str(i).encode()) % folds == fold
    }
    # Flip the held-out labels to detect leakage: a model trained on them would fail.
    corrupted_labels = [
        1 - value if i in held_out_ids else value for i, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(Path(folder, "documents.parquet"))

    scored_rows = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    predicted_ids = {
        row.doc_id for row in scored_rows if row.held_out and row.predicted == rare
    }
    actual_ids = {i for i in held_out_ids if true_labels[i] == rare}
    assert len(predicted_ids & actual_ids) > 0.85 * max(
        len(predicted_ids), len(actual_ids)
    )


def test_cli_writes_result_table_alongside_token_files(spark, small, tmp_path, capsys):
    main(["token_export", small, str(tmp_path)])
    assert "ids_crc32" in capsys.readouterr().out
    assert collect_row_multiset(
        read_table(spark, str(tmp_path))
    ) == collect_row_multiset(
        queries.compute_checksums(TokenFiles(spark, f"{tmp_path}/corpus"))
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The benchmark item and all documents, including the toxic ones, are synthetic.
    item = generate_text(999, 20)
    clean = [(100 + i, generate_text(100 + i, 80)) for i in range(80)] + [
        (180, generate_text(180, 3000))
    ]
    toxic = [
        (200 + i, generate_text(200 + i, 60) + " you utter nitwit") for i in range(30)
    ]
    duplicates = [(300, clean[0][1]), (301, clean[-1][1] + " more")]
    contaminated = [(400, f"{generate_text(400, 50)} {item}")]
    rows = [*make_edge_case_rows(), *clean, *toxic, *duplicates, *contaminated]
    extra_columns = {name: name for name in CONFLICTING_COLUMN_NAMES}
    sources = cycle(["a", "b", None])
    docs = [
        {"doc_id": i, "text": text, "source": source, **extra_columns}
        for (i, text), source in zip(rows, sources)
    ]
    labels = [{"doc_id": i, "toxic": int(i >= 200)} for i, _ in clean + toxic]
    for name, records in {
        "documents": docs,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": item}],
    }.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_outputs = [
        read_table(spark, f"{tmp_path}/out/{name}").toArrow().to_pylist()
        for name in stage_names
    ]
    assert all(doc in docs for output in stage_outputs for doc in output)
    detoxified, deduped, decontaminated, mixed = (
        Counter(doc["doc_id"] for doc in output) for output in stage_outputs
    )
    assert Counter(i for i, _ in rows) - detoxified == Counter(i for i, _ in toxic)
    assert detoxified - deduped == Counter([1, 3, 4, None, 2**63 - 2, 300, 301])
    assert deduped - decontaminated == Counter([400])
    assert mixed <= decontaminated + decontaminated and not mixed <= decontaminated

    token_ids = encode_texts([doc["text"] for doc in stage_outputs[-1]])
    stored_rows = TokenFiles(spark, f"{tmp_path}/out/corpus").documents().collect()
    expected = Counter(
        (doc["doc_id"], *ids, 0) for doc, ids in zip(stage_outputs[-1], token_ids)
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    assert Counter(row.doc_id for row in result_df.collect()) == mixed
