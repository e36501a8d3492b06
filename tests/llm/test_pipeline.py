"""Test each corpus pipeline stage's output and the handling of edge-case and empty tables."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BENCHMARK_ITEMS,
    make_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline on edge-case data with duplicates and return the input and per-stage rows."""
    tables = make_edge_case_tables()
    output_dir = tmp_path_factory.mktemp("stages")
    tables["documents"] += tables["documents"][-5:-1]
    input_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), tables, CONFLICTING_COLUMNS
    )
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    paths = {"input": f"{input_dir}/documents.parquet"}
    paths |= {name: str(output_dir / name) for name, _ in corpus_pipeline.STAGES}
    return {name: spark.read.parquet(path).collect() for name, path in paths.items()}


def get_id_text_pairs(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_drops_texts_with_undetermined_language(stages):
    output_rows = set(stages["language_id"])
    assert output_rows < set(stages["input"])
    assert all(any(map(str.isalpha, row.text)) for row in output_rows)
    assert {
        row for row in stages["input"] if row.lang and len(row.text) > 300
    } <= output_rows


def test_deduplication_keeps_first_document_per_component(stages):
    components = brute_force.near_duplicates(get_id_text_pairs(stages["language_id"]))
    representative_ids = {component for _, _, component in components}
    expected = sorted(
        {row for row in stages["language_id"] if row.doc_id in representative_ids}
    )
    assert (
        sorted(stages["near_duplicates"]) == expected
        and len(expected) < len(components) - 4
    )


def test_drops_contaminated_documents(stages):
    input_rows = stages["near_duplicates"]
    contaminated_ids = {
        row[0]
        for row in brute_force.benchmark_overlap(
            get_id_text_pairs(input_rows), BENCHMARK_ITEMS
        )
        if row[-1]
    }
    assert contaminated_ids and set(stages["decontamination"]) == {
        r for r in input_rows if r.doc_id not in contaminated_ids
    }


def test_redacts_secrets_without_dropping_documents(stages):
    def find_ids_with_secrets(rows):
        return {
            doc_id
            for doc_id, *counts, _ in brute_force.base_secret_findings(
                get_id_text_pairs(rows)
            )
            if any(counts)
        }

    input_rows = stages["decontamination"]
    redacted = stages["secret_scan"]
    assert {
        doc_id
        for doc_id, _ in set(get_id_text_pairs(redacted))
        - set(get_id_text_pairs(input_rows))
    } == find_ids_with_secrets(input_rows)
    assert (
        find_ids_with_secrets(input_rows)
        and not find_ids_with_secrets(redacted)
        and len(input_rows) == len(redacted)
    )
    assert redacted[0].__fields__ == stages["input"][0].__fields__
    assert all(row in input_rows or row.n_chars == len(row.text) for row in redacted)


def test_tokenizes_remaining_documents(stages, processor):
    expected = {
        doc_id: processor.encode(text)
        for doc_id, text in get_id_text_pairs(stages["secret_scan"])
    }
    assert {row.doc_id: row.ids for row in stages["sentencepiece"]} == expected


def test_empty_corpus_returns_no_rows(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).collect() == []
