"""Test every corpus query on sample data, edge cases with conflicting columns, and empty tables."""

import base64
import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.llm import expected as statements
from forecourt.llm import queries
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows

with_sample_data = pytest.mark.parametrize("folder", ["sample"], indirect=True)


@pytest.fixture(scope="module")
def started():
    return {}


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, corpora):
    return corpora[request.param]


@pytest.fixture
def docs(folder):
    return read_rows(folder, "documents", "doc_id", "text")


@pytest.fixture
def result_of(spark, corpora, started, folder):
    """Return a function that gets a query's cached result for the current corpus.

    Each query runs on all corpora concurrently because planning dominates the run time.
    """

    def get_result(query):
        if query not in started:
            with ThreadPoolExecutor() as pool:
                started[query] = {
                    corpus_dir: pool.submit(
                        lambda path: query(spark, path).toArrow(), corpus_dir
                    )
                    for corpus_dir in corpora.values()
                }
        return started[query][folder].result()

    return get_result


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.archive_round_trip, statements.ARCHIVE_ROUND_TRIP_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.rule_verdicts, statements.RULE_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(result_of, folder, query, sql):
    assert_matches_sql(result_of(query), sql, folder)


def test_benchmark_overlap(result_of, folder, docs):
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = brute_force.benchmark_overlap(docs, items)
    assert_rows_equal(result_of(queries.benchmark_overlap), list(expected))


def test_archive_round_trip(result_of, folder):
    pages = {
        page_id: (html or "").encode()
        for page_id, html in read_rows(folder, "pages", "page_id", "html")
    }
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in pages.items()
    ]
    assert_rows_equal(result_of(queries.archive_round_trip), expected)


def test_near_duplicates(result_of, docs):
    assert_rows_equal(
        result_of(queries.near_duplicates), brute_force.near_duplicates(docs)
    )


def test_token_counts(result_of, docs):
    counts = dict(
        collect_rows(result_of(queries.token_counts).select(["doc_id", "n_tokens"]))
    )
    assert {doc_id: count > 0 for doc_id, count in counts.items()} == {
        doc_id: bool(text) for doc_id, text in docs
    }


@with_sample_data
def test_token_counts_approximate_bpe_counts_on_prose(result_of, docs, processor):
    total_tokens = sum(result_of(queries.token_counts)["n_tokens"].to_pylist())
    assert total_tokens == pytest.approx(
        sum(len(processor.encode(t)) for _, t in docs), rel=0.05
    )


def test_sentencepiece_round_trip(result_of, docs, processor):
    expected = brute_force.sentencepiece_round_trip(docs, processor)
    assert_rows_equal(result_of(queries.piece_round_trip), list(expected))


def test_repeated_passages(result_of, docs):
    expected = brute_force.repeated_passages(docs)
    assert_rows_equal(result_of(queries.repeated_passages), list(expected))


def test_document_languages(result_of, folder):
    docs_by_id = {
        doc_id: rest
        for doc_id, *rest in read_rows(folder, "documents", "doc_id", "text", "lang")
    }
    rows = collect_rows(result_of(queries.document_languages))
    assert sorted(row[0] for row in rows) == sorted(docs_by_id)
    for doc_id, _, predicted, score in rows:
        assert (predicted == "und") == (
            not any(map(str.isalpha, docs_by_id[doc_id][0] or ""))
        )
        assert 0 <= score <= 1
    correct = [
        lang == docs_by_id[doc_id][1]
        for doc_id, held_out, lang, _ in rows
        if held_out and docs_by_id[doc_id][1]
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_rule_verdicts(result_of, docs):
    rows = collect_rows(result_of(queries.rule_verdicts))
    assert_rows_equal(
        [row[:7] for row in rows], list(brute_force.base_quality_metrics(docs))
    )
    assert not [row for row in rows if row[6] and row[7]]


def test_quality_scores(result_of, docs):
    rows = collect_rows(result_of(queries.quality_scores))
    assert sorted(row[0] for row in rows) == sorted(doc_id for doc_id, _ in docs)
    assert all(
        0 <= score <= 1 and label == (score >= 0.5) for _, _, score, label in rows
    )


@with_sample_data
def test_holdout_recall_is_high_for_both_quality_classes(result_of, folder):
    true_labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    rows = collect_rows(result_of(queries.quality_scores))
    for quality in (0, 1):
        predictions = [
            label
            for doc_id, held_out, _, label in rows
            if held_out and true_labels.get(doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_secret_findings(result_of, docs):
    rows = collect_rows(result_of(queries.secret_findings))
    assert_rows_equal(
        [row[:5] for row in rows], list(brute_force.base_secret_findings(docs))
    )
    assert all(
        brute_force.digest(spans) == base_digest for *_, base_digest, spans in rows
    )
