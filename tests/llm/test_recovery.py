"""Test that corpus jobs return the same results despite repeated executor data loss."""

import pytest

import corpus_pipeline
from forecourt.llm import queries
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows
from tests.stops import losing_executors


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_large_corpus_deduplication_recovers_from_executor_loss(
    spark, corpora, as_if_huge, tiny_tasks, name
):
    with losing_executors(spark) as affected_jobs:
        result = collect_rows(getattr(queries, name)(spark, corpora["awkward"]))
    docs = read_rows(corpora["awkward"], "documents", "doc_id", "text")
    assert_rows_equal(result, list(getattr(brute_force, name)(docs)))
    assert affected_jobs


@pytest.mark.parametrize(
    "job", [queries.archive_round_trip, queries.quality_scores, corpus_pipeline.run]
)
def test_executor_loss_does_not_change_job_output(spark, corpora, job):
    with losing_executors(spark) as affected_jobs:
        result = collect_rows(job(spark, corpora["awkward"]))
    assert_rows_equal(result, job(spark, corpora["awkward"]))
    assert affected_jobs
