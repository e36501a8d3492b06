"""Test language and quality models: holdout accuracy, label leakage and degenerate training sets."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.language import (
    Ftrl,
    drop_undetermined,
    fit_language_model,
    predict_languages,
)
from forecourt.llm.neighbours import fit_quality_model, score_quality
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_tables,
    generate_text,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text(n, 1 + n % 9, lang), lang)
        for lang in SYLLABLES
        for n in range(300)
    ]
    return fit_language_model(
        create_labelled_df(spark, rows), examples_per_language=200
    )


def test_classifies_unseen_short_texts(language_model):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    texts = pa.array(
        [generate_text(f"new {n}", 3, lang).upper() for n, lang in enumerate(labels)]
    )
    assert (
        np.mean(np.array(language_model.likeliest(texts)["lang_pred"]) == labels) > 0.98
    )


def test_temperature_minimizes_loss_on_noisy_holdout_labels(spark):
    rng, languages = random.Random(0), list(SYLLABLES)
    rows = [
        (generate_text(n, 8, lang), rng.choice([lang, rng.choice(languages)]))
        for n in range(2000)
        for lang in languages
    ]
    model = fit_language_model(create_labelled_df(spark, rows[:3000]))
    texts, labels = zip(*rows[3000:], strict=True)
    logits = model.logits(pa.array(texts))
    relative_logits = (
        logits
        - logits[range(len(labels)), list(map(model.languages.index, labels))][:, None]
    )

    def log_loss(temperature):
        return np.log(np.exp(relative_logits / temperature).sum(axis=1)).mean()

    other_temperatures = (1.0, model.temperature / 1.5, model.temperature * 1.5)
    assert log_loss(model.temperature) < min(map(log_loss, other_temperatures))


def test_stronger_l1_penalty_gives_sparser_weights(spark):
    docs = create_labelled_df(
        spark,
        [(generate_text(n, 30, lang), lang) for lang in SYLLABLES for n in range(40)],
    )
    unpenalized, penalized = (
        fit_language_model(docs, learner=Ftrl(l1=l1, epochs=1)) for l1 in (0.0, 0.1)
    )
    assert (
        0
        < np.count_nonzero(penalized.weights)
        < np.count_nonzero(unpenalized.weights) / 2
    )


def test_drops_texts_with_undetermined_language(spark, language_model):
    valid_rows = [(generate_text("kept", 40, "de"), None)] * 2
    undetermined_rows = [
        (None, "en"),
        ("", "en"),
        ("12 !?", "en"),
        ("汉字和别的字" * 9, "en"),
    ]
    assert_rows_equal(
        drop_undetermined(
            create_labelled_df(spark, valid_rows + undetermined_rows), language_model
        ),
        valid_rows,
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, lang, expected):
    docs = create_labelled_df(spark, [("word", lang), ("42", "de")])
    model = fit_language_model(docs)
    assert_rows_equal(
        predict_languages(docs, model).drop(*docs.columns), [expected, ("und", 0.0)]
    )
    assert_rows_equal(drop_undetermined(docs, model), [("word", lang)])


@pytest.mark.parametrize("query", [queries.document_languages, queries.quality_scores])
def test_holdout_labels_do_not_leak_into_predictions(spark, corpora, tmp_path, query):
    def assign_fold(doc_id, num_folds):
        return zlib.crc32(str(doc_id).encode()) % num_folds

    tables = make_edge_case_tables()
    tables["documents"] = [
        (n, text, lang if assign_fold(n, 5) else "xx", "other", 0)
        for n, text, lang, *_ in reversed(tables["documents"])
    ]
    tables["labels"] = [
        (n, 0 if assign_fold(n, 3) == 1 else label) for n, label in tables["labels"]
    ]
    predictions_df = query(spark, write_tables(tmp_path, tables))
    assert_rows_equal(predictions_df, query(spark, corpora["awkward"]), tolerance=1e-6)


def test_quality_scores_match_exact_weighted_knn(spark):
    texts = [generate_text(n, 40).replace(" ", " $$ ", n % 20) for n in range(300)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    labels = spark.createDataFrame(
        [(n, n % 3 % 2) for n in range(-50, 200)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        docs, labels, max_examples=100, dimensions=8, neighbours=5
    )
    train_vectors, train_labels = model.examples.value
    assert train_vectors.shape == (100, 8)

    expected = []
    for text, vector in zip(
        texts, np.vstack([*model.space.unit_vectors(pa.array(texts))])
    ):
        nearest = sorted(zip(train_vectors @ vector, train_labels, strict=True))[-5:]
        expected.append(
            (
                text,
                float(
                    sum(sim * label for sim, label in nearest)
                    / sum(sim for sim, _ in nearest)
                ),
            )
        )
    assert_rows_equal(
        score_quality(docs, model).drop("doc_id"), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, None)], 0.5), ([(1, 1)], 1.0), ([(1, 1), (2, 0)], 0.5)],
)
def test_quality_model_handles_few_or_no_labels(spark, labels, score):
    docs = create_documents_df(
        spark, [(1, "same text"), (2, "same text"), (3, None), (None, " ")]
    )
    scores = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert_rows_equal(
        scores.drop("text"), [(1, score), (2, score), (3, 0.0), (None, 0.0)]
    )


def test_learns_language_with_mostly_duplicate_rows(spark):
    rows = [
        (generate_text(n, 40, lang), lang) for lang in ("en", "de") for n in range(20)
    ]
    duplicates = [(generate_text("copied", 40, "de"), "de")] * 5_000
    model = fit_language_model(
        create_labelled_df(spark, rows + duplicates), examples_per_language=30
    )
    holdout_texts = pa.array(
        [generate_text(n, 40, lang) for lang in ("en", "de") for n in range(50, 55)]
    )
    assert (
        model.likeliest(holdout_texts)["lang_pred"].to_pylist()
        == ["en"] * 5 + ["de"] * 5
    )
