"""Test the quality rule and secret scan ledgers. All credentials in this file are fake."""

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, rules
from forecourt.llm.secret_scans import RULES, Rule, SecretLedger
from forecourt.sources.batches import BatchLog
from forecourt.sources.tables import read_table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import FAKE_SECRETS, create_documents_df, generate_text, read_rows
from tests.stops import Stopped, stop_at_write

# Synthetic texts, each of which fails only the rule named by its key.
FAILING_TEXTS_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 20)} {generate_text(2, 20)} {generate_text(3, 39)}",
    "repeated_lines": generate_text(4, 60) + "\nmenu" * 5,
    "many_symbols": generate_text(5, 60).replace(" ", "# ", 16),
    "mostly_capitals": generate_text(6, 60).upper(),
    "few_letters": f"{generate_text(7, 40)} {' '.join(map(str, range(100, 120)))}",
    "odd_word_length": " ".join(word * 3 for word in generate_text(8, 60).split()),
    "cut_off_lines": generate_text(9, 60).replace(" ", "...\n", 2),
}


def test_each_rule_sets_its_bit_and_policies_use_only_the_ledger(spark, tmp_path):
    boundary_text = f"{generate_text(2, 20)} {generate_text(2, 20)} {generate_text(3, 40).replace(' ', '# ', 20)}"
    two_soft_failures = FAILING_TEXTS_BY_RULE["odd_word_length"].replace(" ", "…\n", 2)
    texts = [
        *FAILING_TEXTS_BY_RULE.values(),
        boundary_text,
        two_soft_failures,
        None,
        None,
    ]
    rules.write_ledger(
        create_documents_df(spark, list(enumerate(texts))), str(tmp_path)
    )
    ledger = spark.read.parquet(str(tmp_path))

    verdicts_df = (
        rules.apply_policy(ledger)
        .orderBy("doc_id")
        .select(rules.failed_rules(), "kept")
    )
    assert collect_rows(verdicts_df) == [
        *(([name], name in rules.CURRENT_POLICY.soft) for name in rules.RULES),
        ([], True),
        (["odd_word_length", "cut_off_lines"], False),
        *[(["too_short"], False)] * 2,
    ]
    ablations_df = rules.ablate(ledger, [rules.BASE_POLICY, rules.CURRENT_POLICY])
    assert_rows_equal(
        ablations_df.filter(F.col("rule").isin("too_short", "cut_off_lines")),
        [
            (1, "too_short", 3, 8, 11),
            (1, "cut_off_lines", 2, 8, 8),
            (2, "too_short", 3, 4, 7),
            (2, "cut_off_lines", 2, 4, 5),
        ],
    )


def test_policy_matches_sample_quality_labels(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts = (
        queries.rule_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    assert all(
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    )
    kept_counts_df = (
        queries.rule_ablations(spark, sample_dir)
        .filter("policy_version = 2")
        .select("n_kept")
    )
    assert_rows_equal(kept_counts_df.distinct(), [(sum(row.kept for row in verdicts),)])


def create_versions_df(spark, *rows):
    return spark.createDataFrame(rows, "path string, version int, text string")


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(df, *active_rules):
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), active_rules)
        ledger.scan(df)
        return ledger, dict(ledger.scanned().groupBy("rule").count().collect())

    pin_v1 = Rule("pin", 1, r"\d{4}")
    pin_v2 = Rule("pin", 2, r"\d{5}")
    word_v1 = Rule("word", 1, "x+")
    old_df = create_versions_df(
        spark, ("a", 1, "1234 x"), ("b", 1, "1234 x"), ("c", 1, None)
    )
    new_df = old_df.union(
        create_versions_df(
            spark, ("a", 2, "12345"), ("a", 3, "1234 x"), (None, None, "")
        )
    )
    assert (
        scan(old_df, pin_v1, word_v1)[1]
        == scan(old_df, pin_v1, word_v1)[1]
        == {"pin@1": 2, "word@1": 2}
    )
    with stop_at_write("ledger", written=False), pytest.raises(Stopped):
        scan(new_df, pin_v2, word_v1)

    ledger, scan_counts = scan(new_df, pin_v2, word_v1)
    assert scan_counts == {"pin@1": 2, "pin@2": 3, "word@1": 3}
    assert_rows_equal(
        ledger.with_findings(new_df).select("path", "version", F.inline("findings")),
        [
            ("a", 2, "pin", 0, 5),
            *(
                (path, version, "word", 5, 6)
                for path, version in [("a", 1), ("b", 1), ("a", 3)]
            ),
        ],
    )


def test_redacts_all_secret_kinds(spark, tmp_path, any_size):
    secrets = [
        *(secret.rstrip('"') for secret in FAKE_SECRETS),
        "-----BEGIN " + "PRIVATE KEY-----\n" + "MadeUp00" * 8,
        ".".join(["eyJ" + "madeup" * 3] * 3),
        "ghp" + "_" + "MadeUp" * 6,
        "://user:made-up@",
    ]
    texts = [f"😀 {secret} and {secret}" for secret in secrets] * 2
    df = create_versions_df(
        spark, *((None, 1, text) for text in [*texts, None, "token of thanks"])
    )
    ledger = SecretLedger(spark, str(tmp_path))
    ledger.scan(df)
    kinds_df = ledger.with_findings(df).select(F.explode("findings.kind")).distinct()
    assert_rows_equal(kinds_df, [(rule.kind,) for rule in RULES])
    expected = [("😀 [REDACTED] and [REDACTED]",)] * len(texts) + [
        (None,),
        ("token of thanks",),
    ]
    assert_rows_equal(ledger.redact(df).select("text"), expected)


def test_scan_handles_many_secrets_in_one_text(spark, tmp_path):
    df = create_versions_df(spark, ("dump", 1, ("0" * 32 + "é") * 30_000))
    ledger = SecretLedger(spark, str(tmp_path))
    ledger.scan(df)
    starts = ledger.with_findings(df).select("findings.start").first()[0]
    assert starts == list(range(0, 33 * 30_000, 33))


def test_secret_scan_plan_has_no_python_udfs(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(BatchLog, "append", lambda log, df, batch: df.explain())
    SecretLedger(spark, str(tmp_path)).scan(read_table(spark, sample_dir, "documents"))
    plan = capsys.readouterr().out
    assert "regexp_extract_all" in plan and "Python" not in plan and "Arrow" not in plan
