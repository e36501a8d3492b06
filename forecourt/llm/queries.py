"""Queries that run each corpus operator with default settings on a full table in a data directory.

Large results are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import archives, pieces, rules
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.frames import text_or_empty
from forecourt.llm.jaccard import JaccardJoin
from forecourt.llm.language import fit_language_model, predict_languages
from forecourt.llm.neighbours import fit_quality_model, score_quality
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.secret_scans import BASE_RULES, SecretLedger
from forecourt.llm.spans import total_length
from forecourt.llm.tfidf import fold
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.vocabulary import Vocabulary, default_model_path
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import scratch_folder, stage
from forecourt.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_joined(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to zipped web archives with deduplicated payloads, then read all records back."""
    folder = folder or scratch_folder(spark, "archives")
    archives.write_packages(read_table(spark, data_dir, "pages", spread=True), folder)
    index = archives.scan_index(archives.list_packages(spark, folder))
    records = stage(
        archives.read_records(index).select(
            F.col("page_id").cast("bigint"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .join(
            records.filter(is_revisit).select("response").distinct(),
            "response",
            "left_semi",
        )
        .groupBy("response")
        .agg(
            F.max("page_id").alias("original"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    return lookup(records, responses, ["response"], "left").select(
        "page_id",
        F.coalesce("original_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("original")).alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity on five-word shingles."""
    return JaccardJoin(_documents(spark, data_dir)).components()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the default vocabulary."""
    counts = count_tokens(_documents(spark, data_dir), Vocabulary(default_model_path()))
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default SentencePiece model, and decode its ids."""
    vocabulary = Vocabulary(default_model_path())
    return pieces.round_trip(_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize each document."""
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = _documents(spark, data_dir).withColumn("held_out", fold(5).eqNullSafe(0))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return predict_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and apply the current policy to it."""
    folder = folder or scratch_folder(spark, "rule-ledger")
    return rules.apply_policy(
        rules.write_ledger(_documents(spark, data_dir), folder)
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        rules.fails_any(rules.BASE_POLICY.hard).alias("base_failed"),
        "kept",
        "policy_version",
        "failures",
        _joined(rules.failed_rules()).alias("failed_rules"),
    )


def rule_ablations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the documents each policy version would keep with each quality rule disabled."""
    folder = folder or scratch_folder(spark, "rule-ledger")
    ledger = rules.write_ledger(_documents(spark, data_dir), folder)
    return rules.ablate(ledger, [rules.BASE_POLICY, rules.CURRENT_POLICY])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out the labels of one of three folds."""
    docs = _documents(spark, data_dir)
    held_out = fold(3).eqNullSafe(1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_findings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each document's secrets, scanning only content not yet in the ledger at `folder`."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    ledger = SecretLedger(spark, folder or scratch_folder(spark, "secret-ledger"))
    ledger.scan(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return _joined(
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end))
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.with_findings(docs).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )
