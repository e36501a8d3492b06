"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import pieces
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.frames import text_or_empty
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.language import drop_undetermined, fit_language_model
from forecourt.llm.secret_scans import PLACEHOLDER, SecretLedger
from forecourt.llm.vocabulary import Vocabulary, default_model_path
from forecourt.session import build_session
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table, write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled languages and drop documents that clearly match none.

    Documents whose text is null or has no letters are dropped. Unlabelled documents are classified
    the same way as labelled ones.
    """
    return drop_undetermined(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Repeated rows are reduced to one. Documents with no words or no id are kept without clustering.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Other rows are unchanged."""
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"))
    ledger.scan(docs)
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return ledger.redact(docs).withColumn(
        "n_chars", F.coalesce(redacted_length, "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, and add `n_tokens` and an `is_lossless` round-trip flag.

    Null text is encoded as an empty string.
    """
    decoded = pieces.round_trip(docs, Vocabulary(default_model_path()))
    token_stats = {
        "n_tokens": F.size("ids").cast("bigint"),
        "is_lossless": F.col("decoded") == text_or_empty(),
    }
    return decoded.withColumns(token_stats).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output under `folder` and reading it back."""
    folder = folder or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), join_path(folder, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="gets a subfolder per stage; earlier results are replaced"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)
