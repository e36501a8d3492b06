import pytest
import sentencepiece

from forecourt.llm import census, jaccard, repeats
from forecourt.llm.vocabulary import Vocabulary, default_model_path
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def corpora(tmp_path_factory, sample_dir):
    """Map names to data directories. "awkward" adds columns that collide with operator columns."""
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("corpus"),
            make_edge_case_tables(),
            CONFLICTING_COLUMNS,
        ),
        "empty": write_tables(tmp_path_factory.mktemp("corpus"), {}),
    }


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary(default_model_path())


@pytest.fixture(scope="session")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower task size limits so a small corpus triggers hot hashes and cell and shard splitting."""
    monkeypatch.setattr(census, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(census, "MIN_HOT_IN_SAMPLE", 5)
    monkeypatch.setattr(census, "RADIX_BITS", 2)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 8_000)
    monkeypatch.setattr(repeats, "SAMPLE_FRACTION", 0.1)
    monkeypatch.setattr(repeats, "CHUNK_WINDOWS", 150)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 3_000)
