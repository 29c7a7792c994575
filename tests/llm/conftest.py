import pytest

from tests.llm.corpus import create_edge_case_documents, create_documents_df
from tests.support import read_table
from tillscore.llm.queries import TOKENIZER_FILE
from tillscore.llm.vocabulary import resolve_tokenizer_path
from tillscore.storage.workspace import materialise


@pytest.fixture(scope="session")
def awkward(spark):
    return materialise(create_edge_case_documents(spark).coalesce(2), "awkward")


@pytest.fixture(scope="session")
def no_documents(spark):
    return materialise(create_documents_df(spark, []), "empty")


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return {row["doc_id"]: row for row in read_table(data_dir, "documents")}


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(TOKENIZER_FILE)
