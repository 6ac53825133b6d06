import pytest

from starcast.llm.pieces import PieceVocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return PieceVocabulary.load()
