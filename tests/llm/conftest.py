import pytest

from trackform.llm.queries import PIECE_MODEL_FILE
from trackform.llm.vocabulary import build_vocabulary, load_vocabulary

# Synthetic unigram vocabulary that maps each piece to its log probability.
TOY_SCORES = {
    "▁": -2.5,
    "a": -2.1,
    "b": -2.2,
    "é": -3.3,
    "▁a": -1.7,
    "ab": -1.9,
    "ba": -2.9,
    "▁ab": -2.4,
    "bé": -3.1,
    "aba": -3.6,
}


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def toy_vocabulary():
    pieces = [None, None, *TOY_SCORES, *range(256)]
    scores = [0, 0, *TOY_SCORES.values(), *[0] * 256]
    return build_vocabulary(pieces, scores, end_id=1)


@pytest.fixture(scope="session")
def toy_pieces():
    return {
        piece.replace("▁", " "): piece_id
        for piece_id, piece in enumerate(TOY_SCORES, 2)
    }
