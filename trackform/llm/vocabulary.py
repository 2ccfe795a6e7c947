"""An array-backed SentencePiece vocabulary for lookups on executors."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from trackform.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_PIECES = 1_000_000

# Trie alphabet: the 256 byte values plus a boundary symbol that never occurs in a piece.
BOUNDARY_SYMBOL = 256
N_SYMBOLS = 257

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary pieces with natural-log probabilities, and a trie over their UTF-8 bytes.

    State 0 is the root of the trie. Transitions are keyed by ``state * N_SYMBOLS + byte``, and the
    next state is the key's index in ``steps`` plus one. ``inner_pairs`` marks the byte pairs that
    occur within a piece. ``byte_ids`` holds the byte-fallback piece ids for unknown characters.
    """

    spellings: pa.Array
    log_probs: np.ndarray
    steps: pd.Index
    piece_at_state: np.ndarray
    is_character: np.ndarray
    inner_pairs: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    leading_space: bool

    @property
    def is_lossless(self) -> bool:
        return len(set(self.byte_ids)) == 256


def _normalise_log_probs(scores: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Return normalised log probabilities, giving special pieces the lowest normal-piece score."""
    normal_scores = scores[is_normal]
    if (normal_scores == np.round(normal_scores)).all():
        normal_scores = -np.log1p(np.argsort(np.argsort(-normal_scores, kind="stable")))
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[is_normal] = normal_scores
    return log_probs - np.logaddexp.reduce(log_probs)


def build_vocabulary(
    pieces: list[str | int | None],
    scores: list[float],
    *,
    unknown_id: int = 0,
    end_id: int = 0,
    leading_space: bool = True,
) -> Vocabulary:
    """Build a vocabulary from ``pieces``: text, fallback byte values, or None for control pieces.

    Unigram scores are already log probabilities and are only normalised. BPE scores are integer
    merge ranks and are converted to probabilities using Zipf's law (1 / rank).
    """
    is_normal = np.array([isinstance(piece, str) for piece in pieces])
    if not is_normal.any() or len(pieces) > MAX_PIECES:
        raise InputError(
            f"A vocabulary must have from 1 to {MAX_PIECES} pieces of text"
        )
    piece_bytes = [b""] * len(pieces)
    transitions = {}
    piece_at_state = {}
    byte_ids = np.full(256, unknown_id, np.int32)
    inner_pairs = np.zeros((256, 256), bool)
    for piece_id, piece in enumerate(pieces):
        if isinstance(piece, int):
            piece_bytes[piece_id], byte_ids[piece] = bytes([piece]), piece_id
        elif piece:
            piece_bytes[piece_id] = encoded = piece.replace(_SPACE_MARK, " ").encode()
            state = 0
            for byte in encoded:
                state = transitions.setdefault(
                    state * N_SYMBOLS + byte, len(transitions) + 1
                )
            piece_at_state[state] = piece_id
            for pair in zip(encoded, encoded[1:]):
                inner_pairs[pair] = True
    return Vocabulary(
        spellings=pa.array(piece_bytes, pa.large_binary()),
        log_probs=_normalise_log_probs(np.array(scores, float), is_normal),
        steps=pd.Index(list(transitions), "int64"),
        piece_at_state=np.int32(
            [piece_at_state.get(state, -1) for state in range(len(transitions) + 1)]
        ),
        is_character=np.array(
            [isinstance(piece, str) and len(piece) == 1 for piece in pieces]
        ),
        inner_pairs=inner_pairs.ravel(),
        byte_ids=byte_ids,
        end_id=end_id,
        leading_space=leading_space,
    )


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model file, resolving relative paths against ``$TOKENIZER_DIR`` if set.

    Only the driver reads the file; executors receive the vocabulary with their tasks.
    """
    path = os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), model_file)
    if not os.path.isfile(path):
        raise InputError(f"There is no SentencePiece model at {path}")
    model = SentencePieceProcessor(model_file=path)

    def parse_piece(piece_id: int) -> str | int | None:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            return None
        piece = model.id_to_piece(piece_id)
        return int(piece.strip("<>"), 16) if model.is_byte(piece_id) else piece

    piece_ids = range(model.get_piece_size())
    return build_vocabulary(
        [parse_piece(piece_id) for piece_id in piece_ids],
        [model.get_score(piece_id) for piece_id in piece_ids],
        unknown_id=model.unk_id(),
        end_id=model.eos_id() if model.eos_id() >= 0 else model.unk_id(),
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
    )
