"""Unigram model over an existing subword vocabulary, marginalized over all word segmentations."""

import math
import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import sentencepiece

WORD_START = "▁"

# Strength of the prior derived from the vocabulary's scores, as a pseudo-count of training pieces.
PRIOR_PIECES = 10_000


def default_tokenizer_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    return str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def load_tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a tokenizer from a serialized SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _non_special_piece_ids(
    tokenizer: sentencepiece.SentencePieceProcessor,
) -> list[int]:
    special_checks = (tokenizer.is_control, tokenizer.is_unknown, tokenizer.is_byte)
    return [
        i
        for i in range(len(tokenizer))
        if not any(check(i) for check in special_checks)
    ]


def compute_piece_log_probs(model: bytes, counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed piece log probabilities from counts. The last entry is end-of-text.

    The prior comes from the vocabulary's scores. Unigram scores are already log probabilities. BPE
    scores are integers that only rank the pieces, so they are converted to probabilities using
    Zipf's law. Pieces without a score get the minimum score.
    """
    tokenizer = load_tokenizer(model)
    piece_ids = _non_special_piece_ids(tokenizer)
    scores = np.array(tokenizer.get_score(piece_ids))
    if (scores == scores.round()).all():
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    prior = np.full(len(counts), np.exp(scores.min()))
    prior[piece_ids] = np.exp(scores)
    return np.log(
        (counts + PRIOR_PIECES * prior / prior.sum()) / (counts.sum() + PRIOR_PIECES)
    )


class Lattice:
    """Computes the probability of a word as the sum over all its segmentations into pieces."""

    def __init__(
        self, pieces: Iterable[tuple[str, float]], byte_weights: list[float]
    ) -> None:
        """Weights are log probabilities. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        pieces = dict(pieces)
        # Index every suffix of each piece so the search for longer ones can stop at the first miss.
        suffixes = {
            piece[i:]: -math.inf for piece in pieces for i in range(1, len(piece))
        }
        self._pieces = pieces
        self._endings = suffixes | pieces
        self._byte_weights = byte_weights
        self._longest = max(map(len, pieces))

    @classmethod
    def of(cls, model: bytes, weights: np.ndarray) -> "Lattice":
        """Build a lattice from a serialized SentencePiece model and per-piece weights."""
        tokenizer, weights = load_tokenizer(model), weights.tolist()
        pieces = (
            (tokenizer.id_to_piece(i), weights[i])
            for i in _non_special_piece_ids(tokenizer)
        )
        return cls(
            pieces,
            [weights[tokenizer.piece_to_id(f"<0x{byte:02X}>")] for byte in range(256)],
        )

    def log_probability(self, word: str) -> float:
        """Score ``word`` with the forward algorithm, in log space so long words don't underflow."""
        text, suffixes = WORD_START + word, self._endings
        # Log probabilities of the prefixes ending at the last few positions, most recent first.
        forward = deque([0.0], self._longest)
        for end, character in enumerate(text, 1):
            weight = self._pieces.get(character)
            if weight is None:
                weight = sum(self._byte_weights[byte] for byte in character.encode())
            total = forward[0] + weight
            for lookback in range(1, len(forward)):
                weight = suffixes.get(text[end - lookback - 1 : end])
                if weight is None:
                    break
                path_log_prob = forward[lookback] + weight
                if path_log_prob > total:
                    total, path_log_prob = path_log_prob, total
                total += math.log1p(math.exp(path_log_prob - total))
            forward.appendleft(total)
        return forward[0]
