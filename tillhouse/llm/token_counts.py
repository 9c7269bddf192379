"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi algorithm then tracks only
the best score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    WordCache,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_text_column,
)

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def token_count(text: Column | str, model_file: str | Path) -> Column:
    """Return the token count, as a bigint, of a text's highest-scoring segmentation under a SentencePiece model.

    The model's normalizer is applied first. Ties go to the segmentation with the longer last piece, as in the unigram
    tokenizers of SentencePiece and `tokenizers`. Scores are summed as doubles, as in `tokenizers`. Out-of-vocabulary
    characters count as one token per byte if the model uses byte fallback, and otherwise as one per consecutive run.

    Texts are not truncated, and null or empty texts have 0 tokens. The count depends only on the text, so duplicate
    rows and other columns do not affect it.
    """
    model = Path(model_file).read_bytes()
    return map_text_column(
        text, lambda texts: _get_counter(model).count_texts(texts), "long"
    )


class UnigramCounter:
    """Token counter built from the vocabulary and scores of a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._byte_fallback = any(map(processor.is_byte, ids))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        # If no piece spans a word and the whitespace after it, every segmentation splits there, so words can be
        # counted independently.
        self._words_stand_alone = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._automaton = Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._cache = WordCache(
            lambda words: pa.array(map(self.count, words), pa.int64())
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each raw text, computing each distinct word's count only once."""
        data, offsets = get_bytes_and_offsets(
            pa.array(self._processor.normalize(texts.to_pylist()), pa.string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            first, second, third = SPACE.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets] = True
            is_boundary[space_offsets + 3] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        counts = self._cache.results(
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts.to_numpy())[
                    np.searchsorted(word_offsets, offsets)
                ]
            )
        )

    def count(self, text: str) -> int:
        """Return the token count of a normalized text."""
        best_scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_positions = [
            pos
            for pos in reversed(range(len(text)))
            if text[pos] not in self._characters
        ]
        unknown_run_end = None
        # Matches are ordered by end position, longest first. A final sentinel flushes the remaining unknown characters.
        for last_pos, (length, score) in chain(
            self._automaton.iter(text), [(len(text), (0, 0.0))]
        ):
            while unknown_positions and unknown_positions[-1] < last_pos:
                pos = unknown_positions.pop()
                if (path_score := best_scores[pos] + self._unknown_score) > best_scores[
                    pos + 1
                ]:
                    n_tokens = (
                        len(text[pos].encode())
                        if self._byte_fallback
                        else int(pos != unknown_run_end)
                    )
                    best_scores[pos + 1], counts[pos + 1], unknown_run_end = (
                        path_score,
                        counts[pos] + n_tokens,
                        pos + 1,
                    )
            end = last_pos + 1
            if (
                length
                and (path_score := best_scores[end - length] + score) > best_scores[end]
            ):
                best_scores[end], counts[end] = path_score, counts[end - length] + 1
        return counts[-1]


@lru_cache(maxsize=1)
def _get_counter(model: bytes) -> UnigramCounter:
    """Return a cached counter shared by all tasks on a Python worker."""
    return UnigramCounter(model)
