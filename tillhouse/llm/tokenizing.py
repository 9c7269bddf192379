"""Tokenization with the `tokenizers` library, for the operators that store and pack token ids."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import WordCache, to_list_array, split_words

WORD_BPE = "word_bpe_49k.json"

_SPACING_PROBE = " It's  two\twords,\nthen 34 more . "
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: `TOKENIZER_DIR`). Only the driver needs the file."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


@dataclass(frozen=True)
class Encoder:
    """Encodes text using a serialized tokenizer definition and an end-of-document token id."""

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Encoder:
        """Load a `tokenizers` JSON file.

        `by_word` encodes each distinct word only once, which is many times faster. The ids are identical as long as
        the tokenizer splits on whitespace and discards it. Raises `ValueError` if a probe string shows it does not.
        """
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            tokenizer = _load_tokenizer(definition)
            probes = (_SPACING_PROBE, *_SPACING_PROBE.split())
            text_ids, *ids_per_word = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in probes
            ]
            if text_ids != list(chain.from_iterable(ids_per_word)):
                raise ValueError(
                    f"The ids of {path} depend on white space, so it cannot encode word by word"
                )
        return cls(definition, end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the offsets of the texts."""
        if self.by_word:
            words, word_offsets = split_words(texts)
            id_lists = _get_word_cache(self.definition).results(words)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = pa.array(
                _ids(_get_cached_tokenizer(self.definition), texts.to_pylist()),
                pa.list_(pa.uint32()),
            )
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self.end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> Tokenizer:
    """Return the tokenizer shared by all tasks on a Python worker."""
    return _load_tokenizer(definition)


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> WordCache:
    """Return the cache of token ids per word, shared by all tasks on a Python worker."""
    tokenizer = _load_tokenizer(definition)
    # Register the space as a special token, so that it delimits the words when many are encoded in one call.
    tokenizer.add_special_tokens([" "])
    space_id = tokenizer.token_to_id(" ")

    def encode_words(words: list[str]) -> pa.Array:
        chunks = [
            " ".join(words[i : i + _WORDS_PER_CALL]) + " "
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(_ids(tokenizer, chunks)), np.uint32)
        word_ends = np.flatnonzero(ids == space_id)
        return to_list_array(
            ids[ids != space_id], np.append(0, word_ends - np.arange(len(words)))
        )

    return WordCache(encode_words)
