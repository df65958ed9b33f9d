"""Token ids of whole batches of texts, with each distinct word of a batch sent through the tokenizer only once.

A byte-level BPE tokenizer never merges the end of a word with the white space or punctuation after it. Texts can
therefore be cut and joined there at will, and the ids of the parts put end to end are exactly the ids of the whole.
"""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from batchwell.llm.texts import (
    slice_by_size,
    byte_mask,
    dictionary_encode_words,
    sizes_to_offsets,
    to_utf8_buffer,
)

_WORDS_PER_STRING = 200
_BYTES_PER_CALL = 32 << 10
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b'.,;:!?"#$%&*)'


class TokenEncoder:
    """The byte-level BPE tokenizer of a ``tokenizers`` file, which only the submitting machine needs to have."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        definition = json.loads(self._definition)
        if not _supports_word_splitting(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The vocabulary spells each byte as one character.
        sizes = {
            number: len(token) for token, number in definition["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in definition["added_tokens"]
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, with no special ones added, and the bounds of each. Null has no ids."""
        data, bounds = to_utf8_buffer(texts)
        is_cut = _find_safe_split_points(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = dictionary_encode_words(data, cuts, np.searchsorted(cuts, bounds))
        ids = self._ids_of(words.vocabulary).take(words.codes)
        return ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word. The words are tokenised in long strings, and told apart by the sizes of the tokens."""
        if self._tokenizer is None:
            # A task has one core, and a thread for every core of the machine would only cost memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        data, bounds = to_utf8_buffer(words)
        breaks = bounds[
            ~_find_safe_split_points(data)[bounds]
            | (np.arange(len(bounds)) % _WORDS_PER_STRING == 0)
        ]
        strings = [
            data[start:stop].decode() for start, stop in pairwise(breaks.tolist())
        ]
        calls = (
            strings[part] for part in slice_by_size(np.diff(breaks), _BYTES_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for some in calls
        )
        ids = np.fromiter(
            chain.from_iterable(one.ids for one in chain.from_iterable(encodings)),
            np.uint32,
        )
        firsts = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        return pa.ListArray.from_arrays(firsts.astype(np.int32), ids)


def _supports_word_splitting(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added)
        and not any(
            set(token["content"].encode()) & set(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
            for token in added
        )
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Whether white space follows something visible at each place between two bytes, or a mark follows a letter."""
    ends_visible = byte_mask(data, bytes(range(0x21, 0x7F))).copy()
    # These bytes lead the characters U+00C0 to U+07FF, none of which is white space.
    ends_visible[1:] |= byte_mask(data, bytes(range(0xC3, 0xE0)))[:-1]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = ends_visible[:-1] & byte_mask(data, _WHITESPACE_BYTES)[1:]
    is_cut[1:-1] |= (
        byte_mask(data, ascii_letters.encode())[:-1]
        & byte_mask(data, _PUNCTUATION_BYTES)[1:]
    )
    return is_cut
