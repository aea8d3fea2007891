"""Cache tokenization results for the distinct fragments of a corpus.

A BPE tokenizer never merges certain byte pairs, such as a letter and the following space. Splitting text at
those boundaries produces fragments that can be encoded independently, and nearly all of them are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import (
    to_byte_buffer,
    binary_array,
    iter_text_blocks,
    lengths_to_offsets,
    list_array,
)

REMEMBERED_FRAGMENTS = 200_000
_MAX_CACHED_FRAGMENT_BYTES = 64


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class FragmentEncoder:
    """Encodes texts fragment by fragment, caching the most frequently used encodings.

    Args:
        separable: 256 x 256 lookup table indicating whether text can be split between two bytes.
        encode: Function that maps each fragment in an array to a list of numbers.
    """

    def __init__(
        self, separable: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
    ) -> None:
        self._separable = separable.ravel()
        self._encode = encode
        self._fragments = pa.array([], pa.large_binary())
        self._encodings = encode(self._fragments)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated fragment encodings for each text."""
        fragments, fragment_counts = zip(*map(self._cut, iter_text_blocks(texts)))
        num_cached = len(self._fragments)
        dict_array = pa.concat_arrays([self._fragments, *fragments]).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices[num_cached:]
        encodings = pa.concat_arrays(
            [self._encodings, self._encode(distinct[num_cached:])]
        )

        use_counts = np.bincount(indices, minlength=len(distinct))
        use_counts[:num_cached] += self._uses
        to_cache = np.flatnonzero(
            np.diff(to_byte_buffer(distinct)[1]) <= _MAX_CACHED_FRAGMENT_BYTES
        )
        if len(to_cache) > REMEMBERED_FRAGMENTS:
            to_cache = np.sort(
                to_cache[
                    np.argpartition(-use_counts[to_cache], REMEMBERED_FRAGMENTS)[
                        :REMEMBERED_FRAGMENTS
                    ]
                ]
            )
        self._fragments, self._encodings, self._uses = (
            distinct.take(to_cache),
            encodings.take(to_cache),
            use_counts[to_cache],
        )

        encoded = encodings.take(indices)
        return list_array(
            encoded.values,
            encoded.offsets.to_numpy()[
                lengths_to_offsets(np.concatenate(fragment_counts))
            ],
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, fragment_offsets), np.diff(
            np.searchsorted(fragment_offsets, offsets)
        )
