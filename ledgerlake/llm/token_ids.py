"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import itertools
import json
import string
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlake.llm.arrays import (
    to_byte_buffer,
    binary_array,
    lengths_to_offsets,
    list_array,
)
from ledgerlake.llm.fragments import FragmentEncoder
from ledgerlake.llm.words import WHITESPACE

_FRAGMENTS_PER_CALL = 128
_MAX_WHITESPACE_CODEPOINT = 0x3000


@lru_cache(maxsize=1)
def token_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids without adding special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    separable = _separable_bytes()
    if not _supports_fragment_encoding(json.loads(definition), separable):
        return lambda texts: pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], pa.list_(pa.uint32())
        )
    token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        token_bytes[token_id] = len(token)
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())
    return FragmentEncoder(
        separable, partial(_encode_fragments, tokenizer, separable, token_bytes)
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _separable_bytes() -> np.ndarray:
    """Flag byte pairs that ByteLevel always splits: at the start of whitespace, and between a letter and `.,;:!?`."""
    separable = np.zeros((256, 256), bool)
    separable[:, list(WHITESPACE)] = True
    separable[
        [
            char.encode()[-1]
            for char in map(chr, range(_MAX_WHITESPACE_CODEPOINT + 1))
            if char.isspace()
        ]
    ] = False
    separable[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return separable


def _supports_fragment_encoding(definition: dict, separable: np.ndarray) -> bool:
    def may_cross_boundary(token: dict) -> bool:
        content = list(token["content"].encode())
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or separable[content[:-1], content[1:]].any()
        )

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not (
            model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or model.get("dropout")
        )
        and not any(map(may_cross_boundary, definition.get("added_tokens", [])))
    )


def _encode_fragments(
    tokenizer: Tokenizer,
    separable: np.ndarray,
    token_bytes: np.ndarray,
    fragments: pa.Array,
) -> pa.ListArray:
    """Encode fragments, amortising call overhead by joining adjacent ones that the tokenizer will split anyway."""
    content, offsets = to_byte_buffer(fragments)
    is_boundary = np.ones(len(offsets), bool)
    is_boundary[1:-1] = ~separable[content[offsets[1:-1] - 1], content[offsets[1:-1]]]
    is_boundary[::_FRAGMENTS_PER_CALL] = True
    joined = (
        binary_array(content, offsets[is_boundary]).cast(pa.large_string()).to_pylist()
    )
    ids = np.fromiter(
        itertools.chain.from_iterable(_ids(tokenizer, text) for text in joined),
        np.uint32,
    )
    return list_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )
