"""Exact token counts for every prefix of a text, for SentencePiece BPE vocabularies.

A prefix's count can't be derived from the full text's tokens, since truncating a word changes its merges.
However, a token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its own
text. So only one of the tokens ending a prefix is compatible with the last token of the preceding prefix, and
one dynamic programming pass finds every prefix's last token and count. Once the counts are stored, truncation
and token budget queries are array lookups.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.arrays import lengths_to_offsets, list_array, sums
from ledgerlake.llm.fragments import FragmentEncoder
from ledgerlake.llm.runtime import prepare_session, map_texts

# SentencePiece replaces spaces with this character and prepends one to every text.
_SPACE_MARKER = "▁"
_PAIR_CACHE_SIZE = 1 << 18


def with_prefix_counts(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add `prefix_counts`, where element n (zero-based) is the token count of the text's first n characters.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. An empty or null text
    gets `[0]`. Rows are processed independently, so ids may be missing or duplicated.

    Raises:
        ValueError: The model isn't BPE with byte fallback, or it normalises text before encoding.
    """
    model_bytes = Path(model_file).read_bytes()
    prefix_counter(model_bytes)
    model = prepare_session(docs.sparkSession).sparkContext.broadcast(model_bytes)
    return docs.withColumn(
        "prefix_counts",
        map_texts(lambda texts: prefix_counter(model.value)(texts), "array<int>"),
    )


def token_count() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_counts", -1).cast("long")


def tokens_in_prefix(num_chars: Column) -> Column:
    """Return the token count of the first `num_chars` characters, or of the full text if it is shorter."""
    return get(
        "prefix_counts", least(num_chars, size("prefix_counts") - 1).cast("int")
    ).cast("long")


def max_prefix_length(max_tokens: Column) -> Column:
    """Return the length of the longest prefix within `max_tokens`. Counts are not monotonic in prefix length."""
    valid_lengths = transform(
        "prefix_counts", lambda count, length: when(count <= max_tokens, length)
    )
    return array_max(valid_lengths)


def truncate_to_tokens(max_tokens: Column) -> Column:
    """Truncate the text to its longest prefix with at most `max_tokens` tokens."""
    return F.left("text", max_prefix_length(max_tokens))


class PrefixCounter:
    """Counts the tokens in every prefix of each text in a batch."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        self._scores = {
            processor.id_to_piece(i).replace(_SPACE_MARKER, " "): processor.get_score(i)
            for i in normal_ids
        }
        self._tokens = ahocorasick.Automaton()
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for token in self._scores:
            self._tokens.add_word(token, token)
            for pair in zip(token.encode(), token.encode()[1:]):
                separable[pair] = False
        self._tokens.make_automaton()
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._is_own_encoding)
        self._steps = FragmentEncoder(separable, self._fragment_steps)

        probe = (
            "  A ﬁne\tprobe:  unquestionably 12 antidisestablishmentarian \U0001f9ea "
        )
        expected = [
            len(processor.encode(probe[:length])) for length in range(len(probe) + 1)
        ]
        if self(pa.array([probe])).to_pylist() != [expected]:
            raise ValueError(
                "Only BPE models with byte fallback and without normalisation are supported"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " "), " "
        )
        deltas = self._steps(prefixed)
        counts = deltas.values.to_numpy().astype(np.int32)
        offsets = deltas.offsets.to_numpy()
        counts[offsets[1:-1]] -= sums(counts, offsets)[:-1]
        np.cumsum(counts, out=counts)
        # Reuse the leading space's entry for the empty prefix, which has no prepended space and zero tokens.
        counts[offsets[:-1]] = 0
        return list_array(counts, offsets)

    def _fragment_steps(self, fragments: pa.Array) -> pa.ListArray:
        """Return the change in token count at each character of each fragment."""
        counts = [
            self._count_prefixes(fragment)
            for fragment in fragments.cast(pa.large_string()).to_pylist()
        ]
        counts = pa.array(counts, pa.list_(pa.int32()))
        values = counts.values.to_numpy()
        offsets = counts.offsets.to_numpy()
        deltas = np.delete(np.diff(values, prepend=0), offsets[:-1]).astype(np.int16)
        return list_array(deltas, lengths_to_offsets(np.diff(offsets) - 1))

    def _count_prefixes(self, text: str) -> list[int]:
        counts = [0]
        last_tokens = [""]
        can_follow = self._can_follow

        def apply_byte_fallback(end: int) -> None:
            for character in text[len(counts) - 1 : end]:
                counts.append(counts[-1] + len(character.encode()))
                last_tokens.append("")

        processed_chars = 0
        for end_index, token in self._tokens.iter(text):
            if end_index < processed_chars:
                continue
            if end_index > processed_chars:
                apply_byte_fallback(processed_chars := end_index)
            start = end_index + 1 - len(token)
            if can_follow(last_tokens[start], token):
                counts.append(counts[start] + 1)
                last_tokens.append(token)
                processed_chars += 1
        if processed_chars < len(text):
            apply_byte_fallback(len(text))
        return counts

    def _is_own_encoding(self, first: str, second: str) -> bool:
        """Return whether BPE (highest score first, leftmost on ties) encodes the joined tokens as the same tokens."""
        pieces = list(first + second)
        while merges := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(zip(pieces, pieces[1:]))
            if left + right in self._scores
        ]:
            _, index = min(merges)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces == ([first, second] if first else [second])


@lru_cache(maxsize=1)
def prefix_counter(model: bytes) -> PrefixCounter:
    """Return the counter for a serialised model. The counter and its fragment cache are reused across tasks."""
    return PrefixCounter(model)
