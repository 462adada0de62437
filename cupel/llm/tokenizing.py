"""Batch tokenization with the ``tokenizers`` library.

A byte-level BPE tokenizer splits text with a fixed regex and encodes the pieces independently.
Texts can therefore be pre-split wherever that regex is guaranteed to split. Most pieces recur, so
each is encoded once and cached. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cupel.llm.batches import lists, text_bytes

# The cache stops growing at this size. Frequent pieces appear early, so no eviction is needed.
_MAX_CACHE_BYTES = 64 << 20
_ENCODED_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.list_(pa.int32())})

# Matching pieces encode to the same ids when joined with newlines, so they can be batched into far fewer calls.
_SINGLE_WORD = r"^ ?[\pL\pN\pP]+$"
_WORDS_PER_CALL = 256


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_IS_VISIBLE = _byte_set(_VISIBLE_ASCII)
# Non-ASCII Unicode whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
_BEGINS_VISIBLE = _byte_set(
    _VISIBLE_ASCII + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))
)
_IS_LETTER = _byte_set(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)))


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, end_id: int, cache: list[pa.RecordBatch]
) -> pa.ListArray:
    """Encode each non-null text and append ``end_id``. ``cache`` stores encoded pieces between calls."""
    if _supports_presplitting(tokenizer):
        data, text_offsets = text_bytes(texts)
        is_split = _find_split_points(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        ids = _encode_pieces(tokenizer, dict_encoded.dictionary, cache).take(
            dict_encoded.indices
        )
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]
    else:
        ids = _encode_individually(tokenizer, texts)
        id_offsets = ids.offsets.to_numpy()
    return lists(
        id_offsets + np.arange(len(id_offsets)),
        np.insert(ids.values.to_numpy(), id_offsets[1:], end_id),
    )


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer uses the byte-level regex and no step crosses a :func:`_find_split_points` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level regex splits regardless of context.

    It always splits before a word's leading space, between a letter and a period or comma, and on
    both sides of a single newline between visible characters.
    """
    is_split = np.zeros(len(data) + 1, bool)
    inner = data[1:-1]
    spaces = np.flatnonzero(inner == ord(" ")) + 1
    is_split[spaces[_BEGINS_VISIBLE[data[spaces + 1]]]] = True
    punctuation = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
    is_split[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    newlines = np.flatnonzero(inner == ord("\n")) + 1
    newlines = newlines[
        _IS_VISIBLE[data[newlines - 1]] & _BEGINS_VISIBLE[data[newlines + 1]]
    ]
    is_split[newlines] = is_split[newlines + 1] = True
    return is_split


def _encode_pieces(
    tokenizer: Tokenizer, pieces: pa.Array, cache: list[pa.RecordBatch]
) -> pa.ListArray:
    """Return the token ids of distinct pieces, encoding only the cache misses."""
    cache_table = pa.Table.from_batches(cache, _ENCODED_SCHEMA)
    hits = cache_table.filter(pc.is_in(cache_table["piece"], pieces))
    misses = pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
    is_word = pc.match_substring_regex(misses, _SINGLE_WORD)
    words = misses.filter(is_word)
    non_words = misses.filter(pc.invert(is_word))
    new_batches = [
        pa.record_batch([subset, encode(tokenizer, subset)], _ENCODED_SCHEMA)
        for subset, encode in (
            (words, _encode_as_lines),
            (non_words, _encode_individually),
        )
        if len(subset)
    ]
    if cache_table.nbytes < _MAX_CACHE_BYTES:
        cache += new_batches
    encoded = pa.Table.from_batches([*hits.to_batches(), *new_batches], _ENCODED_SCHEMA)
    return encoded["ids"].combine_chunks().take(pc.index_in(pieces, encoded["piece"]))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            _encode_text(tokenizer, text)
            for text in texts.to_numpy(zero_copy_only=False)
        ],
        pa.list_(pa.int32()),
    )


def _encode_as_lines(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    (newline_id,) = _encode_text(tokenizer, "\n")
    chunks = np.array_split(
        words.to_numpy(zero_copy_only=False), -(-len(words) // _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [
            np.array(_encode_text(tokenizer, "\n".join(lines) + "\n"), np.int32)
            for lines in chunks
        ]
    )
    line_ends = np.flatnonzero(ids == newline_id)
    return lists(
        np.concatenate(([0], line_ends - np.arange(len(line_ends)))),
        np.delete(ids, line_ends),
    )
