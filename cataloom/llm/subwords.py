"""Splits texts into lowercase words and encodes them as subword ids from a published vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from contextlib import suppress
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from cataloom.llm.arrays import TokenizedTexts, as_bytes, to_list_array, split_words

# End-of-text sentinel appended to every text. No other word is empty.
END = ""

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken takes quadratic time in word length, so longer words use this module's BPE instead.
_LONGEST_PLAIN_WORD = 2048
# No subword spans two words of visible characters, so they can be batch-encoded as one text.
_VISIBLE_WORD = r"^[\p{L}\p{M}\p{N}\p{P}\p{S}]+$"


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE ranks file, by default the multilingual one in ``TOKENIZER_DIR``.

    Only the calling process needs the file. One extra token id is added for :data:`END`.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary, or name its folder in TOKENIZER_DIR."
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{_DEFAULT_VOCABULARY}"
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        path,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def split_words_with_end_token(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words, lowercasing A-Z and appending :data:`END` to each text."""
    distinct, codes, bounds = split_words(pc.ascii_lower(texts))
    end_code = distinct.index(END).as_py()
    if end_code < 0:
        end_code = len(distinct)
        distinct = pa.concat_arrays([distinct, pa.array([END], distinct.type)])
    return TokenizedTexts(
        distinct,
        np.insert(codes, bounds[1:], end_code),
        bounds + np.arange(len(bounds)),
    )


def encode_words(words: pa.Array, vocabulary: tiktoken.Encoding) -> pa.ListArray:
    """Return the subword ids of each word, encoded with a leading space."""
    is_visible = pc.match_substring_regex(words, _VISIBLE_WORD).to_numpy(
        zero_copy_only=False
    )
    is_batchable = is_visible & (
        pc.binary_length(words).to_numpy() <= _LONGEST_PLAIN_WORD
    )
    batched_ids = _encode_words_batched(words.filter(is_batchable), vocabulary)
    individual_ids = _encode_words_individually(words.filter(~is_batchable), vocabulary)
    indices = (
        np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(batched_ids) + np.cumsum(~is_batchable),
        )
        - 1
    )
    return pa.concat_arrays([batched_ids, individual_ids]).take(indices)


def _encode_words_batched(
    words: pa.Array, vocabulary: tiktoken.Encoding
) -> pa.ListArray:
    """Encode words in one call and split the result before each subword with a leading space."""
    text = b" ".join([b"", *as_bytes(words)]).decode()
    ids = np.array(vocabulary.encode_ordinary(text), np.int32)
    distinct_ids = np.flatnonzero(np.bincount(ids)).tolist()
    is_word_start = np.zeros(vocabulary.n_vocab, bool)
    is_word_start[distinct_ids] = [
        token.startswith(b" ") for token in vocabulary.decode_tokens_bytes(distinct_ids)
    ]
    return to_list_array(
        ids, np.diff(np.flatnonzero(is_word_start[ids]), append=len(ids))
    )


def _encode_words_individually(
    words: pa.Array, vocabulary: tiktoken.Encoding
) -> pa.ListArray:
    ids_per_word = [
        _encode_word(word.decode(errors="replace"), vocabulary)
        for word in as_bytes(words)
    ]
    ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
    return to_list_array(ids, np.fromiter(map(len, ids_per_word), np.int64))


def _encode_word(word: str, vocabulary: tiktoken.Encoding) -> list[int]:
    if word == END:
        return [vocabulary.eot_token]
    if len(word) <= _LONGEST_PLAIN_WORD:
        return vocabulary.encode_ordinary(f" {word}")
    pieces = regex.findall(_SPLIT_PATTERN, f" {word}")
    return [
        token_id
        for piece in pieces
        for token_id in _byte_pair_encode(piece.encode(), vocabulary)
    ]


def _byte_pair_encode(piece: bytes, vocabulary: tiktoken.Encoding) -> list[int]:
    """Apply byte-pair encoding using a heap, merging pairs by rank and leftmost first on ties."""
    # Index each token by both its start and end offsets.
    ends = {start: start + 1 for start in range(len(piece))}
    starts = {end: start for start, end in ends.items()}
    merge_heap = []

    def push_merge_candidate(boundary: int) -> None:
        with suppress(KeyError):
            start, end = starts[boundary], ends[boundary]
            rank = vocabulary.encode_single_token(piece[start:end])
            heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, len(piece)):
        push_merge_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if (starts.get(boundary), ends.get(boundary)) == (start, end):
            del starts[boundary], ends[boundary]
            ends[start], starts[end] = end, start
            push_merge_candidate(start)
            push_merge_candidate(end)
    return [
        vocabulary.encode_single_token(piece[start:end]) for start, end in ends.items()
    ]
