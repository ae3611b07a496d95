"""Byte-level BPE tokenization with a per-task cache of each distinct word's token ids."""

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epitide.llm.batches import counts_to_offsets

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 64

# Bytes that may begin a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer could produce tokens that span the start of a word."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    ):
        raise ValueError(
            "only byte-level BPE that splits before each word is supported"
        )


class WordwiseEncoder:
    """Produces the same ids as running ``tokenizers`` on whole texts, several times faster.

    Byte-level BPE never merges across a space or newline that directly precedes a word, so texts
    can be split there and the token ids of each segment cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text within it."""
        words, text_starts = _split_at_word_starts(texts, self._opens_word)
        encoded = words.dictionary_encode()
        token_ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[text_starts]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        # Build the hash table on the batch's words, since the cache is much larger.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those that BPE cannot merge to reduce tokenizer calls."""
        can_concat = np.asarray(pc.match_substring_regex(words, r"^[ \n][^\pZ\pC]+$"))
        order = np.argsort(~can_concat, kind="stable")
        sorted_words = words.take(order)
        strings = sorted_words.to_numpy(zero_copy_only=False)
        concatenated = map(
            "".join, batched(strings[: can_concat.sum()], _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chain(concatenated, strings[can_concat.sum() :])
        )
        token_ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        word_ends = counts_to_offsets(pc.binary_length(sorted_words).to_numpy())
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]), word_ends
        )
        return pa.LargeListArray.from_arrays(offsets, token_ids).take(np.argsort(order))


def _split_at_word_starts(
    texts: pa.Array, is_word_start_byte: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return word segments, with their leading separators, and each text's first segment index."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int64, len(texts) + 1, texts.offset * 8
    )
    text_bytes = np.frombuffer(data_buffer, np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]

    separator_positions = np.flatnonzero(
        (text_bytes[:-1] == ord(" ")) | (text_bytes[:-1] == ord("\n"))
    )
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[
        separator_positions[is_word_start_byte[text_bytes[separator_positions + 1]]]
    ] = True
    # A separator at the end of a text never starts a word, regardless of how the next text begins.
    is_boundary[text_offsets - text_offsets[0] - 1] = False
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return segments, np.searchsorted(boundaries, text_offsets)
