"""Encode batches of texts into token ids. Each worker tokenizes each distinct pre-token once and caches its ids."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from caseflow.llm.arrays import counts_to_offsets, concat_ranges
from caseflow.llm.texts import Texts, chunks, is_space

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Maximum cache entries, at about 40 bytes each. Common pre-tokens appear early, so a full cache needs no eviction.
MAX_REMEMBERED = 800_000

# Text is split into pre-tokens where ASCII whitespace follows a visible character, or one of these follows a letter.
_PUNCTUATION = ".,;:!?#$%&*"
PRE_TOKEN_BOUNDARY = re.compile(
    rf"(?<=[^\s\x00-\x20])(?=[\x20\x09-\x0D])|(?<=[A-Za-z])(?=[{_PUNCTUATION}])"
)

_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]
# Delimits pre-tokens that are encoded in one call. It spans a pre-token boundary, so no pre-token can contain it.
_SEPARATOR = "\x00| \x01"
_PRE_TOKENS_PER_CALL = 256
_PROBE_TEXT = "It's  12345 words,\n\nsplit.\n\tÉ ́a  \n a.b end?! "


class EncodedBatch(NamedTuple):
    """Rows with their texts and token ids. Pre-token i starts at byte ``bytes_before[i]`` and token ``ids_before[i]``."""

    rows: pa.RecordBatch
    texts: Texts
    first_pre_tokens: np.ndarray
    bytes_before: np.ndarray
    ids_before: np.ndarray
    ids: np.ndarray


class _PreTokenCache(NamedTuple):
    """Cached token ids. Pre-token i maps to ``ids[bounds[i]:bounds[i + 1]]``."""

    pre_tokens: pa.BinaryArray
    bounds: np.ndarray
    ids: np.ndarray


class Encoder:
    """A tokenizer loaded from a JSON definition. It adds no special tokens and does not truncate or pad."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known = _PreTokenCache(
            pa.array([], pa.binary()), np.zeros(1, np.int32), np.empty(0, np.uint32)
        )

    @cached_property
    def n_ids(self) -> int:
        """The vocabulary size, which is also the token id of the separator."""
        return self._tokenizer.token_to_id(_SEPARATOR)

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        segments = PRE_TOKEN_BOUNDARY.split(text) if _SEPARATOR in text else [text]
        return list(chain.from_iterable(map(self._ids, segments)))

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        """Encode the ``text`` column, yielding one result per chunk of rows."""
        parts = [
            (rows, texts := Texts.of(rows["text"]), _split_pre_tokens(texts))
            for rows in chunks([batch])
        ]
        # Put the cached pre-tokens first, so they keep their dictionary indices and new ones are appended.
        encoded = pa.chunked_array(
            [self._known.pre_tokens, *(pre_tokens for *_, pre_tokens in parts)]
        ).dictionary_encode()
        codes = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )[len(self._known.pre_tokens) :]
        cache = (
            self._extended(encoded.chunks[-1].dictionary)
            if len(encoded)
            else self._known
        )
        if len(cache.pre_tokens) <= MAX_REMEMBERED:
            self._known = cache
        pa.default_memory_pool().release_unused()
        for rows, texts, pre_tokens in parts:
            part_codes = codes[: len(pre_tokens)].to_numpy()
            codes = codes[len(pre_tokens) :]
            byte_offsets = Texts.of(pre_tokens).offsets
            starts = cache.bounds[part_codes]
            counts = cache.bounds[part_codes + 1] - starts
            first_pre_tokens = np.searchsorted(byte_offsets, texts.offsets)
            ids = cache.ids[concat_ranges(starts, counts)]
            yield EncodedBatch(
                rows,
                texts,
                first_pre_tokens,
                byte_offsets,
                counts_to_offsets(counts),
                ids,
            )

    @cached_property
    def _tokenizer(self) -> "Tokenizer":
        # Import lazily, so that operators that need no tokenizer work without the package.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(self.n_ids, bool)
        if suffix:
            is_word_end[
                [
                    id_
                    for token, id_ in self._tokenizer.get_vocab(False).items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    def _ids(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _extended(self, pre_tokens: pa.BinaryArray) -> _PreTokenCache:
        """Return a cache extended to cover ``pre_tokens``, which must begin with the already cached pre-tokens."""
        cache = self._known
        uncached = pre_tokens[len(self._known.pre_tokens) :].cast(pa.string())
        is_word = (
            pc.match_substring_regex(uncached, r"^[ \n]+\pL+$").to_numpy(
                zero_copy_only=False
            )
            & self._ends_word.any()
        )
        # If the vocabulary has an end-of-word suffix, plain words need no separator, which halves their encoding cost.
        word_ids = self._joined_ids(uncached.filter(is_word), "")
        if self._ends_word[word_ids].sum() != is_word.sum():
            is_word[:], word_ids = False, word_ids[:0]
        other_ids = self._joined_ids(uncached.filter(~is_word), _SEPARATOR)
        counts = np.empty(len(uncached), np.int32)
        counts[is_word] = np.diff(np.flatnonzero(self._ends_word[word_ids]), prepend=-1)
        counts[~is_word] = (
            np.diff(np.flatnonzero(other_ids == self.n_ids), prepend=-1) - 1
        )
        ids = np.empty(counts.sum(), np.uint32)
        is_word_token = np.repeat(is_word, counts)
        ids[is_word_token], ids[~is_word_token] = (
            word_ids,
            other_ids[other_ids != self.n_ids],
        )
        offsets = np.append(
            cache.bounds, len(cache.ids) + np.cumsum(counts, dtype=np.int32)
        )
        return _PreTokenCache(pre_tokens, offsets, np.append(cache.ids, ids))

    def _joined_ids(self, pre_tokens: pa.StringArray, separator: str) -> np.ndarray:
        offsets = np.append(
            np.arange(0, len(pre_tokens), _PRE_TOKENS_PER_CALL), len(pre_tokens)
        )
        joined_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pre_tokens), separator
        )
        return np.fromiter(
            chain.from_iterable(
                self._ids(text.as_py() + separator) for text in joined_texts
            ),
            np.uint32,
        )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` JSON file and return a getter for the encoder, which each worker reuses across tasks.

    Raises ``ValueError`` if the tokenizer's tokens span pre-token boundaries.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encode = Encoder(definition).encode
    if encode(_PROBE_TEXT) != [
        token
        for pre_token in PRE_TOKEN_BOUNDARY.split(_PROBE_TEXT)
        for token in encode(pre_token)
    ]:
        raise ValueError(
            f"the tokenizer in {path} does not encode each word independently of its neighbours"
        )
    # Workers cache broadcast values, so an encoder stored in this dict persists across tasks.
    broadcast = spark.sparkContext.broadcast({"definition": definition})
    return lambda: broadcast.value.setdefault(
        "encoder", Encoder(broadcast.value["definition"])
    )


def _split_pre_tokens(texts: Texts) -> pa.BinaryArray:
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 32)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    punct_candidates = np.flatnonzero(data[1:] - np.uint8(33) < 31) + 1
    is_boundary[punct_candidates] = _IS_PUNCTUATION[data[punct_candidates]] & (
        (data[punct_candidates - 1] | 32) - np.uint8(97) < 26
    )
    is_boundary[texts.offsets] = True
    return Texts(data, np.flatnonzero(is_boundary)).to_arrow()
