"""Broadcast public tokenizer vocabularies to executors and cache word encodings."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tidegauge.llm.arrays import dense_ranks
from tidegauge.llm.words import as_text_buffer, find_words, hash_spans

Built = TypeVar("Built")

# Maps words to one list of token ids per word.
Encoder = Callable[[list[str]], pa.Array]
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_SLOTS = 1 << 21
CACHED_ID_BYTES = 1 << 24
_WORDS_PER_CALL = 256


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *paths: str
) -> Callable[[], Built]:
    """Return a getter that calls `build(*file_contents)` once per Python worker and caches it.

    The files are read on the driver and broadcast, so executors need no local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"files": [Path(path).read_bytes() for path in paths]}
    )

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["files"])
        return broadcast.value["built"]

    return get_or_build


def load_tiktoken(content: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "vocabulary", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_sentencepiece(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def load_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def decode_utf8(column: pa.Array) -> list[str]:
    """Decode a binary array to strings. Invalid UTF-8 bytes become replacement characters."""
    return [
        value.decode(errors="replace")
        for value in column.to_numpy(zero_copy_only=False)
    ]


class WordCache:
    """Encodes texts word by word with one or more vocabularies, caching each word's token ids.

    Words repeat so often in natural text that this is several times faster than encoding whole
    texts. The cache is keyed by 64-bit word hash. On a slot collision, or when the cache is full,
    the word is encoded again in the next batch.
    """

    def __init__(self, *encoders: Encoder) -> None:
        self._encoders = encoders
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._ids = [pa.array([[]], TOKEN_IDS_TYPE) for _ in encoders]

    def encode(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per vocabulary, the concatenated token ids of all texts and each text's offsets."""
        texts = as_text_buffer(column)
        starts, ends, bounds = find_words(texts)
        hashes = hash_spans(texts.data, starts, ends)
        slots = (hashes & (len(self._slots) - 1)).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(self._hashes[entries] != hashes)
        ranks, first_indices = dense_ranks(hashes[misses])
        entries[misses], unique_misses = (
            len(self._hashes) + ranks,
            misses[first_indices],
        )

        data = texts.data.tobytes()
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        words = [data[start:end].decode(errors="replace") for start, end in spans]
        word_batches = [
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        extended_ids = [
            pa.concat_arrays([cached_ids, *map(encode, word_batches)])
            for cached_ids, encode in zip(self._ids, self._encoders)
        ]
        if extended_ids[0].nbytes <= CACHED_ID_BYTES:
            self._ids, self._hashes = extended_ids, np.append(
                self._hashes, hashes[unique_misses]
            )
            insertable = unique_misses[self._slots[slots[unique_misses]] == 0]
            self._slots[slots[insertable]] = entries[insertable]

        encoded = (ids.take(entries) for ids in extended_ids)
        return [
            (np.asarray(ids.values), np.int64(ids.offsets.take(bounds)))
            for ids in encoded
        ]
