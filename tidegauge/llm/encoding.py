"""Fast text encoding that produces the same token IDs as the `tokenizers` library.

That library spends most of its time on normalisation, pre-tokenisation and re-encoding repeated
words. This work is skipped wherever probing the tokenizer shows that the IDs stay the same.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers

from tidegauge.llm.arrays import lengths_to_bounds
from tidegauge.llm.vocabularies import (
    TOKEN_IDS_TYPE,
    WordCache,
    decode_utf8,
    load_tokenizer,
)

_SPACING_PROBE = " It's  a\tprobe,\n\nof 12 34 spaces . "

# End of the Latin, Greek and Cyrillic code points. Their letters never combine under normalisation.
_SIMPLE_LETTERS_END = 0x530


def _make_string_encoder(tokenizer: tokenizers.Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder for arbitrary strings, with a fast path for simple words.

    Words of simple letters, optionally followed by a few punctuation marks, are passed directly to
    the tokenizer's model.
    """

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return encode
    letters = filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END)))
    letter_forms = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    letter_forms = {
        letter: form
        for letter, form in letter_forms.items()
        if pre_tokenize(f"a{letter}a") == [f"a{form}a"]
    }
    punctuation = "".join(
        char
        for char in string.punctuation
        if pre_tokenize(f"a{char}") == ["a", *pre_tokenize(char)]
    )
    if not (letter_forms and punctuation):
        return encode
    match_simple_word = re.compile(
        f"([{''.join(letter_forms)}]*+)([{re.escape(punctuation)}]{{0,8}})"
    ).fullmatch
    if any(
        match_simple_word(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return encode
    translation_table = str.maketrans(letter_forms)
    tokenize = tokenizer.model.tokenize
    encode_punctuation = lru_cache(4096)(encode)

    def encode_word(word: str) -> list[int]:
        if not (match := match_simple_word(word)):
            return encode(word)
        tokens = tokenize(match[1].translate(translation_table))
        return [token.id for token in tokens] + encode_punctuation(match[2])

    return encode_word


def text_encoder(content: bytes) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a batch encoder from the contents of a tokenizer file.

    The encoder returns the concatenated token IDs of all texts and each text's bounds within them.
    """
    tokenizer = load_tokenizer(content)
    encode = _make_string_encoder(tokenizer)

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(encode(text), np.uint32) for text in decode_utf8(texts)
        ]
        return np.concatenate(ids_per_text), lengths_to_bounds(
            [len(ids) for ids in ids_per_text]
        )

    if encode(_SPACING_PROBE) != list(chain(*map(encode, _SPACING_PROBE.split()))):
        return encode_full_texts
    cache = WordCache(lambda words: pa.array(list(map(encode, words)), TOKEN_IDS_TYPE))
    return lambda texts: cache.encode(texts)[0]
