"""Encode text columns as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from appvitals.shipping import ship_package

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 64 << 20
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_RE = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = " It's  12 o'clock,\tnaïve\n\nCafé .\r\n(x)\x0by\x0cz "


class TextEncoder:
    """A tokenizer wrapper that caches token ids per distinct word when the vocabulary ignores whitespace.

    With any other vocabulary, texts are encoded whole. The ids match the underlying tokenizer's in both cases.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. The texts must not be null."""
        texts = texts.cast(pa.string())
        if not self._ignores_spacing:
            return self._encode_each(_decode_utf8(texts))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        text_ids, word_ids = (
            self._encode_each(texts).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return self._tokenizer.pre_tokenizer is not None and text_ids.equals(word_ids)

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """The translation table that replaces normalization and pre-tokenization for plain words.

        None if a per-character mapping does not reproduce the tokenizer's output.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for character in _LETTERS + _PUNCTUATION:
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(character) if normalizer else character
            )
            char_map[ord(character)] = "".join(piece for piece, _ in pieces)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _LETTERS + _PUNCTUATION,
            "camelCase...",
            *added_tokens,
            *(f"Café{mark}" for mark in _PUNCTUATION),
        ]
        return (
            char_map
            if self._encode_words(probes, char_map).equals(self._encode_each(probes))
            else None
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(text), np.int32) for text in texts], _TOKEN_IDS_TYPE
        )

    def _encode_words(
        self, words: list[str], char_map: dict[int, str] | None
    ) -> pa.ListArray:
        """Encode words, using a fast path for Latin letters with optional trailing punctuation.

        The fast path calls the model directly, which takes a third of the time.
        """
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            if plain_match := char_map and _PLAIN_WORD_RE.fullmatch(word):
                ids += [
                    token.id
                    for part in plain_match.groups()
                    if part
                    for token in tokenize(part.translate(char_map))
                ]
            else:
                ids += self._ids(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        """
        word_indices = pc.index_in(self._remembered["word"], words)
        cached_indices = word_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_indices] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(_decode_utf8(new_words), self._spelling)
        ids = pa.concat_arrays(
            [*self._remembered["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if self._remembered.nbytes < _MAX_CACHE_BYTES and len(new_words):
            self._remembered = pa.concat_tables(
                [self._remembered, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(
            np.argsort(np.concatenate([cached_indices, np.flatnonzero(is_new)]))
        )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast a :class:`TextEncoder` for a vocabulary file, by default the one in the ``TOKENIZER_DIR`` directory.

    The file is a few megabytes regardless of corpus size, and only needs to exist on the driver.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ship_package(spark)
    return spark.sparkContext.broadcast(TextEncoder(path.read_text(encoding="utf-8")))


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
