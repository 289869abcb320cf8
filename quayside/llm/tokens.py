"""Tokenization with the ``tokenizers`` library, cached per distinct word when that gives identical results.

Each text's token ids are packed into one binary value of little-endian uint32s, the format training loaders read.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import as_list, unflatten_bytes, flatten_bytes
from quayside.llm.words import WordBatch

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Cache size limit per Python worker: enough for about a million words and their token ids.
REMEMBERED_BYTES = 36 << 20

# The pipeline of a tokenizer that lowercases, drops whitespace, and splits letters from digits and symbols.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PIECES},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, all of which remain letters in the pipeline above.
_PLAIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(path: str | None) -> str:
    """Return ``path``, or the default tokenizer in ``TOKENIZER_DIR``. The path must exist on every executor."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_tokenizer_definition(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]


def supports_per_word_encoding(definition: dict) -> bool:
    """Check that the tokenizer is case-insensitive and that encoding word by word matches encoding the full text."""
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRETOKENIZERS}
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split plain Latin-1 words in two: "Port," becomes "port" and ",". Any other word yields itself and ""."""
    data, offsets = flatten_bytes(words)
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(
        stripped, f"^{_PLAIN_LETTERS.pattern}$"
    ).to_numpy(zero_copy_only=False)
    part_offsets = np.repeat(offsets, 2)[1:]
    part_offsets[1::2] = np.where(
        is_plain, offsets[:-1] + pc.binary_length(stripped).to_numpy(), offsets[1:]
    )
    parts = unflatten_bytes(data, part_offsets).view(pa.string())
    return pc.if_else(np.repeat(is_plain, 2), pc.ascii_lower(parts), parts)


class BatchEncoder:
    """Encodes batches of texts using ``encode``, which maps strings to packed token ids.

    If ``by_word`` is set, results are cached per word and ``encode`` receives only cache misses.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], by_word: bool):
        self._encode, self._by_word = encode, by_word
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self._by_word:
            data, offsets = self._encode_words(WordBatch(texts))
        else:
            full_texts = as_list(texts.cast(pa.string()).fill_null(""))
            data, offsets = flatten_bytes(
                pa.array(self._encode(full_texts), pa.large_binary())
            )
        token_ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        data, offsets = flatten_bytes(
            self._recall(parts.dictionary).take(parts.indices)
        )
        data, offsets = flatten_bytes(
            unflatten_bytes(data, offsets[::2]).take(words.codes)
        )
        return data, offsets[words.offsets]

    def _recall(self, parts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Arrow builds a hash table on every lookup, so use the batch, which is smaller, as the build side.
        part_indices = pc.index_in(self._words, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null()] = np.flatnonzero(
            part_indices.is_valid()
        )
        cache_misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        new_ids = pa.array(self._encode(as_list(cache_misses)), pa.binary())
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def library_encoder(path: str) -> BatchEncoder:
    """Load an encoder from a tokenizer file, without truncation, padding or added special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = supports_per_word_encoding(read_tokenizer_definition(path))
    model = tokenizer.model
    alphabet = byte_level_alphabet()

    def tokenize(text: str) -> list[int]:
        if by_word and _PLAIN_LETTERS.fullmatch(text):
            # Fast path: the word is a single pre-token, so skip the preprocessing that would dominate the runtime.
            return [
                token.id
                for token in model.tokenize(
                    text.lower().encode().decode("latin-1").translate(alphabet)
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(strings: list[str]) -> list[bytes]:
        return [
            struct.pack(f"<{len(token_ids)}I", *token_ids)
            for token_ids in map(tokenize, strings)
        ]

    return BatchEncoder(encode, by_word)
