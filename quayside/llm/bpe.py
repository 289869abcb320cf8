"""Vectorized byte-pair encoding and decoding in numpy, matching the output of the ``tokenizers`` library.

The symbols of all unseen words in a batch are stored in one flat array. Ranks of adjacent pairs are looked
up by binary search over the sorted pair keys, and each pass merges every word's lowest-ranked pair.
The number of passes therefore depends on the most merges any word needs, not on the number of words.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    as_list,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    drop_overlapping_pairs,
)
from quayside.llm.tasks import batch_column
from quayside.llm.tokens import (
    ID_TYPE,
    WORD_PIECES,
    BatchEncoder,
    byte_level_alphabet,
    read_tokenizer_definition,
    resolve_tokenizer_path,
    supports_per_word_encoding,
)

# Byte-level pre-tokenization pattern, which attaches a leading space to the following word.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Outside Latin, Greek and Cyrillic, Unicode versions classify letters and marks differently. Matching the
# library's pre-tokenization for such text requires its own Unicode tables.
_UNSTABLE_CHAR_PATTERN = regex.compile("[^\x00-\u052f]")


class _MergeTable:
    """BPE merge rules, indexed for vectorized application to a batch of pre-tokenized pieces."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = byte_level_alphabet()
        self._inner_bytes = np.array([vocab[char] for char in alphabet])
        self._last_bytes = np.array([vocab[char + suffix] for char in alphabet])

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        table = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, self._merged = np.array(table, np.int64).reshape(-1, 3).T
        self._no_rank = len(pairs)

        # Merging all occurrences of a pair in one pass is only correct if no merge enables a lower-ranked one.
        ranks = np.arange(len(pairs))
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[self._merged] = ranks
        if (
            np.maximum(rank_by_token[left_ids], rank_by_token[right_ids]) > ranks
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")

        keys = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each position, or ``_no_rank`` at a piece's end or if it has none."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_pos]
        key_idx = np.searchsorted(self._keys, keys)
        is_pair = (
            (next_pos > positions)
            & (piece_idx[next_pos] == piece_idx[positions])
            & (self._keys[key_idx] == keys)
        )
        return np.where(is_pair, self._ranks[key_idx], self._no_rank)

    def apply(self, pieces: pa.Array) -> pa.Array:
        """Apply the merges and return each piece's token ids as binary. Pieces must be non-empty."""
        data, offsets = flatten_bytes(pieces)
        symbols = self._inner_bytes[data]
        piece_idx = offsets_to_parent_indices(offsets)
        ends = offsets[1:] - 1
        symbols[ends] = self._last_bytes[data[ends]]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, piece_idx)
        finished_symbols = [symbols[:0]]
        finished_piece_idx = [piece_idx[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, piece_idx[1:] != piece_idx[:-1]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            active = min_ranks < self._no_rank
            finished_symbols.append(symbols[~active])
            finished_piece_idx.append(piece_idx[~active])

            merge_pos = drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_pos], ranks[merge_pos], active[merge_pos + 1] = (
                self._merged[ranks[merge_pos]],
                -1,
                False,
            )
            symbols = symbols[active]
            piece_idx = piece_idx[active]
            ranks = ranks[active]
            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            new_symbol_pos = np.flatnonzero(ranks < 0)
            stale_pos = np.concatenate(
                [new_symbol_pos[new_symbol_pos > 0] - 1, new_symbol_pos]
            )
            ranks[stale_pos] = self._ranks_at(stale_pos, symbols, piece_idx)

        piece_idx = np.concatenate(finished_piece_idx)
        ids = np.concatenate(finished_symbols)[np.argsort(piece_idx, kind="stable")]
        return unflatten_bytes(
            ids.astype(ID_TYPE),
            lengths_to_offsets(np.bincount(piece_idx, minlength=len(pieces))),
        )


class _Encoder:
    """Pre-tokenizes strings into special tokens and pieces, then applies BPE merges to the distinct pieces."""

    def __init__(self, definition: dict):
        self.by_word = supports_per_word_encoding(definition)
        self._merges = _MergeTable(definition["model"])
        self._pattern = regex.compile(
            WORD_PIECES if self.by_word else _BYTE_LEVEL_SPLIT_PATTERN
        )
        specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._specials = pa.array(specials, pa.string())
        self._special_ids = unflatten_bytes(
            np.fromiter(specials.values(), ID_TYPE), np.arange(len(specials) + 1)
        )
        longest_first_pattern = "|".join(
            map(regex.escape, sorted(specials, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({longest_first_pattern or '(?!)'})")
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(definition | empty_vocab_config))

    def _cut(self, text: str) -> list[str]:
        if _UNSTABLE_CHAR_PATTERN.search(text):
            text = (
                self._library.normalizer.normalize_str(text) if self.by_word else text
            )
            return [
                text[start:stop]
                for _, (start, stop) in self._library.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        if self.by_word:
            # The library lowercases one character at a time, so a capital sigma never becomes a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._pattern.findall(text)

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for i, part in enumerate(self._special_pattern.split(text)):
            pieces += [part] if i % 2 else self._cut(part)
        return pieces

    def __call__(self, texts: list[str]) -> list[bytes]:
        piece_lists = pa.array(
            [self._pieces(text) for text in texts], pa.large_list(pa.string())
        )
        pieces = piece_lists.values.dictionary_encode()
        special_ids = self._special_ids.take(
            pc.index_in(pieces.dictionary, self._specials)
        )
        ids = pc.coalesce(special_ids, self._merges.apply(pieces.dictionary))
        data, offsets = flatten_bytes(ids.take(pieces.indices))
        return as_list(unflatten_bytes(data, offsets[piece_lists.offsets.to_numpy()]))


class _Decoder:
    """Decodes token ids, restoring the bytes for a byte-level decoder or joining with spaces if none is defined."""

    def __init__(self, definition: dict):
        self._restores_bytes = definition["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
        token_bytes: list[bytes | None] = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = self._restores_bytes and all(
                char in char_to_byte for char in token
            )
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._known = np.array([value is not None for value in token_bytes] + [False])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        unknown_pos = np.flatnonzero(~self._known[ids.clip(-1, len(self._spellings))])
        tokens = self._spellings.take(np.delete(ids, unknown_pos))
        tokens = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown_pos, offsets), tokens
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in as_list(pc.binary_join(tokens, b""))
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def batch_encoder(path: str) -> BatchEncoder:
    encoder = _Encoder(read_tokenizer_definition(path))
    return BatchEncoder(encoder, encoder.by_word)


@lru_cache(maxsize=1)
def _load_decoder(path: str) -> _Decoder:
    return _Decoder(read_tokenizer_definition(path))


def _validate_tokenizer_file(tokenizer_path: str | None) -> str:
    path = resolve_tokenizer_path(tokenizer_path)
    definition = read_tokenizer_definition(path)
    model = definition["model"]
    decoder = definition["decoder"] or _BYTE_LEVEL_CONFIG
    is_byte_level = (
        definition["normalizer"] is None
        and definition["pre_tokenizer"] == _BYTE_LEVEL_CONFIG
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in definition["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_supported = (is_byte_level or supports_per_word_encoding(definition)) and (
        model["type"],
        decoder["type"],
    ) == ("BPE", "ByteLevel")
    if any(unsupported_options) or not is_supported:
        raise ValueError(
            f"{path} is neither a plain byte-level nor a lower-casing word-level BPE tokenizer"
        )
    return path


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, replacing any existing one. Requires no shuffle.

    Texts are never truncated, and null or empty text produces an empty array. Special tokens are not
    added, but any that appear literally in the text map to their ids. Rows are encoded independently,
    so duplicate rows and nulls in other columns are preserved.
    """
    path = _validate_tokenizer_file(tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = batch_encoder(path)(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    return docs.withColumn("ids", batch_column(encode_batch, "array<int>", "text"))


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing any existing one.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    path = _validate_tokenizer_file(tokenizer_path)
    return df.withColumn(
        "decoded", batch_column(lambda ids: _load_decoder(path)(ids), "string", "ids")
    )
