"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

The symbols of all words are stored in one flat array. Each adjacent pair is packed into an integer
key, whose rank is found by binary search in the merge table's sorted keys. Each pass merges the
lowest-ranked pair in every word at once and removes words with no remaining merges from the array.

Vocabularies use the `tokenizers` library's JSON format, and token IDs and decoded text match its
output. The library is only called to normalize and pre-tokenize text containing characters recent
enough that Unicode tables differ.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tradehall.llm.corpus import map_column
from tradehall.llm.pieces import (
    BYTE_LEVEL_PATTERN,
    CHUNK_BYTES,
    UNICODE_FORMS,
    CachedPieceEncoder,
    cache_per_worker,
    flatten_steps,
)
from tradehall.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids` and `n_tokens`.

    No special tokens are added, but any that appear in the text are encoded as such. Null or empty
    text yields no tokens, and long text is never truncated. Returns one row per input row, including
    duplicates and rows with nulls. Other columns pass through unless they share an output's name.
    """
    get_tokenizer = cache_per_worker(docs.sparkSession, tokenizer_file, Tokenizer)

    def encode(texts: pa.Array) -> list:
        ids = get_tokenizer().encode(texts)
        return [ids.to_lists(), ids.lengths]

    return map_column(
        docs, encode, "token_ids array<int>, n_tokens bigint", limit=CHUNK_BYTES
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `token_ids` with decoded `text`. Null or empty arrays yield empty text; unknown IDs are skipped."""
    get_tokenizer = cache_per_worker(encoded_df.sparkSession, tokenizer_file, Tokenizer)

    def decode(id_lists: pa.ListArray) -> list:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return [
            get_tokenizer().decode(
                Ragged(
                    ids,
                    lengths_to_offsets(
                        id_lists.value_lengths().fill_null(0).to_numpy()
                    ),
                )
            )
        ]

    return map_column(encoded_df, decode, "text string", column="token_ids")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass to show what a lossy tokenizer preserves of a corpus.

    Replaces `text` with `packed_ids` (little-endian 32-bit integers) and the `decoded` text.
    """
    get_tokenizer = cache_per_worker(docs.sparkSession, tokenizer_file, Tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = get_tokenizer().encode(texts)
        return [ids.to_binary(), get_tokenizer().decode(ids)]

    return map_column(
        docs, encode_and_decode, "packed_ids binary, decoded string", limit=CHUNK_BYTES
    )


class MergeTable:
    """BPE merge rules, built from (left ID, right ID, merged ID) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys = np.concatenate([[-1], keys[order]])
        self._ranks = np.concatenate([[_NO_MERGE], order]).astype(np.int32)
        self._merged = merges[:, 2]
        # Training never ranks a merge before those that produce its inputs. If a table does, a merge
        # can create a higher-priority pair, so repeated pairs in a word must be merged one at a time.
        last_producer_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_producer_rank, merges[:, 2], np.arange(len(merges)))
        self._in_order = bool(
            (last_producer_rank[merges[:, :2]].T < np.arange(len(merges))).all()
        )

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of each word until no rule applies. Words must be non-empty."""
        output_ids = np.full(len(words.values), -1, np.int32)
        symbols = words.values.astype(np.int64)
        positions = np.arange(len(output_ids))
        lengths = words.lengths
        ranks = self._ranks_at(symbols, positions)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            repeated_min_ranks = np.repeat(min_ranks, lengths)
            active_mask = repeated_min_ranks != _NO_MERGE
            output_ids[positions[~active_mask]] = symbols[~active_mask]

            merge_indices = self._without_overlaps(
                np.flatnonzero(active_mask & (ranks == repeated_min_ranks)), offsets
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            active_mask[merge_indices + 1] = False
            ranks[merge_indices] = ranks[merge_indices - 1] = -1

            lengths = np.add.reduceat(active_mask, offsets[:-1], dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            symbols = symbols[active_mask]
            positions = positions[active_mask]
            ranks = ranks[active_mask]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks_at(symbols, stale_indices)
        return Ragged(output_ids, words.offsets).where(output_ids >= 0)

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        keys = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _without_overlaps(
        self, pair_starts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaa`, by keeping every other pair from the left."""
        if not self._in_order:
            return pair_starts[
                np.unique(
                    np.searchsorted(offsets, pair_starts, "right"), return_index=True
                )[1]
            ]
        run_starts = np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
        return pair_starts[(pair_starts - np.maximum.accumulate(run_starts)) % 2 == 0]


class Tokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Other tokenizer types raise ValueError."""

    def __init__(self, content: str):
        self._content = content
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocabulary[char] for char in alphabet])
        self._last_byte_ids = np.array([vocabulary[char + suffix] for char in alphabet])

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(
            regex.escape, sorted(self._special, key=len, reverse=True)
        )
        self._around_special = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._normalizers = [
            _build_normalizer(step) for step in flatten_steps(config["normalizer"])
        ]
        self._find_words = regex.compile(
            _get_pre_tokenizer_pattern(flatten_steps(config["pre_tokenizer"]))
        ).findall
        self.encode = CachedPieceEncoder(config, self._encode_pieces).encode

        self._decodes_bytes = config["decoder"] is not None
        self._spellings = _spellings(
            vocabulary | self._special, alphabet if self._decodes_bytes else []
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._content)

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and any(map(_is_recent_unicode, text)):
            text = (
                self._library.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            decode_byte_level = tokenizers.decoders.ByteLevel().decode
            return [
                decode_byte_level([word])
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._find_words(text)

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        words, piece_offsets, special_ids = [], [0], {}
        for piece in pieces:
            for part in self._around_special(piece):
                if part in self._special:
                    # Use a one-byte word as a placeholder for the special token.
                    special_ids[len(words)] = self._special[part]
                    words.append(" ")
                else:
                    words += self._words(part)
            piece_offsets.append(len(words))

        word_bytes = Ragged.of_texts(pa.array(words, pa.large_string()))
        symbols = self._byte_ids[word_bytes.values]
        last_byte_indices = word_bytes.offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[
            word_bytes.values[last_byte_indices]
        ]
        symbols[word_bytes.offsets[list(special_ids)]] = list(special_ids.values())
        merged = self._merges.apply(Ragged(symbols, word_bytes.offsets))
        return Ragged(merged.values, merged.offsets[piece_offsets])

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode token IDs to text. If no decoder is configured, join the tokens with spaces."""
        valid_mask = (ids.values >= 0) & (ids.values < len(self._spellings))
        ids = ids if valid_mask.all() else ids.where(valid_mask)
        tokens = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self._spellings.take(ids.values)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _is_recent_unicode(character: str) -> bool:
    """Check whether the character is unassigned in Python's tables or a combining mark newer than Unicode 3.2."""
    category = unicodedata.category(character)
    return category == "Cn" or (
        category[0] == "M" and unicodedata.ucd_3_2_0.category(character) == "Cn"
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        if token["normalized"] and config["normalizer"]:
            unsupported.append("normalized added tokens")
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer: it uses {', '.join(sorted(set(unsupported)))}"
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallbacks = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallbacks))
        for byte in range(256)
    ]


def _spellings(vocabulary: dict[str, int], alphabet: list[str]) -> pa.BinaryArray:
    """Return each token's bytes, indexed by ID. Tokens with characters outside `alphabet` use UTF-8."""
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _get_step_pattern(step: dict) -> str:
    return step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in UNICODE_FORMS:
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # `tokenizers` lowercases per character, so a sigma at the end of a word must not become final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = regex.compile(_get_step_pattern(step))
        return lambda text: pattern.sub(lambda _: step["content"], text)
    raise ValueError(f"unsupported tokenizer: it uses the normalizer {step['type']}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_PATTERN
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(_get_step_pattern(split)).groups:
            return _get_step_pattern(split)
    raise ValueError(
        "unsupported tokenizer: it does not split texts by one pattern into byte-level words"
    )
