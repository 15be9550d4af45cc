"""Cached tokenization that encodes each distinct piece of a corpus once, however often it occurs.

A *piece* is roughly a word. Texts are split only where the tokenizer is guaranteed to start a new
word, so a text's token IDs are exactly the concatenation of its pieces' token IDs.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tradehall.llm.ragged import Ragged

Tool = TypeVar("Tool")

# Larger chunks have a higher proportion of duplicate pieces.
CHUNK_BYTES = 1 << 22

# Pre-tokenizer patterns for byte-level and end-of-word BPE. Neither matches across a split made by `cut`.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

UNICODE_FORMS = ("NFC", "NFD", "NFKC", "NFKD")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_CLOSING_PUNCTUATION = '.,;:!?#$%&*)"\n'
_MEMORY_BYTES = 48 << 20


def tokenizer_path(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, file: str, build: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls `build` on the file's contents once per Python worker.

    A vocabulary is only a few megabytes. It is broadcast, so executors do not need access to the file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"content": Path(file).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = build(broadcast.value["content"])
        return broadcast.value["tool"]

    return get_or_build


def flatten_steps(component: dict | None) -> list[dict]:
    """Return the steps of a tokenizer's normalizer or pre-tokenizer, flattening nested sequences."""
    if component is None:
        return []
    if component["type"] != "Sequence":
        return [component]
    children = component.get("normalizers") or component.get("pretokenizers") or []
    return [step for child in children for step in flatten_steps(child)]


def is_splittable(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer with this JSON config is known to encode pieces independently."""
    pre_tokenizers = flatten_steps(tokenizer_config["pre_tokenizer"])
    first_step = pre_tokenizers[0] if pre_tokenizers else {"type": None}
    uses_known_pattern = (
        first_step["type"] == "ByteLevel" and first_step["use_regex"]
    ) or (
        first_step["type"] == "Split"
        and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
        and first_step["pattern"].get("Regex")
        in (BYTE_LEVEL_PATTERN, END_OF_WORD_PATTERN)
    )
    normalizes_locally = all(
        step["type"] in ("NFC", "Lowercase") or step == _WHITESPACE_NORMALIZER
        for step in flatten_steps(tokenizer_config["normalizer"])
    )
    added_tokens = tokenizer_config["added_tokens"]
    return (
        uses_known_pattern
        and normalizes_locally
        and all(
            step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
            for step in pre_tokenizers
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            len(cut(pa.array([token["content"]]))[0]) == 1 for token in added_tokens
        )
    )


def _build_split_table() -> np.ndarray:
    """Build a lookup table of whether to split between two bytes, indexed by the pair as a little-endian uint16."""
    table = np.zeros((256, 256), bool)
    table[ord(" "), 0x21:0x7F] = True
    table[
        np.ix_(list(_CLOSING_PUNCTUATION.encode()), list(string.ascii_letters.encode()))
    ] = True
    return table.ravel()


_SPLIT_TABLE = _build_split_table()


def cut(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces and each text's offset into it.

    Splits occur before a space that follows a visible ASCII character or an accented Latin letter, and
    before closing punctuation that follows an ASCII letter.
    """
    data = Ragged.of_texts(texts)
    is_boundary = np.zeros(len(data.values) + 1, bool)
    if len(data.values) > 1:
        is_boundary[1:-1] = _SPLIT_TABLE[
            np.ndarray(len(data.values) - 1, "<u2", data.values, strides=1)
        ]
        is_boundary[2:-1] |= (data.values[2:] == ord(" ")) & (data.values[:-2] == 0xC3)
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data.values, boundaries).to_binary(), np.searchsorted(
        boundaries, data.offsets
    )


class CachedPieceEncoder:
    """Encodes texts with a piece-level encoding function and caches its results.

    The cache size is bounded. When it is full, the most recently added pieces, which tend to be the
    rare ones, are evicted and re-encoded if they occur again.
    """

    def __init__(
        self, tokenizer_config: dict, encode_pieces: Callable[[list[str]], Ragged]
    ):
        self._encode_pieces = encode_pieces
        self._cuts = is_splittable(tokenizer_config)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the int32 token IDs of each text. Null texts produce no tokens."""
        if not self._cuts:
            return self._encode_pieces(
                texts.cast(pa.string()).fill_null("").to_pylist()
            )
        pieces, offsets = cut(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = Ragged.of_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Ragged(ids.values, ids.offsets[offsets])

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        while self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            num_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            uncached = pieces.take(cache_misses)
            encoded = self._encode_pieces(
                [piece.decode(errors="replace") for piece in uncached.to_numpy(False)]
            )
            self._pieces = pa.concat_arrays([self._pieces, uncached])
            self._ids = pa.concat_arrays([self._ids, encoded.to_lists()])
        return self._ids.take(cache_indices)
