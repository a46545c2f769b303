"""A byte-level BPE vocabulary, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

# How byte-level tokenizers split a text into the words that are encoded separately. Taking white space in strides
# changes no match, but keeps a run of any length within the million steps that the matcher can go back.
WORD_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{2200})*\s+(?!\S)|\s+"
# The bytes that a vocabulary file writes as themselves. The others are written, in order, from U+0100 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """The id of each ordinary token by its bytes, and of each special token by its text."""

    ranks: dict[bytes, int]
    specials: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a JSON file of the ``tokenizers`` library. Any kind of tokenizer but plain byte-level BPE raises."""
    config = json.loads(Path(path).read_bytes())
    if problem := _find_unsupported_feature(config):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer: it has {problem}"
        )
    others = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    to_latin1 = {0x100 + nth: byte for nth, byte in enumerate(others)}
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    ordinary = {
        token: rank
        for token, rank in config["model"]["vocab"].items()
        if token not in specials
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in ordinary.items()
    }
    return Vocabulary(ranks, specials)


def _find_unsupported_feature(config: dict) -> str | None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    if config["normalizer"] or splitter.get("type") != "ByteLevel":
        return "a normalizer or another pre-tokenizer"
    if splitter["add_prefix_space"] or not splitter.get("use_regex", True):
        return "another way of splitting words"
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return "another kind of model"
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
        ):
            return "a special token that depends on white space"
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        None
        if merged == sorted(merged)
        else "ids that are not in the order of the merges"
    )


class Codec:
    """Encodes and decodes with a vocabulary inside a task."""

    def __init__(self, ranks: dict[bytes, int], specials: dict[str, int]) -> None:
        self._ranks, self._specials = ranks, specials
        tokens = {rank: token for token, rank in ranks.items()}
        tokens |= {rank: token.encode() for token, rank in specials.items()}
        # The place after the last id stands for every id that the vocabulary lacks.
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self.token_bytes = np.diff(
            np.frombuffer(self._tokens.buffers()[1], np.int64)[: len(self._tokens) + 1]
        )

    def encode(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text. The text of a special token becomes that token."""
        encode = self._encoding.encode_to_numpy
        specials = set(self._specials)
        return [
            encode(text.decode(), allowed_special=specials, disallowed_special=()).view(
                np.int32
            )
            for text in texts
        ]

    def decode(self, ids: np.ndarray, offsets: Sequence[int]) -> list[str]:
        """The text of each segment of ``ids``. Unknown ids are skipped, and broken characters become U+FFFD."""
        unknown = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown), ids, unknown).astype(np.int32)
        )
        _, token_offsets, data = tokens.buffers()
        ends, data = np.frombuffer(token_offsets, np.int64)[
            offsets
        ].tolist(), memoryview(data)
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(ends, ends[1:])
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )
