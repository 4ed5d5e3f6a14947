"""A byte-level BPE vocabulary, read from the JSON format of the tokenizers library."""

import json
import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex

from halfstar.llm.tokens.merges import MergeTable

# The implicit split pattern of a ByteLevel pre-tokenizer, and the pattern for vocabularies with an end-of-word suffix.
# In both, a space that follows a non-whitespace character starts a new word.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Vocabulary files map visible Latin-1 bytes to themselves, and all other bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}


@dataclass(frozen=True)
class Vocabulary:
    """All state needed for encoding and decoding. Its size is fixed by the file, so it is serialized with the tasks."""

    normalizers: list[Callable[[str], str]]
    word_pattern: str
    special_ids: dict[str, int]
    inner_byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merges: MergeTable
    # Indexed by token id: the text bytes each token represents, and its decoded output.
    contents: pa.BinaryArray
    renderings: pa.BinaryArray
    separator: bytes

    @classmethod
    def load(cls, path: str | Path, base_dir: str | None = None) -> Self:
        """Load a tokenizer file, resolving a relative `path` against `base_dir` (default: $TOKENIZER_DIR).

        Raises ValueError if the file uses an unsupported feature, so that token ids never silently differ.
        """
        spec = json.loads(
            Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
                encoding="utf-8"
            )
        )
        model, decoder = spec["model"], spec["decoder"]
        _check_supported(spec)
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        contents = [
            (
                token.encode()
                if token in special_ids
                else _token_to_bytes(token, word_suffix)
            )
            for token in tokens
        ]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            normalizers=[
                _build_normalizer(step)
                for step in _get_steps(spec["normalizer"], "normalizers")
            ],
            word_pattern=_get_word_pattern(
                _get_steps(spec["pre_tokenizer"], "pretokenizers")
            ),
            special_ids=special_ids,
            inner_byte_ids=np.array([ids[char] for char in _BYTE_TO_UNICODE], np.int32),
            final_byte_ids=np.array(
                [ids[char + word_suffix] for char in _BYTE_TO_UNICODE], np.int32
            ),
            merges=MergeTable.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            contents=pa.array(contents, pa.binary()),
            renderings=pa.array(contents if decoder else tokens, pa.binary()),
            separator=b"" if decoder else b" ",
        )


def _token_to_bytes(token: str, word_suffix: str) -> bytes:
    return token.removesuffix(word_suffix).translate(_UNICODE_TO_BYTE).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain BPE models are supported.")
    if decoder and (decoder["type"] != "ByteLevel" or model["end_of_word_suffix"]):
        raise ValueError(f"Unsupported decoder: {decoder}")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            raise ValueError(f"Unsupported added token: {token}")


def _get_steps(spec: dict | None, key: str) -> list[dict]:
    return [] if spec is None else spec.get(key, [spec])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+" as pattern},
            "content": " ",
        }:
            return partial(regex.compile(pattern).sub, " ")
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
