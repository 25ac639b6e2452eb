"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from tillwise.session import register_pickle_by_value

ID_BYTES = 4

_MAX_CACHED_UNITS = 500_000
_MAX_CACHED_UNIT_LENGTH = 64

# A pre-tokenizer pattern that drops whitespace and never merges a word with what follows it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose effect on a word does not depend on the words around it.
_COMPOSE = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# UTF-8 lead bytes of non-ASCII characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_ADDED_TOKEN_PREFIXES = ("<", "[")
_PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A byte-level vocabulary maps these non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTE_MAP = dict(zip([*range(33), *range(127, 161), 173], count(256)))
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(_NON_PRINTABLE_BYTE_MAP)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, as_bytes: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids_before, ids``, preserving order and partitioning.

    ``ids`` holds the token ids of the full text, with no special tokens added by the tokenizer,
    followed by the end token. Null or empty text yields just the end token. The column is an
    ``array<int>`` or, with ``as_bytes``, one binary value of little-endian uint32s. ``ids_before``
    is the row's token offset within its partition.
    """
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    end_id = vocabulary.end_id

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        encoder, total = broadcast.value["encoder"], 0
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                if as_bytes:
                    ids_column = to_binary_array(
                        ids, lengths_to_offsets(lengths) * ID_BYTES
                    )
                else:
                    ids_column = to_list_array(ids, lengths)
                ids_before = total + lengths_to_offsets(lengths)[:-1]
                total = total + len(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids_before": ids_before,
                        "ids": ids_column,
                    }
                )

    register_pickle_by_value()
    input_df = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    id_type = "binary" if as_bytes else "array<int>"
    return input_df.mapInArrow(
        encode_partition, f"doc_id long, ids_before long, ids {id_type}"
    )


class Encoder:
    """A task-local tokenizer wrapper that caches the token ids of previously encoded words.

    Caching by word is exact for tokenizers whose tokens never span word boundaries. All other
    tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = _infer_word_rules(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        buffer = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self._words:
            is_boundary[:-1] = _mark_unit_starts(buffer, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = to_binary_array(buffer, boundaries).dictionary_encode()
        distinct_units = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_units(distinct_units), pa.large_binary())
        data, offsets = from_binary_array(encoded.take(units.indices))
        return (
            data.view("<i4"),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_BYTES,
        )

    def _encode_units(self, units: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, units))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            unit = units[index]
            encoded[index] = array(
                "i", self._ids(unit.decode(errors="replace"))
            ).tobytes()
            if (
                len(self._known) < _MAX_CACHED_UNITS
                and len(unit) <= _MAX_CACHED_UNIT_LENGTH
            ):
                self._known[unit] = encoded[index]
        return encoded

    def _ids(self, unit: str) -> list[int]:
        if not (self._words and _PLAIN_WORD.fullmatch(unit)):
            return self._tokenizer.encode_batch_fast([unit], add_special_tokens=False)[
                0
            ].ids
        # Plain words can skip pre-tokenization, which would dominate their encoding time.
        word = unit.lstrip() if self._words.drops_spaces else unit
        word = word.lower() if self._words.lowercases else word
        byte_level_word, _ = codecs.charmap_decode(
            word.encode(), "strict", _BYTE_TO_UNICODE
        )
        return [token.id for token in self._model.tokenize(byte_level_word)]


class _WordRules(NamedTuple):
    drops_spaces: bool
    lowercases: bool


def _mark_unit_starts(text: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that no token can span.

    Boundaries fall before a space followed by a visible character, on both sides of a newline
    followed by a visible character, and between a Latin-1 letter and punctuation.
    """
    data = np.frombuffer(text, np.uint8)
    visible = data > ord(" ")
    visible[text_offsets[text_offsets < len(data)]] = False
    for lead_byte in (*_WHITESPACE_LEAD_BYTES, *map(ord, _ADDED_TOKEN_PREFIXES)):
        visible &= data != lead_byte
    line_breaks = (data[:-1] == ord("\n")) & visible[1:]
    letters = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    letters[1:] |= (data[:-2] == 0xC3) & (data[1:-1] | 0x20 != 0xB7)
    starts = np.zeros(len(data), bool)
    starts[:-1] = line_breaks | (data[:-1] == ord(" ")) & visible[1:]
    starts[1:] |= (
        line_breaks | letters & np.frombuffer(text.translate(_IS_PUNCTUATION), bool)[1:]
    )
    return starts


def _infer_word_rules(definition: dict) -> _WordRules | None:
    """Infer how a byte-level tokenizer normalizes each word.

    Returns None if splitting at the ``_mark_unit_starts`` boundaries could change any token id.
    """

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        matches = (
            step["type"] == "ByteLevel" and step.get("use_regex", True) == use_regex
        )
        return matches and not step["add_prefix_space"]

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        split_chars = set(content) & set(f" \n{_PUNCTUATION}")
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            content.startswith(_ADDED_TOKEN_PREFIXES)
            and not split_chars
            and not uses_context
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [only] if is_byte_level(only, use_regex=True):
            drops_spaces, safe_normalizers = False, [_COMPOSE, _LOWERCASE]
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            last,
        ] if pattern == _WORD_PATTERN and is_byte_level(last, use_regex=False):
            drops_spaces, safe_normalizers = True, [
                _COMPOSE,
                _LOWERCASE,
                _WHITESPACE_NORMALIZER,
            ]
        case _:
            return None
    normalizers = get_steps("normalizer", "normalizers")
    is_word_local = all(normalizer in safe_normalizers for normalizer in normalizers)
    if is_word_local and all(map(is_split_safe, definition["added_tokens"])):
        return _WordRules(drops_spaces, _LOWERCASE in normalizers)
    return None
