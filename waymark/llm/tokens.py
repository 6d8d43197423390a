"""Tokenize documents and split their token ids into pieces that fit a context window."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waymark.llm.batches import iter_chunks
from waymark.llm.frames import broadcast_with_code, text_or_empty

ID_BYTES = 4
CACHED_WORDS = 600_000
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_LATIN_WORD = re.compile(f"[{_LETTERS}]+")
_PUNCTUATION = b"!#$%&*,.:;?"
# Normalizers whose output for a character does not depend on other words or on adjacent Latin letters.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizer that drops whitespace, keeps runs of letters intact and splits off trailing punctuation.
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Pre-tokenizer that maps bytes to characters without splitting.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_standalone_token(token: dict) -> bool:
    """Return whether an added token can neither span two words nor match inside a plain word."""
    content = token["content"]
    is_plain = set(content) <= {*_LETTERS, *_PUNCTUATION.decode()}
    return not (token["normalized"] or is_plain or any(map(str.isspace, content)))


class Encoder(dict):
    """Encodes UTF-8 text as little-endian 32-bit token ids, using a bounded per-word cache.

    Most words in a corpus are cache hits, so this is several times faster than encoding full texts.
    Caching requires that every tokenizer step is known to encode a word independently of its context.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _letters_only(self) -> Callable[[str], bytes]:
        """Fast path for runs of Latin letters, replacing normalization and pre-tokenization with a lookup table."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = [
            normalizer.normalize_str(chr(code)) if normalizer else chr(code)
            for code in range(0x100)
        ]
        if pre_tokenizer:
            char_map = [
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
                for text in char_map
            ]
        tokenize = self._tokenizer.model.tokenize
        packed_ids = [
            _pack_ids([token_id])
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        return lambda word: b"".join(
            [packed_ids[token.id] for token in tokenize(word.translate(char_map))]
        )

    @cached_property
    def works_by_word(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizers = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_stage_steps(config.get("normalizer"), "normalizers")
            )
            and pre_tokenizers[:1] == [_SPLIT_PRE_TOKENIZER]
            and all(
                _BYTE_LEVEL_PRE_TOKENIZER.items() <= step.items()
                for step in pre_tokenizers[1:]
            )
            and all(map(_is_standalone_token, config.get("added_tokens", [])))
            and not config["model"].get("dropout")
        )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, text: bytes) -> bytes:
        # Frequent words tend to be cached early, so evict the newest entries first (LIFO).
        while len(self) > CACHED_WORDS:
            for _ in range(CACHED_WORDS // 4 + 1):
                self.popitem()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        text = stripped.decode(errors="replace")
        if not (stripped.isalpha() or _LATIN_WORD.fullmatch(text)):
            ids = self._whole(word.decode(errors="replace"))
        elif stripped == word:
            ids = self._letters_only(text)
        else:
            ids = self[stripped] + self[word[len(stripped) :]]
        if len(word) <= 32:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return (
            self._by_word(text)
            if self.works_by_word
            else self._whole(text.decode(errors="replace"))
        )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split it into pieces of at most ``max_length`` tokens.

    Returns (id, piece, start, length, ids), where ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_path`` is a ``tokenizers`` library file, needed only on the driver. A null or empty text yields
    just ``eos_token_id``. Every row produces its own pieces, including duplicates and rows with a null id.
    Other columns are ignored. No shuffle is required.
    """
    # Python workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pieces = []
            for row_idx, text in enumerate(chunk["text"].to_pylist()):
                ids = broadcast_encoder.value.encode(text) + _pack_ids([eos_token_id])
                for piece_idx, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    piece_bytes = ids[
                        start * ID_BYTES : (start + max_length) * ID_BYTES
                    ]
                    pieces.append(
                        (
                            row_idx,
                            piece_idx,
                            start,
                            len(piece_bytes) // ID_BYTES,
                            piece_bytes,
                        )
                    )
            row_indices, piece_indices, *rest = zip(*pieces)
            columns = [
                chunk["id"].take(list(row_indices)),
                pa.array(piece_indices, pa.int32()),
                *map(pa.array, rest),
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)
