"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from lotwise.llm.documents import make_text_udf, sanitise_text
from lotwise.llm.texts import TextBatch, build_list_array

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "pieces ARRAY<STRUCT<piece: INT, start: LONG, length: LONG, ids: BINARY>>"
)
_MAX_CACHE_WORDS = 2**20
_MAX_CACHE_BYTES = 2**25
_BLANKS, _STOPS = b" \t\n\r", b".,;:!?"
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds the token ids as little-endian uint32, and each document ends with `eos_id`. Only
    documents longer than `capacity` are split. Every piece but the first is full, so the end of the
    document keeps the most context.

    A null or empty text yields one piece containing only `eos_id`. Duplicate rows each yield their
    own pieces, null ids are preserved, other columns are dropped, and empty input yields no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence needs a positive capacity")
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batch(texts: pa.Array) -> dict:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        row = segment_ids(lengths_to_offsets(n_pieces))
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = doc_lengths[row] - (n_pieces[row] - 1 - piece) * capacity
        length = np.minimum(stop, capacity)
        packed_ids = TextBatch(
            ids.tobytes(), lengths_to_offsets(length) * ID_TYPE.itemsize
        ).to_arrow()
        fields = {
            "piece": piece,
            "start": stop - length,
            "length": length,
            "ids": packed_ids,
        }
        return {"pieces": build_list_array(row, len(texts), fields)}

    encoded_df = docs.select(
        "doc_id",
        make_text_udf(tokenize_batch, _PIECES_SCHEMA)(sanitise_text()).alias("encoded"),
    )
    return encoded_df.select("doc_id", F.inline_outer("encoded.pieces"))


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word within a task.

    Texts are split only at boundaries where byte-level pre-tokenization is guaranteed to split too.
    Tokenizers with any other pre-tokenization receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._splits = _splits_at_words(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = TextBatch.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._splits:
            is_boundary[_find_word_ends(texts)] = True
        boundaries = np.flatnonzero(is_boundary)
        word_ids, distinct_words = TextBatch(texts.data, boundaries).numbered()
        cache_idx = self._entries(distinct_words)
        starts = self._offsets[cache_idx][word_ids]
        counts = np.diff(self._offsets)[cache_idx][word_ids]
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        return self._ids[concat_ranges(starts, counts)], offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._words) > _MAX_CACHE_WORDS or self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        ids = self._ask(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.append(
            self._offsets, len(self._ids) + ids.offsets.to_numpy()[1:]
        )
        self._ids = np.append(self._ids, ids.values.to_numpy()).astype(
            ID_TYPE, copy=False
        )
        return cache_idx

    def _ask(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize each word.

        A plain word is a single pre-token, so it goes directly to the model at a third of the cost.
        """
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encode = self._tokenizer.encode
        tokenize = self._tokenizer.model.tokenize
        byte_to_unicode = _byte_level_code_points()
        plain_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        ids = (
            (
                [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(byte_to_unicode)
                    )
                ]
                if is_plain and self._splits
                else encode(word.decode(), add_special_tokens=False).ids
            )
            for word, is_plain in zip(words.to_numpy(False), plain_mask.to_numpy(False))
        )
        return pa.array(ids, pa.large_list(pa.uint32()), size=len(words))


def _splits_at_words(config: dict) -> bool:
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        required_settings.items() <= (config["pre_tokenizer"] or {}).items()
        and config["normalizer"] is None
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(_BLANKS + _STOPS)
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets at which words end.

    A word ends at whitespace after a visible one- or two-byte character, or at punctuation after a
    Latin-1 letter.
    """
    class_table = bytes((byte in _BLANKS) + 2 * (byte in _STOPS) for byte in range(256))
    byte_classes = np.frombuffer(texts.data.translate(class_table), np.uint8)
    candidates = np.flatnonzero(byte_classes[2:] != 0) + 2
    prev_byte = texts.symbols()[candidates - 1]
    lead_byte = texts.symbols()[candidates - 2]
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_letter |= (lead_byte == 0xC3) & ~np.isin(
        prev_byte, [char.encode()[1] for char in "×÷"]
    )
    return candidates[np.where(byte_classes[candidates] == 1, is_visible, is_letter)]


def _byte_level_code_points() -> list[int]:
    """Return the byte-to-code-point table used by byte-level vocabularies.

    Space and the bytes that are unprintable in Latin-1 map to code points starting at 256.
    """
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        256 + unprintable.index(byte) if byte in unprintable else byte
        for byte in range(256)
    ]
