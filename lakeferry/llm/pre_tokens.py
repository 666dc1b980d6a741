"""Split text into pre-tokens, the segments whose boundaries tokenizer merges never cross."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from lakeferry.llm.batches import (
    to_byte_buffer,
    classify_bytes,
    split_at_offsets,
    positions_to_rows,
)

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# English contraction suffixes that byte-level pre-tokenizers keep attached to their apostrophe.
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def _validate_byte_level_tokenizer(definition: str) -> None:
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _validate_sentencepiece_model(definition: bytes) -> None:
    model = SentencePieceProcessor(model_proto=definition)
    probe = "  A\N{FULLWIDTH LATIN CAPITAL LETTER A}\te\N{COMBINING ACUTE ACCENT}\n "
    pieces = map(model.id_to_piece, range(len(model)))
    has_multiword_pieces = any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
    if has_multiword_pieces or model.normalize(probe) != f" {probe}".replace(
        " ", _SPACE_MARK
    ):
        raise ValueError(
            "A SentencePiece model must neither normalise text nor join words"
        )


class ByteLevelTokenizer:
    """Vectorized pre-tokenization, token counting and encoding for a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._to_symbols = normalizers.ByteLevel().normalize_str
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = (
            re.escape(text.encode())
            for text in sorted(added_tokens, key=len, reverse=True)
        )
        self._special = re.compile(b"|".join(longest_first) or b"(?!)")
        self._added = set(added_tokens)
        self._kinds: dict[str, int] = {}

    def _kind_of(self, character: str) -> int:
        """Classify a character by probing the tokenizer; its Unicode tables may differ from Python's."""
        if character not in self._kinds:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matching_classes = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + character)) == 1
            )
            self._kinds[character] = next(matching_classes, _SPACE)
        return self._kinds[character]

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of each pre-token. Special tokens are never split."""
        data, row_offsets = to_byte_buffer(texts)
        raw_bytes = data.tobytes()
        special_spans = [
            match.span()
            for start, stop in zip(row_offsets[:-1].tolist(), row_offsets[1:].tolist())
            for match in self._special.finditer(raw_bytes, start, stop)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[row_offsets] = is_hard_boundary[
            np.array(special_spans, int)
        ] = True

        char_classes = classify_bytes(data, self._kind_of)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run; a plain space joins the next pre-token.
        last_whitespace = np.flatnonzero(
            (char_classes == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True

        for match in _CONTRACTION_PATTERN.finditer(raw_bytes):
            start, stop = match.span()
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[stop - 1]
            ):
                is_boundary[start + 1], is_boundary[stop] = False, True
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False

        split_offsets = np.flatnonzero(is_boundary)
        return positions_to_rows(split_offsets[:-1], row_offsets), split_at_offsets(
            data, split_offsets
        )

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""
        if pre_token in self._added:
            return 1
        return len(self._model.tokenize(self._to_symbols(pre_token)))

    def encode(self, pre_token: str) -> list[int]:
        """Encode a pre-token as token IDs."""
        if pre_token in self._added:
            return [self._tokenizer.token_to_id(pre_token)]
        return [token.id for token in self._model.tokenize(self._to_symbols(pre_token))]


class SentencePieceTokenizer:
    """Vectorized pre-tokenization, token counting and encoding for a SentencePiece model.

    Each pre-token is a word with its leading spaces.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of each pre-token, adding the model's prefix space to texts."""
        data, row_offsets = to_byte_buffer(
            pc.replace_substring(texts, _SPACE_MARK, " ")
        )
        has_text = np.diff(row_offsets) > 0
        data = np.insert(data, row_offsets[:-1][has_text], ord(" "))
        row_offsets = row_offsets + np.append(0, has_text.cumsum())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[row_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return positions_to_rows(split_offsets[:-1], row_offsets), split_at_offsets(
            data, split_offsets
        )

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""
        return len(self.encode(pre_token))

    def encode(self, pre_token: str) -> list[int]:
        """Encode a pre-token as token IDs, dropping its first space because the model adds it back."""
        return self._model.encode(pre_token[1:]) or [
            self._model.piece_to_id(_SPACE_MARK)
        ]


def read_tokenizer_definition(path: str | Path) -> str | bytes:
    """Read and validate a byte-level BPE ``.json`` file or a SentencePiece ``.model`` file.

    Raises:
        ValueError: If this module does not support the tokenizer's pre-tokenization rules.
    """
    path = Path(path)
    if path.suffix == ".model":
        _validate_sentencepiece_model(definition := path.read_bytes())
    else:
        _validate_byte_level_tokenizer(definition := path.read_text("utf-8"))
    return definition


def load_tokenizer(
    definition: str | bytes,
) -> ByteLevelTokenizer | SentencePieceTokenizer:
    """Build a tokenizer from a definition returned by ``read_tokenizer_definition``."""
    tokenizer_cls = (
        SentencePieceTokenizer if isinstance(definition, bytes) else ByteLevelTokenizer
    )
    return tokenizer_cls(definition)
