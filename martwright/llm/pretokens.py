"""Vectorised pre-tokenization of text batches for a byte-level BPE tokenizer."""

import json
import re
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import Characters

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A ``tokenizers`` JSON definition, with pre-tokenization and token counting as separate steps.

    A pre-token is a run of letters, digits or other symbols with its leading space, an English
    contraction suffix, a run of whitespace, or a special token. Tokens never cross pre-token boundaries.
    """

    definition: str
    special_strings: tuple[str, ...]
    _classes: np.ndarray = field(
        default_factory=lambda: np.zeros(0x110000, np.uint8), repr=False
    )

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelTokenizer":
        """Load a tokenizer. Raise ``ValueError`` if it normalises its input or does not use plain byte-level splitting."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        return cls(
            definition,
            tuple(
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                )
            ),
        )

    def piece_counter(self) -> Tokenizer:
        """Return a ``Tokenizer`` configured to treat each input as a single pre-token."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""
        characters = Characters.of(texts)
        code_points = characters.codes
        classes = self._classify(characters.codes)
        is_hard_boundary = characters.text_starts()
        inside_special = np.zeros(len(code_points), bool)
        for start, end in self._special_spans(characters):
            is_hard_boundary[start] = is_hard_boundary[end : end + 1] = inside_special[
                start + 1 : end
            ] = True

        is_start = is_hard_boundary.copy()
        is_start[1:] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before non-whitespace; if it is a space, it prefixes the next run.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_hard_boundary[matches + offset]
                ]
            match_ends = matches + len(suffix) + 1
            is_start[matches + 1] = False
            is_start[match_ends[match_ends < len(code_points)]] = True
        return characters.cut(is_start & ~inside_special)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes, probing the library for each unseen code point since Unicode versions disagree on some."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNSEEN]
        ):
            matching_classes = (
                char_class
                for char_class, sample in _CHAR_CLASS_SAMPLES.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes.take(code_points)

    def _special_spans(self, characters: Characters) -> np.ndarray:
        special_regex = re.compile(
            b"|".join(re.escape(token.encode()) for token in self.special_strings)
        )
        data, spans = characters.data.tobytes(), []
        if self.special_strings and special_regex.search(data):
            text_offsets = np.append(characters.byte_offsets, len(data))[
                characters.bounds
            ]
            spans = [
                match.span()
                for text_range in pairwise(text_offsets)
                for match in special_regex.finditer(data, *text_range)
            ]
        return np.searchsorted(characters.byte_offsets, np.array(spans, np.int64))
