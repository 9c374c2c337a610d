"""SentencePiece text normalisation that tracks the source offset of every character."""

from __future__ import annotations

import re

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as proto

from ratingshift.llm.batches import code_points
from ratingshift.llm.pieces.vocabulary import SPACE_MARK

_SPACE = ord(" ")

# Bit fields of a 32-bit double-array trie unit in a compiled character map.
_LABEL_MASK = 0x800000FF
_HAS_VALUE_FLAG = 0x100
_WIDE_OFFSET_FLAG = 0x200
_VALUE_MASK = 0x7FFFFFFF

# Maps the start byte offset of each rule match to (end offset, replacement).
Matches = dict[int, tuple[int, str]]


class CharacterMap:
    """A model's compiled rules, stored as the trie length, a trie of source bytes and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._offsets = (self._units >> 10) << np.where(
            self._units & _WIDE_OFFSET_FLAG, 8, 0
        )
        self._replacements = charsmap[trie_end:]

    def longest_matches(self, source: np.ndarray, starts: np.ndarray) -> Matches:
        """Traverse the trie from all start offsets at once and return the longest match, if any, at each."""
        if not len(self._units):
            return {}
        matches = {}
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            labels = source.take(starts + depth, mode="clip")
            nodes = nodes ^ labels
            active = (
                (self._units[nodes] & _LABEL_MASK == labels)
                & (labels > 0)
                & (starts + depth < len(source))
            )
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            has_value = self._units[nodes] & _HAS_VALUE_FLAG > 0
            nodes = nodes ^ self._offsets[nodes]
            values = self._units[nodes[has_value]] & _VALUE_MASK
            for start, value in zip(
                starts[has_value].tolist(), values.tolist(), strict=True
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[
                        value : self._replacements.index(0, value)
                    ].decode(),
                )
        return matches


class Normaliser:
    """Applies a model's character map by longest-prefix match, followed by its whitespace rules."""

    def __init__(self, model: proto.ModelProto):
        self._settings = model.normalizer_spec
        self._rules = CharacterMap(self._settings.precompiled_charsmap)
        self._mark_ends = model.trainer_spec.treat_whitespace_as_suffix
        self._space = ord(SPACE_MARK) if self._settings.escape_whitespaces else _SPACE
        symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Return the normalised text and the UTF-8 source offset of each character, plus the end offset."""
        source = text.encode()
        byte_values = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero(byte_values & 0xC0 != 0x80)
        matches = self._applied(
            source, self._rules.longest_matches(byte_values, starts)
        )
        chars, offsets = _apply_replacements(code_points(text), starts, matches)
        end = len(source)
        add_dummy_space = self._settings.add_dummy_prefix and bool(source)
        if self._settings.remove_extra_whitespaces:
            chars, offsets = _collapse_spaces(chars, offsets)
            non_space_indices = np.flatnonzero(
                (chars != _SPACE) & (chars != self._space)
            )
            length = non_space_indices[-1] + 1 if len(non_space_indices) else 0
            end = offsets[length] if length < len(offsets) else end
            chars = chars[:length]
            offsets = offsets[:length]
            add_dummy_space = add_dummy_space and length > 0
        normalised = (
            np.where(chars == _SPACE, self._space, chars)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        alignment = np.append(offsets, end)
        if not add_dummy_space:
            return normalised, alignment
        if self._mark_ends:
            return normalised + chr(self._space), np.append(alignment, end)
        start = (
            _skip_leading_spaces(source, matches)
            if self._settings.remove_extra_whitespaces
            else 0
        )
        return chr(self._space) + normalised, np.append(start, alignment)

    def _applied(self, source: bytes, matches: Matches) -> Matches:
        """Select non-overlapping matches left to right. User-defined symbols take precedence and stay unchanged."""
        if self._protected:
            matches |= {
                match.start(): (match.end(1), match[1].decode())
                for match in self._protected.finditer(source)
            }
        selected, consumed = {}, 0
        for start in sorted(matches):
            if start >= consumed:
                consumed, _ = selected[start] = matches[start]
        return selected


def _apply_replacements(
    chars: np.ndarray, offsets: np.ndarray, matches: Matches
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and source offsets after replacement. Replacement characters map to the match start."""
    if not matches:
        return chars, offsets
    starts, (ends, replacements) = list(matches), zip(*matches.values(), strict=True)
    unmatched = np.searchsorted(starts, offsets, "right") == np.searchsorted(
        ends, offsets, "right"
    )
    chars = np.concatenate([chars[unmatched], code_points("".join(replacements))])
    offsets = np.concatenate(
        [offsets[unmatched], np.repeat(starts, list(map(len, replacements)))]
    )
    order = np.argsort(offsets, kind="stable")
    return chars[order], offsets[order]


def _skip_leading_spaces(source: bytes, matches: Matches) -> int:
    position = 0
    while position < len(source):
        end, replacement = matches.get(position, (position + 1, chr(source[position])))
        if replacement != " ":
            break
        position = end
    return position


def _collapse_spaces(
    chars: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and collapse each later run to the spaces that share its first source offset."""
    is_space = chars == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(chars) + 1))
    )
    is_extra = is_space & (
        (run_start == 0) | (offsets != offsets.take(run_start, mode="clip"))
    )
    return chars[~is_extra], offsets[~is_extra]
