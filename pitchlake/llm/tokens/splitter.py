"""The byte-level BPE pre-tokenization regex, compiled to a deterministic finite-state transducer."""

import sys
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
from tokenizers import Regex, normalizers

from pitchlake.llm.corpus.arrays import prefix_scan

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character classes distinguished by the pattern. END is a sentinel appended to each text.
_CharClass = IntEnum(
    "_Kind", "SIGN QUOTE DIGIT BLANK SPACE LETTER STMD RV E L END", start=0
)
_State = IntEnum(
    "_State", "START SIGNS DIGITS LETTERS BLANK SPACE QUOTE QUOTE_RV QUOTE_L", start=0
)

# Transition output flags: a word starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEFORE = 1, 2


@dataclass(frozen=True)
class PreTokenizer:
    """Vectorized matcher that splits batches of text into words (matches of ``SPLIT_PATTERN``).

    Each substring defines a state-to-state map. There are only a few dozen distinct maps, so each gets an ID,
    ``composed`` stores their composition table, and a prefix scan computes the state at each character.
    """

    kind_of_character: np.ndarray
    map_of_kind: np.ndarray
    composed: np.ndarray
    emitted: np.ndarray

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a word in a buffer of concatenated UTF-8 texts."""
        is_lead_byte = data >> 6 != 0b10
        text_ends = offsets[1:] - np.searchsorted(
            np.flatnonzero(~is_lead_byte), offsets[1:]
        )
        char_classes = self.kind_of_character.take(
            _to_code_points(data.tobytes().decode())
        )
        char_classes = np.insert(char_classes, text_ends, len(self.map_of_kind) - 1)

        prefix_maps = prefix_scan(
            self.map_of_kind.take(np.roll(char_classes, 1)),
            lambda a, b: _look_up(self.composed, a, b),
        )
        cut_flags = _look_up(self.emitted, prefix_maps, char_classes)
        is_boundary = (cut_flags & _CUT_HERE) | (
            np.roll(cut_flags, -1) & _CUT_BEFORE
        ) != 0
        is_word_start = np.zeros(len(data), bool)
        is_word_start[is_lead_byte] = np.delete(
            is_boundary, text_ends + np.arange(len(text_ends))
        )
        return is_word_start


def compile_pre_tokenizer() -> PreTokenizer:
    """Build the transducer's lookup tables from the closure of its state maps under composition."""
    generators = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    maps = list(dict.fromkeys(generators))
    for current_map in maps:
        maps += {_compose(current_map, generator) for generator in generators} - set(
            maps
        )
    map_ids = {state_map: index for index, state_map in enumerate(maps)}

    composed, emitted = np.zeros((2, 256, 256), np.uint8)
    composed[: len(maps), : len(maps)] = [
        [map_ids[_compose(first, second)] for second in maps] for first in maps
    ]
    emitted[: len(maps), : len(_CharClass)] = [
        [
            _transition(state_map[_State.START], char_class)[1]
            for char_class in _CharClass
        ]
        for state_map in maps
    ]
    return PreTokenizer(
        _build_char_class_table(),
        np.array([map_ids[generator] for generator in generators], np.uint8),
        composed,
        emitted,
    )


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, int]:
    """Return the next state and the cut flags emitted for one input character."""
    if (state, char_class) in (
        (_State.QUOTE, _CharClass.STMD),
        (_State.QUOTE_RV, _CharClass.E),
        (_State.QUOTE_L, _CharClass.L),
    ):
        return _State.START, 0
    if state == _State.QUOTE:
        contraction_states = {
            _CharClass.RV: _State.QUOTE_RV,
            _CharClass.L: _State.QUOTE_L,
        }
        return (
            (contraction_states[char_class], 0)
            if char_class in contraction_states
            else _transition(_State.SIGNS, char_class)
        )
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        next_state, cut_flags = _transition(_State.LETTERS, char_class)
        return next_state, cut_flags | _CUT_BEFORE
    if char_class == _CharClass.END:
        return _State.START, 0
    if char_class in (_CharClass.BLANK, _CharClass.SPACE):
        return _State[char_class.name], (
            0 if state in (_State.BLANK, _State.SPACE) else _CUT_HERE
        )

    run_state = {
        _CharClass.SIGN: _State.SIGNS,
        _CharClass.QUOTE: _State.SIGNS,
        _CharClass.DIGIT: _State.DIGITS,
    }.get(char_class, _State.LETTERS)
    if state in (run_state, _State.BLANK):
        return run_state, 0 if state == run_state else _CUT_BEFORE
    return _State.QUOTE if char_class == _CharClass.QUOTE else run_state, _CUT_HERE | (
        _CUT_BEFORE if state == _State.SPACE else 0
    )


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_char_class_table() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers`` rather than Python's."""
    all_chars = "".join(map(chr, range(0xD800))) + "".join(
        map(chr, range(0xE000, sys.maxunicode + 1))
    )
    char_classes = np.full(sys.maxunicode + 1, _CharClass.SIGN, np.uint8)
    for negated_pattern, char_class in (
        (r"\P{L}+", _CharClass.LETTER),
        (r"\P{N}+", _CharClass.DIGIT),
        (r"\S+", _CharClass.SPACE),
    ):
        char_classes[
            _to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(all_chars)
            )
        ] = char_class
    literal_classes = {
        "'": _CharClass.QUOTE,
        " ": _CharClass.BLANK,
        "stmd": _CharClass.STMD,
        "rv": _CharClass.RV,
        "e": _CharClass.E,
        "l": _CharClass.L,
    }
    for characters, char_class in literal_classes.items():
        char_classes[_to_code_points(characters)] = char_class
    return char_classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)
