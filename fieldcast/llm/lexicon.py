"""Aho-Corasick matching of a weighted lexicon against text normalized to undo common obfuscations."""

import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import product

import ahocorasick
import numpy as np

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digit and symbol substitutions. The digit 1 can mean i or l, so it is handled with term variants instead.
DIGIT_LETTERS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
SIGN_LETTERS = {"!": "i", "$": "s", "@": "a"}

_SPACE, _INVISIBLE = ord(" "), 0
_FOLDED_CODE_POINTS = 0x20001
_MAX_AMBIGUOUS_LETTERS = 6


@cache
def _build_fold_table() -> np.ndarray:
    """Build the code point normalization table. Out-of-range code points use the last entry, which is a letter."""
    to_latin = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    } | DIGIT_LETTERS
    to_latin = {
        homoglyph.lower(): letter for homoglyph, letter in to_latin.items()
    } | to_latin

    def fold_char(char: str) -> int:
        if unicodedata.category(char) in ("Cf", "Mn"):
            return _INVISIBLE
        normalized = unicodedata.normalize("NFKC", char)
        char = normalized if len(normalized) == 1 else char
        return ord(to_latin.get(char, char.lower()[0])) if char.isalnum() else _SPACE

    return np.array(
        [fold_char(chr(code_point)) for code_point in range(_FOLDED_CODE_POINTS)], "<u4"
    )


def _fold(text: str, table: np.ndarray) -> str:
    """Normalize `text` to lowercase words separated by single spaces, with one leading and one trailing space."""
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text)} ".encode("utf-32-le"), "<u4"
    )
    folded = table.take(code_points, mode="clip")
    for symbol, letter in SIGN_LETTERS.items():
        if symbol in text:
            positions = np.flatnonzero(code_points == ord(symbol))
            in_word = (folded[positions + 1] != _SPACE) & (
                (folded[positions - 1] != _SPACE) | (symbol == "$")
            )
            folded[positions[in_word]] = ord(letter)
    folded = folded[folded != _INVISIBLE]
    is_space = folded == _SPACE
    return " " + folded[1:][~(is_space[1:] & is_space[:-1])].tobytes().decode(
        "utf-32-le"
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and allowlisted phrases within which matches are ignored.

    Each term or exception is a word or phrase. A trailing `*` wildcard matches any suffix on the last word.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


@dataclass(frozen=True)
class Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton."""

    table: np.ndarray
    automaton: ahocorasick.Automaton

    def fold(self, text: bytes) -> str:
        """Normalize case, width, homoglyphs, leetspeak and whitespace, and remove invisible characters."""
        return _fold(text.decode(errors="replace"), self.table)

    def occurrences(self, folded_text: str) -> list[tuple[int, int, str]]:
        """Return (start, end, term) for each match not covered by an exception, by position and then longest first."""
        matches = self.automaton.iter(folded_text) if len(self.automaton) else ()
        spans = [
            (last_index + 2 - length, folded_text.index(" ", last_index), length, term)
            for last_index, (length, terms) in matches
            for term in terms
        ]
        term_spans, exception_end = [], 0
        for start, end, _, term in sorted(
            spans, key=lambda span: (span[0], span[3] is not None, -span[2])
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_spans.append((start, end, term))
        return term_spans

    def terms(self, folded_text: str) -> list[str]:
        """Return the non-overlapping terms in folded text, using leftmost-longest matching."""
        terms, previous_end = [], 0
        for start, end, term in self.occurrences(folded_text):
            if start >= previous_end:
                terms.append(term)
                previous_end = end
        return terms


def compile_matcher(terms: Iterable[str], exceptions: Iterable[str] = ()) -> Matcher:
    """Normalize the terms and exceptions the same way as input text, and build their automaton."""
    table = _build_fold_table()
    automaton = ahocorasick.Automaton()
    for phrase, term in [
        *((term, term) for term in terms),
        *((phrase, None) for phrase in exceptions),
    ]:
        folded = _fold(phrase, table)
        if folded.isspace():
            raise ValueError(f"the lexicon entry {phrase!r} has no word")
        pattern = folded.rstrip() if phrase.endswith("*") else folded
        ambiguous_positions = [i for i, letter in enumerate(pattern) if letter in "il"][
            :_MAX_AMBIGUOUS_LETTERS
        ]
        choices = [
            letter + "1" * (i in ambiguous_positions)
            for i, letter in enumerate(pattern)
        ]
        for variant in map("".join, product(*choices)):
            automaton.add_word(
                variant, (len(variant), (*automaton.get(variant, (0, ()))[1], term))
            )
    automaton.make_automaton()
    return Matcher(table, automaton)
