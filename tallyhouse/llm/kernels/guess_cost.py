"""Estimate password strength from the minimum-cost segmentation into patterns that an attacker would try.

The idea is from Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of
the number of guesses), so they are additive across consecutive segments.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from math import comb, log2
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24

# Unshifted and shifted rows of a US keyboard; each row is offset half a key to the right of the one above.
_KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD, _SHIFTED)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_KEY_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Map common leetspeak digits and symbols back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3105$7!", "aaeiossti")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
_OTHER_CHARACTERS = 100

_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)\d\d"
_YEARS = 200
_DATE_PATTERNS = [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), log2(366 * _YEARS * 6))
    for year in (_YEAR, r"\d\d")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
] + [(re.compile(rf"(?=({_YEAR}))"), log2(_YEARS))]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{LONGEST_WORD}}}{lazy})\1+", re.DOTALL) for lazy in ("?", "")
]
_SEPARATOR_PATTERN = re.compile(r"[-_. ]")
_SHORTEST_WALK, _LONGEST_PARTIAL_WALK = 3, 12
# Limits how many matches are held in memory at once; real passwords are far shorter than one block.
_BLOCK_CHARACTERS = 1 << 13
# Per-segment penalty: the attacker must also guess where one pattern ends and which comes next.
SEGMENT_BITS = 1.0


class Segment(NamedTuple):
    """A span of a value, the pattern it matches, and its guess cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using a word list ordered from most to least likely."""

    def __init__(self, words: Sequence[str]):
        self._word_bits = {
            word: log2(rank) for rank, word in enumerate(dict.fromkeys(words), 2)
        }
        self._word_starts = {
            variant[:SHORTEST_WORD] for word in words for variant in (word, word[::-1])
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost, or 0 for an empty value. Very long values are scored in blocks."""
        blocks = (
            value[start : start + _BLOCK_CHARACTERS]
            for start in range(0, len(value), _BLOCK_CHARACTERS)
        )
        return sum(
            (
                segment.bits + SEGMENT_BITS
                for block in blocks
                for segment in self.segmentation(block)
            ),
            0.0,
        )

    def segmentation(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation into pattern matches and brute-force spans, in linear time."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits(value)
        # Track the cost and last segment of each prefix, and the best start so far for a brute-force span.
        costs = [0.0]
        last_segments = [None]
        brute_force_start = 0
        for end in range(1, len(value) + 1):
            brute_force = Segment(
                brute_force_start,
                end,
                "brute force",
                (end - brute_force_start) * bits_per_char,
            )
            best = min(
                [brute_force, *matches_by_end.pop(end, ())],
                key=lambda seg: costs[seg.start] + seg.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            last_segments.append(best)
            if costs[end] < costs[brute_force_start] + brute_force.bits:
                brute_force_start = end
        segments = [last_segments[-1]]
        while segments[-1]:
            segments.append(last_segments[segments[-1].start])
        return segments[-2::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all spans that match a word, separator, date, repeat, keyboard walk or sequence."""
        separators = (
            Segment(*match.span(), "joiner", 0.0)
            for match in _SEPARATOR_PATTERN.finditer(value)
        )
        dates = (
            Segment(*match.span(1), "date", bits)
            for regex, bits in _DATE_PATTERNS
            for match in regex.finditer(value)
        )
        keyboard_walks = _find_walk_segments(
            [_key_step(*pair) for pair in pairwise(value)],
            "keyboard walk",
            len(_KEY_STEPS),
        )
        sequences = _find_walk_segments(
            [_alphabet_step(*pair) for pair in pairwise(value)], "sequence", 2
        )
        return chain(
            self._words(value),
            separators,
            dates,
            self._repeats(value),
            keyboard_walks,
            sequences,
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = (
            value.lower()
            if len(value.lower()) == len(value)
            else value.translate(_ASCII_LOWER)
        )
        for normalized in dict.fromkeys(
            [lowered, lowered.translate(_LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(value)):
                if normalized[start : start + SHORTEST_WORD] not in self._word_starts:
                    continue
                for end in range(
                    start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
                ):
                    word = normalized[start:end]
                    for reversal_bits, variant in enumerate((word, word[::-1])):
                        if variant in self._word_bits:
                            leet_bits = sum(
                                a != b for a, b in zip(word, lowered[start:end])
                            )
                            bits = (
                                self._word_bits[variant]
                                + reversal_bits
                                + leet_bits
                                + _case_bits(value[start:end])
                            )
                            yield Segment(start, end, "word", bits)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in chain.from_iterable(
            pattern.finditer(value) for pattern in _REPEAT_PATTERNS
        ):
            yield Segment(
                *match.span(),
                "repeat",
                self.bits(match[1]) + log2(len(match[0]) / len(match[1])),
            )


def brute_force_bits(value: str) -> float:
    """Return the per-character cost of brute-forcing the character classes used in the value."""
    chars = set(value)
    charset_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(
        max(charset_size + _OTHER_CHARACTERS * bool(chars.difference(*_ALPHABETS)), 2)
    )


def _case_bits(word: str) -> float:
    num_upper = sum(map(str.isupper, word))
    return (
        1.0
        if word.isupper() or (num_upper == 1 and word[0].isupper())
        else log2(comb(len(word), num_upper))
    )


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    step = tuple(
        after - before
        for before, after in zip(_KEY_POSITIONS[first], _KEY_POSITIONS[second])
    )
    return step if step in _KEY_STEPS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None


def _find_walk_segments(
    steps: list, pattern: str, num_directions: int
) -> Iterator[Segment]:
    """Yield runs of adjacent keys or characters and their short subspans, scored by start key, length and turns."""
    for is_walk, run in groupby(range(len(steps)), key=lambda i: steps[i] is not None):
        if not is_walk:
            continue
        positions = list(run)
        run_start, run_end = positions[0], positions[-1] + 2
        subspans = {
            (start, min(start + length, run_end))
            for start in positions
            for length in range(_SHORTEST_WALK, _LONGEST_PARTIAL_WALK + 1)
        }
        for start, end in sorted(subspans | {(run_start, run_end)}):
            if end - start >= _SHORTEST_WALK:
                turns = sum(1 for _ in groupby(steps[start : end - 1]))
                yield Segment(
                    start,
                    end,
                    pattern,
                    log2(len(_KEY_POSITIONS) * (end - start))
                    + turns * log2(num_directions),
                )
