"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation (after Wheeler, 2016).

Costs are log10 guess counts, so the costs of consecutive segments are additive. Patterns either have bounded length
or are maximal runs, which keeps the running time linear in the length of the value.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

# Common passwords, followed by placeholders used in documentation, most likely first.
COMMON_WORDS = """
    password 123456 qwerty admin letmein welcome secret changeme login master test guest root user default pass
    iloveyou monkey dragon football baseball sunshine princess shadow superman batman trustno1 hello freedom whatever
    starwars computer internet access love money summer winter spring autumn soccer hockey hunter ranger tiger
    michael jennifer jordan thomas robert daniel jessica charlie andrew matthew ashley nicole george pepper ginger
    cookie cheese orange banana apple purple silver golden flower horse correct battery staple
    your here enter insert replace placeholder example sample dummy demo temp redacted hidden removed required
    optional missing invalid incorrect expired unknown undefined none null empty true false string value token key
    api auth private public name new old the this not set foo bar todo
""".split()

# US keyboard rows as (unshifted keys, shifted keys, offset from the left edge in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, offset + column, shifted)
    for row, (*layers, offset) in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
# Leetspeak substitutions. There are two tables because "1" can mean either "i" or "l".
_LEET_TABLES = [str.maketrans("@4830$57!1", f"aabeossti{letter}") for letter in "il"]

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERNS = [
    re.compile(rf"{first}([-/._]?){second}(?:\1){third}")
    for first, second, third in _DATE_ORDERS
]
_YEAR_SEARCH_SPACE = 100
_REPEAT_PATTERNS = [
    re.compile(pattern, re.DOTALL) for pattern in (r"(.{1,32}?)\1++", r"(.{2,32})\1++")
]
# An attacker must also guess which pattern type comes next.
_SEGMENT_PENALTY = math.log10(5)


class Segment(NamedTuple):
    """A substring matched as a ``word``, ``date``, ``repeat``, ``keyboard`` walk or ``brute_force`` span."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Estimates guess costs for an attacker who tries ``words`` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word.lower(): rank for rank, word in reversed(list(enumerate(words, 1)))
        }
        self._prefixes = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost and its segmentation. Ties favour patterns over brute force; ``""`` costs 0."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        cost_per_char = brute_force_cost_per_char(value)
        min_costs = [-_SEGMENT_PENALTY]
        best_segments = [None]
        span_start = 0
        for end in range(1, len(value) + 1):
            # Only the cheapest brute-force span ending here matters, so track just its start index.
            if (
                min_costs[end - 1]
                < min_costs[span_start] + (end - 1 - span_start) * cost_per_char
            ):
                span_start = end - 1
            candidates = [
                *segments_by_end.pop(end, ()),
                Segment(
                    "brute_force", span_start, end, (end - span_start) * cost_per_char
                ),
            ]
            best_segments.append(
                min(
                    candidates,
                    key=lambda segment: min_costs[segment.start] + segment.cost,
                )
            )
            min_costs.append(
                min_costs[best_segments[end].start]
                + best_segments[end].cost
                + _SEGMENT_PENALTY
            )
        segments, end = [], len(value)
        while end:
            segments.append(best_segments[end])
            end = best_segments[end].start
        return max(0.0, min_costs[-1]), segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all word, date, repeat and keyboard walk matches in the value. Matches may overlap."""
        return chain(
            self._words(value),
            _find_dates(value),
            self._repeats(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys(
            [lowered, *(lowered.translate(table) for table in _LEET_TABLES)]
        ):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value) and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._ranks:
                        num_substitutions = sum(
                            original != decoded
                            for original, decoded in zip(lowered[start:end], word)
                        )
                        guesses = (
                            self._ranks[word]
                            * _count_case_variants(value[start:end])
                            * 2**num_substitutions
                        )
                        yield Segment("word", start, end, math.log10(guesses))
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in chain.from_iterable(
            pattern.finditer(value) for pattern in _REPEAT_PATTERNS
        ):
            unit_cost, _ = self.cheapest(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                unit_cost + math.log10(len(match[0]) // len(match[1])),
            )


def brute_force_cost_per_char(value: str) -> float:
    """Return the per-character cost of a brute-force search over only the character classes used in the value."""
    if re.fullmatch("[0-9]*", value):
        return 1.0
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        return math.log10(16)
    char_classes = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))
    return math.log10(
        sum(size for pattern, size in char_classes if re.search(pattern, value))
    )


def _count_case_variants(word: str) -> int:
    num_upper = sum(map(str.isupper, word))
    num_lower = sum(map(str.islower, word))
    if not num_upper:
        return 1
    if not num_lower or num_upper == 1 and word[0].isupper():
        return 2
    return sum(
        math.comb(num_upper + num_lower, num_flipped)
        for num_flipped in range(min(num_upper, num_lower) + 1)
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer("(?=([0-9][-/._0-9]{3,9}))", value):
        start, candidate = match.start(), match[1]
        if re.match("(?:19|20)[0-9]{2}", candidate):
            yield Segment("date", start, start + 4, math.log10(_YEAR_SEARCH_SPACE))
        for length in range(5, len(candidate) + 1):
            if date_match := next(
                filter(
                    None,
                    (
                        pattern.fullmatch(candidate, 0, length)
                        for pattern in _DATE_PATTERNS
                    ),
                ),
                None,
            ):
                yield Segment(
                    "date",
                    start,
                    start + length,
                    math.log10(365 * _YEAR_SEARCH_SPACE * (4 if date_match[1] else 1)),
                )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield every prefix and suffix, at least three keys long, of each run of adjacent keys."""
    first = 0
    for is_walk, run in groupby(map(_get_key_move, value, value[1:]), bool):
        moves = list(run)
        last = first + len(moves)
        if is_walk:
            yield from (
                Segment("keyboard", first, first + length, cost)
                for length, cost in _iter_walk_costs(moves)
            )
            yield from (
                Segment("keyboard", last + 1 - length, last + 1, cost)
                for length, cost in _iter_walk_costs(moves[::-1])
            )
        first = last


def _get_key_move(key: str, next_key: str) -> tuple[int, float, int] | None:
    """Return the (row, column, shift state) delta between two keys, or None if they are not adjacent."""
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    row_delta, col_delta, shift_delta = (
        after - before
        for before, after in zip(_KEY_POSITIONS[key], _KEY_POSITIONS[next_key])
    )
    return (
        (row_delta, col_delta, shift_delta)
        if (row_delta or col_delta) and abs(row_delta) <= 1 and abs(col_delta) <= 1
        else None
    )


def _iter_walk_costs(
    moves: list[tuple[int, float, int]],
) -> Iterator[tuple[int, float]]:
    """Yield (length, cost) per prefix, counting the start key, length, and six directions (shifted or not) per turn."""
    turns = 1
    for length, (previous_move, move) in enumerate(zip(moves, moves[1:]), 3):
        turns += move != previous_move
        yield length, math.log10(
            len(_KEY_POSITIONS) // 2 * length
        ) + turns * math.log10(12)
