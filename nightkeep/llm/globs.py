"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

``?`` matches one character except ``/``, ``*`` matches any sequence without ``/``, ``**`` matches
any sequence, and a backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Sequence

import numpy as np

from nightkeep.llm.batches import lengths_to_offsets

WORD_BITS = 64
STATE_WORDS_PER_PASS = 1 << 18

_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class GlobAutomaton:
    """Shift-And automaton with all patterns packed into a single multi-word bit vector.

    Each pattern has a start bit and one bit per character it consumes. Reading a character shifts
    set bits left by one where ``_advance`` allows it, and retains them where a star follows
    (``_stay``). No transition leads into a start bit, so state never leaks between patterns.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokens = [_TOKEN.findall(pattern) for pattern in patterns]
        # The masks have one row per alphabet character; row 0 covers all other characters.
        alphabet = sorted(
            {token[-1] for pattern in tokens for token in pattern} | {"/"}
        )
        char_to_row = {char: row for row, char in enumerate(alphabet, start=1)}
        self._row_of_code = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._row_of_code[[ord(char) for char in alphabet]] = list(char_to_row.values())
        not_slash = np.arange(len(alphabet) + 1) != char_to_row["/"]

        n_bits = sum(
            1 + sum(token[0] != "*" for token in pattern) for pattern in tokens
        )
        self._start = np.zeros(n_bits // WORD_BITS + 1, np.uint64)
        self._accept = np.zeros_like(self._start)
        self._advance = np.zeros((len(alphabet) + 1, len(self._start)), np.uint64)
        self._stay = np.zeros_like(self._advance)
        self._pattern_at = np.full(WORD_BITS * len(self._start) + 1, -1)
        bit = 0
        for pattern_index, pattern in enumerate(tokens):
            _set_bit(self._start, bit)
            for token in pattern:
                if token[0] == "*":
                    _set_bit(self._stay, bit, not_slash if token == "*" else ...)
                else:
                    bit += 1
                    _set_bit(
                        self._advance,
                        bit,
                        not_slash if token == "?" else char_to_row[token[-1]],
                    )
            _set_bit(self._accept, bit)
            self._pattern_at[bit] = pattern_index
            bit += 1

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, STATE_WORDS_PER_PASS // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_index]
            lowest_bit = WORD_BITS * word_index + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[start : start + batch_size] = np.where(
                bits != 0, self._pattern_at[lowest_bit], -1
            )
        return matches

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        """Run the automaton over all texts in lockstep and return their final states.

        Texts are sorted longest first so that the active ones always form a contiguous prefix.
        """
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = self._row_of_code.take(code_points, mode="clip")
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        for position, n_active in enumerate(active_counts.tolist()):
            state = states[:n_active]
            row = rows[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (WORD_BITS - 1)
            state &= self._stay[row]
            state |= shifted & self._advance[row]
        return states[np.argsort(order)]


def _set_bit(masks: np.ndarray, bit: int, rows: object = ...) -> None:
    masks[rows, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)
