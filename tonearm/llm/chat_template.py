"""Chat template grammar, with a renderer that validates its output by round-trip parsing.

::

    conversation = turn*
    turn         = start marker, role, newline, content, end marker, newline

Control strings must not appear unescaped in a role or in content. They are escaped by inserting a
backslash after the first character. If backslashes are already there, one more is added, so the
parser can always remove exactly one. Roles are also percent-encoded to keep them on a single line.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point span of its content in the formatted text."""

    turn: Turn
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text is not a sequence of well-formed turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other ``reserved`` strings that must be escaped in content."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        for control in self._controls:
            if (
                len(control) < 2
                or first_chars & set(control[1:])
                or set("\\\n") & set(control)
            ):
                raise ValueError(
                    f"{control!r} is too short, or could overlap an escape or marker"
                )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Return the formatted text, its parsed turns, and the number of escaped turns.

        Turns are first rendered unescaped. If the text doesn't round-trip, the first mismatched
        turn is escaped, along with any later turn that doesn't round-trip on its own. This repeats
        until the whole text round-trips.
        """
        blocks = [self._block(turn) for turn in turns]
        escaped_indices = set()
        while True:
            text = "".join(blocks)
            parsed_turns = self._recovered(text, turns)
            if len(parsed_turns) == len(turns):
                return text, parsed_turns, len(escaped_indices)
            mismatch_index = len(parsed_turns)
            if mismatch_index in escaped_indices:
                raise GrammarError(
                    f"turn {mismatch_index} does not survive this template"
                )
            for index, turn in enumerate(turns[mismatch_index:], mismatch_index):
                if index == mismatch_index or not self._recovered(
                    blocks[index], [turn]
                ):
                    escaped_turn = Turn(
                        self.escape(quote(turn.role)), self.escape(turn.text)
                    )
                    blocks[index] = self._block(escaped_turn)
                    escaped_indices.add(index)

    def parse(self, text: str) -> Iterator[ParsedTurn]:
        """Parse formatted text into turns from left to right, without backtracking."""
        offset = 0
        while offset < len(text):
            role_start = offset + len(self.start)
            end_match = self._control.search(text, role_start)
            if not text.startswith(self.start, offset) or end_match is None:
                raise GrammarError(f"no complete turn starts at {offset}")
            role_end = text.find("\n", role_start, end_match.start())
            if role_end < 0 or not text.startswith(f"{self.end}\n", end_match.start()):
                raise GrammarError(f"unexpected {end_match[0]} at {end_match.start()}")
            role = text[role_start:role_end]
            content = text[role_end + 1 : end_match.start()]
            turn = Turn(unquote(self.unescape(role)), self.unescape(content))
            yield ParsedTurn(turn, role_end + 1, end_match.start())
            offset = end_match.start() + len(self.end) + 1

    def escape(self, text: str) -> str:
        return self._breakable.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._breakable.sub(lambda match: match[0].removesuffix("\\"), text)

    def _block(self, turn: Turn) -> str:
        return f"{self.start}{turn.role}\n{turn.text}{self.end}\n"

    def _recovered(self, text: str, turns: Sequence[Turn]) -> list[ParsedTurn]:
        """Return the longest prefix of parsed turns that matches ``turns``."""
        matched_turns = []
        with suppress(GrammarError):
            for expected, parsed in zip(turns, self.parse(text), strict=False):
                if parsed.turn != expected:
                    break
                matched_turns.append(parsed)
        return matched_turns

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _breakable(self) -> re.Pattern:
        """Regex matching a control string's first character and any backslashes that escape it."""
        patterns = (
            rf"{re.escape(control[0])}\\*(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return re.compile("|".join(patterns))
