"""Render and parse chat turns according to the following template grammar.

conversation = { turn }
turn         = opening content closing | named_opening content named_text content named_closing
content      = { escape any_character | any character that starts no control string }
"""

import re
from collections.abc import Iterator, Mapping
from itertools import permutations
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``[start, end)`` is the span of its escaped content in the rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when a text is not a valid sequence of complete turns."""


class ChatTemplate:
    """A chat template in which ``markers`` maps each role to its opening and closing strings.

    Any other role is written by name between the first two of the three ``named`` strings. The
    ``escape`` character makes the next character literal. It is inserted inside a control string
    so that tokenizers do not match that string either. The default rarely occurs in real text.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]"),
        escape: str = "␛",
    ) -> None:
        self._markers = dict(markers)
        self._named = named
        self._escape = escape
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        controls = sorted(
            {*named, *(marker for pair in markers.values() for marker in pair)}
        )
        if len({*self._roles, named[0]}) <= len(markers):
            raise ValueError("each role needs an opening string of its own")
        if len(escape) != 1 or any(
            len(control) < 2 or escape in control for control in controls
        ):
            raise ValueError(
                "control strings need two characters or more, none of them the escape"
            )
        if any(inner in outer for inner, outer in permutations(controls, 2)):
            raise ValueError("no control string may contain another")
        self._escaped = re.compile(f"{re.escape(escape)}(.)", re.DOTALL)
        control_pattern = "|".join(map(re.escape, controls))
        self._token = re.compile(
            f"{re.escape(escape)}.|(?P<control>{control_pattern})", re.DOTALL
        )

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Render a turn with just enough escaping to round-trip; return the text and parsed turn."""
        for escaped_role, content in self._spellings(role, text):
            if role in self._markers:
                rendered = content.join(self._markers[role])
            else:
                rendered = (
                    self._named[0]
                    + escaped_role
                    + self._named[1]
                    + content
                    + self._named[2]
                )
            try:
                turns = list(self.parse(rendered))
            except ChatSyntaxError:
                continue
            if [(turn.role, turn.text) for turn in turns] == [(role, text)]:
                return rendered, turns[0]
        raise ChatSyntaxError(f"the template cannot hold a turn of {role!r}")

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse a rendered text into turns in a single left-to-right pass."""
        controls = (
            token for token in self._token.finditer(rendered) if token["control"]
        )
        position = 0

        def consume_until(expected: str) -> tuple[int, int]:
            nonlocal position
            start, token = position, next(controls, None)
            if token is None or token[0] != expected:
                raise ChatSyntaxError(f"expected {expected} after position {start}")
            position = token.end()
            return start, token.start()

        while position < len(rendered):
            opening = next(controls, None)
            if opening is None or opening.start() != position:
                raise ChatSyntaxError(f"text outside a turn at position {position}")
            position = opening.end()
            if opening[0] in self._roles:
                role = self._roles[opening[0]]
                start, end = consume_until(self._markers[role][1])
            elif opening[0] == self._named[0]:
                role = self.unescape(rendered[slice(*consume_until(self._named[1]))])
                start, end = consume_until(self._named[2])
            else:
                raise ChatSyntaxError(
                    f"{opening[0]} opens no turn at position {opening.start()}"
                )
            yield Turn(role, self.unescape(rendered[start:end]), start, end)

    def unescape(self, content: str) -> str:
        """Return the original text of escaped content."""
        return self._escaped.sub(r"\1", content)

    def _spellings(self, *fields: str) -> Iterator[list[str]]:
        """Yield progressively more escaped versions of the fields, starting with no escaping."""
        yield list(fields)
        escaped, previous = [
            field.replace(self._escape, 2 * self._escape) for field in fields
        ], None
        while escaped != previous:
            previous, escaped = escaped, [
                self._token.sub(self._defuse, field) for field in escaped
            ]
            yield escaped
        # Escape everything as a fallback: a field's suffix can form a control string with the next marker.
        yield [
            "".join(self._escape + character for character in field) for field in fields
        ]

    def _defuse(self, token: re.Match) -> str:
        return (
            token[0][0] + self._escape + token[0][1:] if token["control"] else token[0]
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)
