"""A chat template with a deterministic parser and round-trip-verified rendering.

::

    text  = "<s>" turn*
    turn  = "<<SYS>>\\n" body "\\n<</SYS>>"              system
          | "[INST] " body " [/INST]"                  user
          | " " body "</s>"                            assistant
          | "[ROLE]" body "[/ROLE]" body "[/TURN]"     any other role, with its name
    body  = any text without a control string

A control string is escaped by a backslash after its first character, so ``</s>`` becomes
``<\\/s>`` and is not tokenized as a special token. Text that already looks escaped gets one more
backslash there; all other backslashes are unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

ASSISTANT = "assistant"

_BOS = "<s>"
_NAME_OPEN = "[ROLE]"
_NAME_CLOSE = "[/ROLE]"
_NAMED_END = "[/TURN]"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    ASSISTANT: (" ", "</s>"),
}

CONTROL_STRINGS = (
    _BOS,
    _NAME_OPEN,
    _NAME_CLOSE,
    _NAMED_END,
    *(
        marker.strip()
        for delimiters in _ROLE_DELIMITERS.values()
        for marker in delimiters
        if marker.strip()
    ),
)

_CONTROL_RE = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPABLE_RE = re.compile(
    "|".join(rf"{re.escape(s[0])}(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS)
)
_ESCAPED_RE = re.compile(
    "|".join(rf"{re.escape(s[0])}\\(?=\\*{re.escape(s[1:])})" for s in CONTROL_STRINGS)
)


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """Rendered ``text``, with the code point ranges of its assistant messages in ``loss_spans``."""

    text: str
    loss_spans: list[tuple[int, int]]
    escaped_turns: int


def escape(content: str) -> str:
    return _ESCAPABLE_RE.sub(lambda match: match[0] + "\\", content)


def unescape(body: str) -> str:
    return _ESCAPED_RE.sub(lambda match: match[0][0], body)


def _find_body_end(text: str, start: int, closing: str) -> int:
    """Return the body's end offset. The next control string must belong to ``closing``."""
    match = _CONTROL_RE.search(text, start)
    end = match.end() - len(closing) if match else -1
    if end < start or not text.startswith(closing, end):
        raise ValueError(f"the body at {start} does not end in {closing!r}")
    return end


def _parse_turns(text: str) -> Iterator[tuple[Turn, tuple[int, int]]]:
    """Yield each turn with the span of its body."""
    if not text.startswith(_BOS):
        raise ValueError(f"the text does not begin with {_BOS}")
    pos = len(_BOS)
    while pos < len(text):
        if text.startswith(_NAME_OPEN, pos):
            name_end = _find_body_end(text, pos + len(_NAME_OPEN), _NAME_CLOSE)
            role = unescape(text[pos + len(_NAME_OPEN) : name_end])
            start = name_end + len(_NAME_CLOSE)
            closing = _NAMED_END
        else:
            role = next(
                (
                    r
                    for r, delimiters in _ROLE_DELIMITERS.items()
                    if text.startswith(delimiters[0], pos)
                ),
                None,
            )
            if role is None:
                raise ValueError(f"no turn begins at {pos}")
            start = pos + len(_ROLE_DELIMITERS[role][0])
            closing = _ROLE_DELIMITERS[role][1]
        end = _find_body_end(text, start, closing)
        yield Turn(role, unescape(text[start:end])), (start, end)
        pos = end + len(closing)


def parse(text: str) -> list[Turn]:
    """Parse rendered text into turns. Raises ``ValueError`` if it does not match the grammar."""
    return [turn for turn, _ in _parse_turns(text)]


def _format_turn(turn: Turn) -> str:
    opening, closing = _ROLE_DELIMITERS.get(turn.role) or (
        _NAME_OPEN + turn.role + _NAME_CLOSE,
        _NAMED_END,
    )
    return opening + turn.text + closing


def _render_and_verify(
    candidates: Sequence[Turn], originals: Sequence[Turn]
) -> RenderedChat | None:
    """Render ``candidates``, or return None if the text does not parse back to ``originals``."""
    text = _BOS + "".join(map(_format_turn, candidates))
    try:
        parsed = list(_parse_turns(text))
    except ValueError:
        return None
    if [turn for turn, _ in parsed] != list(originals):
        return None
    spans = [span for turn, span in parsed if turn.role == ASSISTANT]
    return RenderedChat(
        text,
        spans,
        sum(
            candidate != original for candidate, original in zip(candidates, originals)
        ),
    )


def render(turns: Sequence[Turn]) -> RenderedChat:
    """Render the turns, escaping those that conflict with the template until all round-trip."""
    candidates = list(turns)
    while (rendered := _render_and_verify(candidates, turns)) is None:
        escaped = [
            (
                candidate
                if _render_and_verify([candidate], [turn])
                else Turn(*map(escape, turn))
            )
            for candidate, turn in zip(candidates, turns)
        ]
        if escaped == candidates:
            raise ValueError("escaping does not make the turns parse back")
        candidates = escaped
    return rendered
