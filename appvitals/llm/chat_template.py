"""Chat template: turn delimiters, text escaping, and parsing of formatted text.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

In texts and role names, backslashes are doubled and each control string gets a backslash after its first character,
so ``[INST]`` becomes ``[\\INST]``. This prevents message content from opening or closing a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
BOS_TOKEN = "<s>"

_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair),
    _ROLE,
    _TEXT,
    _ROLE_END,
)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
            for delimiter in CONTROL_STRINGS
        ),
    ]
)
_CONTROL_STRING_RE = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPED_CHAR_RE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED_CHAR_RE.sub(r"\1", text)


def is_standard_role(role: Column) -> Column:
    """Return whether the role has dedicated delimiters. Other roles are written by name after ``[ROLE]``."""
    return role.isin(*_ROLE_DELIMITERS)


def opening_delimiter(role: Column) -> Column:
    """Return the delimiter that precedes a turn's text."""
    standard_cases = (
        F.when(role == name, delimiters[0])
        for name, delimiters in _ROLE_DELIMITERS.items()
    )
    return F.coalesce(
        *standard_cases, F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT))
    )


def closing_delimiter(role: Column) -> Column:
    """Return the delimiter that follows a turn's text."""
    return F.coalesce(
        *(
            F.when(role == name, delimiters[1])
            for name, delimiters in _ROLE_DELIMITERS.items()
        ),
        F.lit(_ROLE_END),
    )


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the role and unescaped text of each turn."""
    parts = _CONTROL_STRING_RE.split(formatted_text)
    turns = []
    role = ""
    for delimiter, content in zip(parts[1::2], parts[2::2]):
        if delimiter == _ROLE:
            role = unescape(content)
        elif delimiter == _TEXT or delimiter in _ROLE_BY_OPENING_DELIMITER:
            turns.append(
                (_ROLE_BY_OPENING_DELIMITER.get(delimiter, role), unescape(content))
            )
    return turns
