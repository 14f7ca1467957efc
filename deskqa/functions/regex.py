"""Run user-written Python-syntax regular expressions on Spark's Java engine.

Rule files carry patterns written for Python's ``re``.  Java's dialect
differs in a few places that change results silently: the meaning of
``\\w``, ``\\s`` and ``\\b`` for non-ASCII text, ``\\Z``, named groups, and
characters that are literal inside a Python class but special in Java
(``[``, ``&&``) or literal braces that Java reads as a broken repetition.
:func:`to_java` rewrites just those spots and adds flags so that matching
agrees with Python's.
"""

from __future__ import annotations

import re

from deskqa.functions.text import BOUNDARY, SPACE, WORD

_CLASS_WORD = r"\p{L}\p{N}_"
_CLASS_SPACE = r"\s\x1c-\x1f"
_QUANTIFIER = re.compile(r"\{(\d+(,\d*)?|,\d+)\}")


def to_java(pattern: str, ignore_case: bool = False) -> str:
    """Translate a Python ``re`` pattern into an equivalent Java pattern."""
    out: list[str] = []
    i, n = 0, len(pattern)
    in_class = False
    class_start = 0
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            i += 2
            if in_class:
                out.append({"w": _CLASS_WORD, "s": _CLASS_SPACE, "W": rf"[^{_CLASS_WORD}]",
                            "S": rf"[^{_CLASS_SPACE}]", "b": r"\x08"}.get(nxt, "\\" + nxt))
            else:
                out.append({"w": WORD, "W": rf"[^{_CLASS_WORD}]", "s": SPACE,
                            "S": rf"[^{_CLASS_SPACE}]", "b": BOUNDARY,
                            "B": rf"(?!{BOUNDARY})", "Z": r"\z"}.get(nxt, "\\" + nxt))
            continue
        if in_class:
            if ch == "]" and i > class_start:
                in_class = False
                out.append(ch)
            elif ch == "[":
                out.append(r"\[")
            elif ch == "&":
                out.append(r"\&")
            else:
                out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            out.append(ch)
            i += 1
            if i < n and pattern[i] == "^":
                out.append("^")
                i += 1
            class_start = i
            if i < n and pattern[i] == "]":
                out.append(r"\]")
                i += 1
            continue
        if ch == "(" and pattern.startswith("(?P<", i):
            out.append("(?<")
            i += 4
            continue
        if ch == "(" and pattern.startswith("(?P=", i):
            end = pattern.find(")", i)
            out.append(r"\k<" + pattern[i + 4:end] + ">")
            i = end + 1
            continue
        if ch == "{" and not _QUANTIFIER.match(pattern, i):
            out.append(r"\{")
            i += 1
            continue
        if ch == "}":
            # Only a literal brace reaches here; quantifiers are copied whole.
            out.append(r"\}")
            i += 1
            continue
        if ch == "{":
            m = _QUANTIFIER.match(pattern, i)
            body = m.group(0)
            out.append("{0," + body[2:] if body.startswith("{,") else body)
            i = m.end()
            continue
        out.append(ch)
        i += 1
    flags = "(?" + ("i" if ignore_case else "") + "Ud)"
    return flags + "".join(out)


def is_valid_python_regex(pattern: str) -> bool:
    """True when Python's ``re`` compiles the pattern."""
    try:
        re.compile(pattern)
    except (re.error, OverflowError, RecursionError):
        return False
    return True
