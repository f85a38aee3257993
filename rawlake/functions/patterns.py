"""Date and time patterns: mapping spelling to Spark's parser.

Mappings write patterns in the Joda style of the source systems (``YYYYMMdd``,
``d/M/YYYY``, ``YYYY-MM-dd'T'HH:mm:ssZZ``). Spark's parser differs in three
ways that matter here, so patterns are adapted once, on the driver, when the
plan is built:

* ``Y`` is a week-based year in Spark and fails to parse; it becomes ``y``.
* Joda's ``Z``/``ZZ`` offsets become ``XX``/``XXX``.
* Joda accepts any number of digits for a numeric field that is set off by
  literals (``1/2/2021`` under ``dd/MM/yyyy``); Spark's two-letter fields want
  exactly two. Such free-standing day and month fields are reduced to one
  letter, which accepts one or two digits. Times and fields packed against
  each other (``yyyyMMdd``) keep their fixed widths.

A fraction packed directly after the seconds (``ssSSS``) cannot be parsed by
Spark; ``fraction_offset`` gives where to insert a ``.`` in both the value and
the pattern.
"""

from __future__ import annotations

import re

# Fields that may have one or two digits when set off by literals; times always have two.
FREE_WIDTH_LETTERS = "dM"

# Week-based fields, which Spark cannot parse; a pattern using one is refused
# when the plan is built, before anything is written.
WEEK_BASED_LETTERS = "wWeucx"


def _tokens(pattern: str):
    """Split a pattern into (kind, text): 'letters', 'quoted' or 'literal'."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            j = pattern.find("'", i + 1)
            j = len(pattern) - 1 if j < 0 else j
            out.append(("quoted", pattern[i:j + 1]))
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < len(pattern) and pattern[j] == ch:
                j += 1
            out.append(("letters", pattern[i:j]))
            i = j
        else:
            out.append(("literal", ch))
            i += 1
    return out


def spark_pattern(pattern: str) -> str:
    """The Spark spelling of a mapping's Joda-style pattern."""
    toks = _tokens(pattern)
    out = []
    for idx, (kind, text) in enumerate(toks):
        if kind != "letters":
            out.append(text)
            continue
        letter = text[0]
        if letter in WEEK_BASED_LETTERS:
            raise ValueError(f"week-based pattern letter {letter!r} in {pattern!r} is not supported")
        if letter == "Y":
            text = "y" * len(text)
        elif letter == "Z":
            text = "XXX" if len(text) >= 2 else "XX"
        elif letter in FREE_WIDTH_LETTERS and len(text) <= 2:
            before = toks[idx - 1][0] if idx > 0 else None
            after = toks[idx + 1][0] if idx + 1 < len(toks) else None
            if before != "letters" and after != "letters" and not (
                    letter == "M" and len(text) > 2):
                text = letter
        out.append(text)
    return "".join(out)


def fraction_offset(pattern: str) -> int | None:
    """Character offset of a fraction packed right after the seconds.

    Only patterns whose fields before the fraction all have fixed widths are
    handled; the offset is then the same in the value and the pattern.
    """
    match = re.search(r"s+S+", pattern)
    if not match or "'" in pattern[:match.start()]:
        return None
    prefix = pattern[:match.start()] + re.match(r"s+", pattern[match.start():]).group(0)
    if any(ch.isalpha() and ch not in "yYMdHhmsk" for ch in prefix):
        return None
    toks = _tokens(prefix)
    for idx, (kind, text) in enumerate(toks):
        if kind == "letters" and idx + 1 < len(toks) and toks[idx + 1][0] != "letters":
            return None
        if kind == "letters" and idx > 0 and toks[idx - 1][0] != "letters":
            return None
    return len(prefix)
