"""Text column expressions: accent stripping, normalisation, display names, signs, terminals.

Every function here returns a native Spark ``Column`` so that it stays on the JVM.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean syllables are numbered by their leading consonant, vowel and optional trailing consonant.
FIRST_SYLLABLE, LAST_SYLLABLE = "\uac00", "\ud7a3"
LEADS, VOWELS, TRAILS = ("".join(map(chr, range(start, start + count))) for start, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _strip_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


@lru_cache(maxsize=1)
def accent_translation() -> tuple[str, str, dict[str, str]]:
    """Source and target alphabets for ``translate``, and the characters that come apart into several.

    Built by rule from the canonical decompositions without combining marks: ``é`` becomes ``e``, and a
    combining mark by itself is deleted, as it stands beyond the end of the target. Korean syllables are left to
    :func:`_letters`. No character from U+30000 on has a decomposition or is a combining mark but those from U+E0100 on.
    """
    one, marks, several = {}, [], {}
    for code_point in (*range(0x80, 0xD800), *range(0xE000, 0x30000), *range(0xE0100, 0xE01F0)):
        char = chr(code_point)
        stripped = _strip_marks(char)
        if not stripped:
            marks.append(char)
        elif len(stripped) > 1 and not FIRST_SYLLABLE <= char <= LAST_SYLLABLE:
            several[char] = stripped
        elif len(stripped) == 1 and stripped != char:
            one[char] = stripped
    return "".join([*one, *marks]), "".join(one.values()), several


def _letters(char: Column, several: dict[str, str]) -> Column:
    """What a character comes apart into, if that is more than one character; else the character."""
    number = F.ascii(char) - F.lit(ord(FIRST_SYLLABLE))
    lead, vowel, trail = F.floor(number / 588), F.floor(number % 588 / 28), number % 28
    syllable = F.concat(F.substr(F.lit(LEADS), (lead + 1).cast("int"), F.lit(1)), F.substr(F.lit(VOWELS), (vowel + 1).cast("int"), F.lit(1)),
                        F.when(trail > 0, F.substr(F.lit(TRAILS), trail, F.lit(1))).otherwise(""))
    known = F.str_to_map(F.lit(",".join(f"{k}:{v}" for k, v in several.items())), F.lit(","), F.lit(":"))
    return F.when(char.between(FIRST_SYLLABLE, LAST_SYLLABLE), syllable).otherwise(F.coalesce(F.try_element_at(known, char), char))


def strip_accents(col: Column | str) -> Column:
    """Unicode NFD with combining marks removed; case, spacing and NULL kept.

    ``ø``, ``ß`` and ``º`` have no decomposition and stay. Only texts with letters that come apart into
    several, such as Korean ones, are taken letter by letter.
    """
    c = F.col(col) if isinstance(col, str) else col
    source, target, several = accent_translation()
    apart = F.array_join(F.transform(F.split(c, ""), lambda x: _letters(x, several)), "")
    holds_several = c.rlike(f"[{FIRST_SYLLABLE}-{LAST_SYLLABLE}{''.join(several)}]")
    return F.translate(F.when(holds_several, apart).otherwise(c), source, target)


def normalize_text(col: Column | str) -> Column:
    """Accent-stripped, then lower-cased text; NULL stays NULL."""
    return F.lower(strip_accents(col))


def title_case(col: Column | str) -> Column:
    """Upper-cases the first character of every space-separated word, lower-cases the rest.

    Only spaces separate words: ``d.pedro ii`` becomes ``D.pedro Ii``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)


def line_sign(prefix: Column | str, suffix: Column | str) -> Column:
    """The public sign ``prefix-suffix`` of a line (``1012`` and 10 give ``1012-10``); NULL if either is NULL."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    s = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.concat(p, F.lit("-"), s.cast("string"))


def split_terminals(name: Column | str) -> tuple[Column, Column]:
    """First and last terminal of an ``origin - destination`` route name.

    En dashes count as hyphens; the first two pieces are trimmed of spaces and
    later pieces are dropped. A name without a hyphen has a NULL last terminal.
    """
    c = F.col(name) if isinstance(name, str) else name
    pieces = F.split(F.regexp_replace(c, "–", "-"), "-")
    return F.trim(F.get(pieces, 0)), F.trim(F.get(pieces, 1))


def has_service_marker(sign: Column | str, pattern: str) -> Column:
    """True when the sign contains one of the non-service markers (case-sensitive regex)."""
    c = F.col(sign) if isinstance(sign, str) else sign
    return c.rlike(pattern)
