"""Text keys for place names.

City names arrive in several spellings that differ in case and accents.  The
city key lower-cases a value after removing accents by Unicode canonical
decomposition.  Spark has no accent-stripping built-in, so the mapping from
every precomposed character to its base character is derived here from the
Unicode database and applied with ``translate``, which keeps the work in
whole-stage generated code instead of a Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(from, to) strings mapping each precomposed BMP character to its base.

    Built from the rule "canonical decomposition, combining marks dropped";
    characters whose decomposition keeps more than one base character are
    left alone.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Remove accents: precomposed letters to their base, combining marks dropped."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{Mn}", "")


def city_key(col: Column, trim: bool = False) -> Column:
    """Lower-case, accent-free form of a place name; optionally trimmed first."""
    if trim:
        col = F.trim(col)
    return F.lower(strip_accents(col))


def clean_state(col: Column) -> Column:
    """State code trimmed of outer white space and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col))
