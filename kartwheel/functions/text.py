"""String expressions: case and accent folding, e-mail syntax, substring terms.

Everything here compiles to built-in Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for the Latin blocks, derived by rule.

    A letter is mapped when its compatibility decomposition is one base
    character followed only by combining marks (so 'é' -> 'e', 'Č' -> 'C').
    Letters without such a decomposition ('ß', 'ø', 'ł') stay as they are.
    """
    source, target = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for code in block:
            ch = chr(code)
            parts = unicodedata.normalize("NFKD", ch)
            base = [c for c in parts if not unicodedata.combining(c)]
            if len(base) == 1 and base[0] != ch and len(parts) > 1:
                source.append(ch)
                target.append(base[0])
    return "".join(source), "".join(target)


_ACCENTED, _PLAIN = _accent_table()
# Combining marks have no counterpart, so translating drops them.
_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_WHITE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"


def lower_key(col: Column | str) -> Column:
    """Text compared ignoring letter case."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def fold_key(col: Column | str) -> Column:
    """Text compared ignoring letter case and accents (white space counts)."""
    return F.translate(lower_key(col), _ACCENTED + _MARKS, _PLAIN)


def name_key(col: Column | str, underscores_are_spaces: bool = False) -> Column:
    """Normalised catalog name: trimmed, accents removed, case folded."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.btrim(c, F.lit(_WHITE))
    if underscores_are_spaces:
        c = F.translate(c, "_", " ")
    return fold_key(c)


# E-mail syntax of the account service: an optional run of (letters/digits then one
# character from '.' to '_'), letters/digits, '@', a domain of letters, digits and '-',
# then one or more dot-separated suffixes of two or more letters or '|'.
# The character range '.'..'_' admits '@' and excludes '-'. The form below is that
# language written without nested repetition so that long near-misses cannot backtrack.
EMAIL_PATTERN = (r"\A[A-Za-z0-9](?:[A-Za-z0-9]|[./:;<=>?@\[\\\]^_][A-Za-z0-9])*"
                 r"@[A-Za-z0-9-]+(?:\.[A-Za-z|]{2,})+\z")
MAX_FIELD_LENGTH = 256


def valid_email(col: Column | str) -> Column:
    """True when the e-mail is at most 256 characters and fully matches the service's pattern."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((F.length(c) <= MAX_FIELD_LENGTH) & c.rlike(EMAIL_PATTERN), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """Null or the empty string (a single space is present)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == "")


def term_matches(text: Column, term: Column) -> Column:
    """Substring match ignoring case and accents, '%' any run and '_' any one character.

    Terms without wildcards use a plain substring test; others a LIKE pattern
    in which backslashes of the term are kept literal.
    """
    folded_text = fold_key(text)
    folded_term = fold_key(term)
    pattern = F.concat(F.lit("%"), F.regexp_replace(folded_term, r"\\", r"\\\\"), F.lit("%"))
    has_wildcard = folded_term.contains("%") | folded_term.contains("_")
    return F.when(has_wildcard, F.like(folded_text, pattern)) \
        .otherwise(F.instr(folded_text, folded_term) > 0)


def url_param(query: Column, key: str) -> Column:
    """First value of ``key`` in a URL query string, decoded ('+' and %20 are spaces).

    Null when the key is absent. Bytes of %XX escapes are read as UTF-8
    (invalid byte sequences become U+FFFD); a '%' not followed by two hex
    digits is kept as a literal character.
    """
    pairs = F.split(F.coalesce(query, F.lit("")), "&")
    keyed = F.filter(pairs, lambda p: F.split(p, "=", 2)[0] == F.lit(key))
    raw = F.try_element_at(keyed, F.lit(1))
    value = F.when(raw.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.try_element_at(F.split(raw, "=", 2), F.lit(2)), F.lit("")))
    spaced = F.regexp_replace(value, r"\+", " ")
    literal_percent = F.regexp_replace(spaced, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(literal_percent), spaced)
