"""Text normalisation and tokenisation columns (all JVM-side expressions)."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation other than '#' and '@' (those become spaces first).
_PUNCT_DELETE = "".join(ch for ch in string.punctuation if ch not in "#@")
# Characters a word-index tokenizer turns into spaces: ASCII punctuation except
# the apostrophe, plus tab and newline.
VOCAB_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def _regex_class(chars: str) -> str:
    return "[" + "".join("\\" + c if c in "\\[]^-" else c for c in chars) + "]"


def clean_text(c: Column) -> Column:
    """Squeeze white space, lower-case, '#'/'@' to space, drop punctuation and digits, non-ASCII to space."""
    out = F.regexp_replace(c, r"\s+", " ")
    out = F.lower(out)
    out = F.translate(out, "#@", "  ")
    out = F.regexp_replace(out, _regex_class(_PUNCT_DELETE), "")
    out = F.regexp_replace(out, "[0-9]", "")
    return F.regexp_replace(out, r"[^\x00-\x7F]", " ")


def terms(clean: Column, min_len: int = 3) -> Column:
    """Space-separated tokens of cleaned text with at least ``min_len`` characters."""
    return F.filter(F.split(clean, " "), lambda t: F.length(t) >= F.lit(min_len))


#: What a letter, accent, digit or underscore is in any script.
_LETTER = r"[\p{L}\p{M}\p{Nd}_]"
#: Links, handles, tags, words (with single apostrophes and hyphens inside), and any other character by itself.
SOCIAL_TOKEN = (r"(?i:https?://)\P{IsWhite_Space}+" rf"|[@#]{_LETTER}+" rf"|{_LETTER}++(?:['-]{_LETTER}++)*+" r"|\P{IsWhite_Space}")


def social_tokens(c: Column) -> Column:
    """Tokens of social-media text in order: all of the text but its white space, unchanged."""
    return F.regexp_extract_all(c, F.lit(SOCIAL_TOKEN), F.lit(0))


def vocab_words(c: Column) -> Column:
    """Lower-case, filter characters to spaces, split on spaces, drop empty pieces."""
    spaced = F.translate(F.lower(c), VOCAB_FILTERS, " " * len(VOCAB_FILTERS))
    return F.filter(F.split(spaced, " "), lambda t: t != F.lit(""))
