"""Tokenizers as array-valued column expressions.

Three tokenizers are in use, and they give different counts on the same text,
so each is named for what it does:

* ``plain_tokens``: lines at LF (a CR before it dropped), pieces at every single
  space, everything but ASCII letters and digits stripped, lower-cased. Empty
  pieces stay as the empty word.
* ``content_tokens``: pieces at runs of whitespace, the same stripping, case
  kept, empties, ``I`` and stop words dropped.
* ``letter_tokens``: maximal runs of Unicode letters.

``sentence_pieces`` cuts lines into sentences for bigram counting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped by the content-word tokenizer (compared in lower case).
STOP_WORDS = [
    "a", "about", "an", "are", "as", "at", "be", "by", "com", "for", "from", "how", "in", "is", "it",
    "of", "on", "or", "that", "the", "this", "to", "was", "what", "when", "where", "who", "will",
    "with", "www",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unix_lines(text) -> Column:
    return F.regexp_replace(_col(text), "\r\n", "\n")


def clean_piece(piece: Column) -> Column:
    """Strip all but ASCII letters and digits and lower-case."""
    return F.lower(F.regexp_replace(piece, "[^A-Za-z0-9]", ""))


def plain_tokens(text) -> Column:
    """Plain tokens of a text, empty words kept."""
    pieces = F.split(_unix_lines(text), "[ \n]", -1)
    return F.transform(pieces, clean_piece)


def content_tokens(text) -> Column:
    """Content words: whitespace-split, stripped, case kept; no empties, ``I`` or stop words."""
    pieces = F.transform(F.split(_col(text), r"\s+", -1), lambda p: F.regexp_replace(p, "[^A-Za-z0-9 ]", ""))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(pieces, lambda p: (p != "") & (p != "I") & ~F.array_contains(stop, F.lower(p)))


def letter_tokens(text) -> Column:
    """Maximal runs of Unicode letters, as written."""
    return F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+)"), 1)


def sentence_pieces(text) -> Column:
    """Array of sentences, each an array of plain-cleaned pieces.

    Lines are cut at LF; sentences after every ``. ``, ``! `` or ``? `` (mark
    kept, that one space dropped); pieces at single spaces.
    """
    lines = F.split(_unix_lines(text), "\n", -1)
    sentences = F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.!?]) ", -1)))
    return F.transform(sentences, lambda s: F.transform(F.split(s, " ", -1), clean_piece))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of structs (first, second) for neighbouring tokens."""
    n = F.size(tokens)
    return F.zip_with(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
