"""Word tokens.

A token is a run of text between spaces and line breaks (a tab stays inside its
token), lowercased with Spark's locale-independent full Unicode mapping, which
applies the final-sigma rule. One trailing comma is removed and after that one
trailing period, so ``'a.,'`` gives ``'a'``, ``'a,.'`` gives ``'a,'`` and
``'a..'`` gives ``'a.'``; tokens left empty are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: the space character, carriage return and line feed. Line
# breaks are turned into spaces first so the split is on one literal character,
# which avoids a regular expression per line.
LINE_BREAKS = "\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Lowercase a text and split it into raw tokens (empty ones included).

    Lowercasing the whole text before splitting gives the same tokens as
    lowercasing each token: the separators are never part of a cased context.
    """
    return F.split(F.translate(F.lower(_col(text)), LINE_BREAKS, "  "), " ")


def _drop_last_if(token: Column, suffix: str) -> Column:
    return F.when(token.endswith(suffix), token.substr(F.lit(1), F.length(token) - 1)).otherwise(token)


def normalise_token(token: Column | str) -> Column:
    """Strip one trailing comma and then one trailing period from a raw token.

    Plain string tests rather than a regular expression: this runs once per
    token occurrence.
    """
    return _drop_last_if(_drop_last_if(_col(token), ","), ".")


def word_tokens(text: Column | str) -> Column:
    """Array of the kept tokens of a text, in order."""
    return F.filter(F.transform(split_words(text), normalise_token), lambda t: t != "")
