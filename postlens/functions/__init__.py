"""Column expressions shared by the operators."""

from postlens.functions.columns import (
    coerce_int,
    count_non_null,
    first_of_month,
    join_ids,
    null_if_empty,
    parse_publish_time,
    sample_hash,
)
from postlens.functions.tokens import normalise_token, split_words, word_tokens

__all__ = [
    "coerce_int",
    "count_non_null",
    "first_of_month",
    "join_ids",
    "normalise_token",
    "null_if_empty",
    "parse_publish_time",
    "sample_hash",
    "split_words",
    "word_tokens",
]
