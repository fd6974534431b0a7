"""Exact token counts for every prefix of a text, for truncation and token budgeting.

Truncating a text changes how its last word is tokenized, so prefix counts cannot be derived from the
full encoding, and they can even decrease as a prefix grows. :mod:`~tallyhouse.llm.prefix_counter`
computes them all in one pass.

:func:`with_prefix_counts` adds these counts as a column. The other functions build Spark expressions
over that column and do not need a tokenizer.
"""

from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from tallyhouse.llm.batches import sanitize_utf8, with_batch_columns
from tallyhouse.llm.prefix_counter import PrefixCounter


def with_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add a ``prefix_counts`` column whose element n is the token count of the first n characters.

    ``model_file`` must be a SentencePiece BPE model with byte fallback and no text normalization;
    other models are rejected. BOS and EOS tokens are not counted. Null or empty text gives ``[0]``.
    """
    model = Path(model_file).read_bytes()
    _get_counter(model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        docs,
        lambda batch: [
            _get_counter(broadcast_model.value).prefix_counts(
                sanitize_utf8(batch["text"])
            )
        ],
        "prefix_counts array<int>",
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``max_chars`` characters."""
    prefix_length = least(greatest(lit(max_chars), lit(0)), size(counts) - 1)
    return get(counts, prefix_length.cast("int")).cast("long")


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        counts, lambda count, i: when(count <= budget, i).otherwise(0)
    )
    full_length = when(total_tokens(counts) <= budget, size(counts) - 1)
    return full_length.otherwise(array_max(valid_lengths))


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return left(text, longest_prefix_within(counts, budget))


@lru_cache(maxsize=1)
def _get_counter(model: bytes) -> PrefixCounter:
    """Return the worker process's cached counter, so its token-pair cache is reused across tasks."""
    return PrefixCounter(model)
