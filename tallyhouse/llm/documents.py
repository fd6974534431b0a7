"""Document keys for joining per-document results back to the source rows.

Ids may be null or non-unique, so the join key combines the id with a hash of the text. Rows with
the same key are treated as one document and get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def select_with_text_hash(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, a computed ``text_hash`` and ``text``."""
    text = col("text").cast("string")
    return docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("text_hash"), text
    )


def document_key(text_hash: Column | None = None) -> Column:
    """Build the non-null ``document`` key column, which sorts by id with null ids last."""
    doc_id = col("doc_id").cast("long")
    text_hash = col("text_hash") if text_hash is None else text_hash
    fields = {"no_id": doc_id.isNull(), "doc_id": doc_id, "text_hash": text_hash}
    return struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "document"
    )


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and a ``row`` struct of all columns, avoiding name collisions."""
    text_hash = xxhash64(col("text").cast("string"))
    return docs.select(document_key(text_hash), struct("*").alias("row"))
