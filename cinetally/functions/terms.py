"""Normalisation of free text into canonical terms."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = re.compile(r"[ \t]+")


def term(text: Column | str) -> Column:
    """Normalise text to lowercase Unicode NFC, collapsing and trimming spaces; null if blank.

    Spark has no Unicode normalisation, so an Arrow UDF applies it once per distinct value per batch.
    """
    # Marked non-deterministic so that a filter on the result does not evaluate the UDF twice.
    return F.arrow_udf(_normalize_batch, "string").asNondeterministic()(text)


def _normalize_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    terms = [_normalize_term(raw_text) for raw_text in encoded.dictionary.to_pylist()]
    return pa.array(terms, pa.string()).take(encoded.indices)


def _normalize_term(text: str) -> str | None:
    return (
        _BLANKS.sub(" ", unicodedata.normalize("NFC", text).lower()).strip(" ") or None
    )
