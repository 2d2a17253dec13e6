"""Cleaning of the free-text fields that receivers report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(strip(text))


def clean_description(text: Column | str) -> Column:
    """Normalize a model name for export: strip whitespace and take the first element if it is an array literal.

    ``{"A, B",C}`` becomes ``A, B`` and ``{ A ,C}`` becomes ``A``. If a quote is unterminated, the last character is
    dropped in place of the closing quote. Escapes and nesting are not interpreted; an empty result becomes null.
    """
    stripped = strip(text)
    quoted_element = F.regexp_extract(stripped, r'\A\{"([^"]*)(?:"|[^"]\}\z)', 1)
    unquoted_element = strip(F.regexp_extract(stripped, r"\A\{([^,]*)(?:,|\}\z)", 1))
    return null_if_empty(
        F.when(~stripped.like("{%}"), stripped)
        .when(stripped.startswith('{"'), quoted_element)
        .otherwise(unquoted_element)
    )


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"(?s)\A(?:{pattern})\z"))
