"""Column expressions for text processing."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_BYTES = 16


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str) -> Column:
    """Return 128 bits of the text's SHA-256. Results are keyed by it, so duplicates are processed once regardless of ID."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 2 * _KEY_BYTES))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns zero for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def any_of(alternatives: Iterable[str] | str) -> str:
    """Build a regex matching any of the alternatives, given as an iterable or a space-separated string."""
    return f"(?:{'|'.join(alternatives.split() if isinstance(alternatives, str) else alternatives)})"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
