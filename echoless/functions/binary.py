"""Convert between binary columns and text (UTF-8, hex and base64)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum percentage of printable characters (tab, CR, LF or ASCII 32-126) to treat bytes as text.
PRINTABLE_PERCENT = 85
_UNPRINTABLE = r"[^\t\n\r -~]++"

# Standard base64 alphabet with no whitespace; padding must be complete or absent.
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def lower_hex(data: Column | str) -> Column:
    return F.lower(F.hex(data))


def is_readable(data: Column) -> Column:
    """Return whether the bytes are mostly printable.

    Length is measured in UTF-16 code units, and the threshold is rounded down.
    """
    text = utf8_text(data)
    n_code_units = F.octet_length(F.encode(text, "UTF-16BE")) / 2
    n_printable = F.octet_length(F.regexp_replace(text, _UNPRINTABLE, ""))
    return n_printable >= F.floor(n_code_units * PRINTABLE_PERCENT / 100)


def render_binary(data: Column, readable: Column | None = None) -> Column:
    """Render bytes as text if they are readable, otherwise as single-line base64.

    Pass ``readable`` to reuse a precomputed ``is_readable(data)`` column.
    """
    readable = is_readable(data) if readable is None else readable
    return F.when(readable, utf8_text(data)).otherwise(
        F.replace(F.base64(data), F.lit("\r\n"))
    )


def try_unbase64(text: Column) -> Column:
    """Decode strict base64, returning null for invalid input."""
    return F.unbase64(F.when(text.rlike(_BASE64), text))
