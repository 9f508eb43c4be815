"""SHA-256 digests of text columns.

Digests are computed inside the JVM by ``sha2``. The hex form used by the
exported files writes the digest as an unsigned number in lower-case hex:
leading zeros are dropped and the result is left-padded with zeros to at
least ``min_width`` characters. With the default width of 32 about one
digest in sixteen is shorter than 64 characters; ``min_width=64`` gives the
standard fixed-width form. The hash is unsalted, so it does not hide
guessable values such as phone numbers from someone who can enumerate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full width of a SHA-256 hex digest, and the minimum width the exported
# hex form pads to after dropping leading zeros.
SHA256_HEX_WIDTH = 64
DEFAULT_MIN_WIDTH = 32


def sha256_bytes(text: Column) -> Column:
    """The 32-byte SHA-256 of the UTF-8 bytes of ``text``; NULL stays NULL."""
    return F.unhex(F.sha2(text, 256))


def hex_digest(text: Column, min_width: int = DEFAULT_MIN_WIDTH) -> Column:
    """Lower-case hex SHA-256 of ``text`` with leading zeros cut to ``min_width``."""
    if not 1 <= min_width <= SHA256_HEX_WIDTH:
        raise ValueError("min_width must lie between 1 and 64")
    full = F.sha2(text, 256)
    if min_width == SHA256_HEX_WIDTH:
        return full
    # At most 64 - min_width zeros may go; anything shorter is padded back.
    return F.regexp_replace(full, f"^0{{1,{SHA256_HEX_WIDTH - min_width}}}", "")


# DuckDB SQL for the hex form with the default width ({v} is the text expression).
HEX_DIGEST_DUCKDB = "regexp_replace(sha256({v}), '^0{{1,32}}', '')"
