"""Column expressions. Everything here except RSA stays inside the JVM."""

from quayside.functions.dates import lenient_dmy_date, iso_date_or_original
from quayside.functions.digests import hex_digest, sha256_bytes
from quayside.functions.fields import field, join_fields, replace_field_at, split_fields
from quayside.functions.integers import parse_long

__all__ = [
    "field",
    "hex_digest",
    "iso_date_or_original",
    "join_fields",
    "lenient_dmy_date",
    "parse_long",
    "replace_field_at",
    "sha256_bytes",
    "split_fields",
]
