"""Parse and build URL query strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)

from courtbook.functions.text import blank_to_null

_QUERY_STRING_PATTERN = r"\A[^?#]*\?([^#]*)"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def url_param(href: Column, name: str) -> Column:
    """Return the first non-empty value of a query parameter, decoded. `name` is case-sensitive.

    Unlike `parse_url`, this tolerates the unencoded spaces and incomplete escapes on real pages.
    """
    query = regexp_extract(href, _QUERY_STRING_PATTERN, 1)
    value = regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]+)", 1)
    return url_decode(
        regexp_replace(blank_to_null(value), _INVALID_ESCAPE_PATTERN, "%25")
    )


def form_encode(value: Column) -> Column:
    """Percent-encode `value`, except for letters, digits and `_.-~`. Spaces become `+`."""
    # Spark follows an older encoding rule that keeps "*" and escapes "~".
    encoded = replace(url_encode(value), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def build_url(base_url: str, **params: Column) -> Column:
    """Append form-encoded `params` to `base_url` as a query string, preserving their order."""
    pairs = [
        concat(lit(f"{name}="), form_encode(value)) for name, value in params.items()
    ]
    return concat(lit(f"{base_url}?"), concat_ws("&", *pairs))
