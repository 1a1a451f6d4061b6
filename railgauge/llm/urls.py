"""Column expressions for parsing and normalizing URLs. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

# Capture groups: scheme, user, host, port, path and query. The fragment is not matched.
_URL = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(:[^/?#]*)?"
    r"([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = ("http:80", "https:443", "http:", "https:")
_TRACKING_PARAMETER = r"^(?i)(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def _part(url: Column, group: int) -> Column:
    return regexp_extract(trim(url), _URL, group)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a trailing dot, or null if the URL has no host."""
    return nullif(rtrim(lower(_part(url, 3)), lit(".")), lit(""))


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Drops the default port, tracking parameters and the fragment.
    """
    scheme = lower(_part(url, 1))
    port = _part(url, 4)
    path = _part(url, 5)
    parameters = F.filter(
        split(_part(url, 6), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = concat(lit("?"), array_join(sort_array(parameters), "&"))
    return concat(
        scheme,
        lit("://"),
        _part(url, 2),
        extract_host(url),
        when(concat(scheme, port).isin(*_DEFAULT_PORTS), "").otherwise(port),
        when(path == "", "/").otherwise(path),
        regexp_replace(query, r"^\?\z", ""),
    )
