"""URL helpers as Column expressions (query strings are edited as arrays of parameters)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL (null if there is none)."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)", 1)
    return F.when(host != "", F.lower(host))


def url_query(url: Column) -> Column:
    """The query string (after the first '?', before any '#'); empty when there is none."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def query_param_empty_or_absent(url: Column, name: str) -> Column:
    """True when the URL's query has no ``name`` parameter or only empty ones."""
    params = F.split(url_query(url), "&")
    return ~F.exists(params, lambda p: p.startswith(f"{name}=") & (F.length(p) > len(name) + 1))


def set_query_param(url: Column, name: str, value: Column) -> Column:
    """``url`` with query parameter ``name`` set to ``value``.

    An existing parameter keeps its place and only its value changes; else
    ``&name=value`` is appended (``?name=value`` when the URL has no query).
    Every other parameter, its order and its escaping stay as they were, as does a ``#fragment``.
    """
    fragment = F.regexp_extract(url, "(?s)#.*$", 0)
    url = F.regexp_extract(url, "^[^#]*", 0)
    has_query = F.instr(url, "?") > 0
    base = F.regexp_extract(url, r"^([^?]*)", 1)
    query = F.regexp_extract(url, r"^[^?]*\?(.*)$", 1)
    params = F.split(query, "&")
    def is_name(p: Column) -> Column:
        return (p == name) | p.startswith(f"{name}=")

    present = F.exists(params, is_name)
    replaced = F.transform(params, lambda p: F.when(is_name(p), F.concat(F.lit(f"{name}="), value)).otherwise(p))
    changed = (
        F.when(~has_query, F.concat(url, F.lit(f"?{name}="), value))
        .when(present, F.concat(base, F.lit("?"), F.array_join(replaced, "&")))
        .when(query == "", F.concat(url, F.lit(f"{name}="), value))
        .otherwise(F.concat(url, F.lit(f"&{name}="), value))
    )
    return F.concat(changed, fragment)
