"""SURT-style URL sort keys that keep the pages of a host, and the hosts of a domain, adjacent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, user, host, port, path and query; the fragment is ignored. Every component is optional.
_URL_PATTERN = r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?([^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::([0-9]+))?([^?#]*)(?:\?([^#]*))?"
_SCHEME = 1
_HOST = 3
_PORT = 4
_PATH = 5
_QUERY = 6
_DEFAULT_PORTS = ("http:80", "https:443")

SCOPES = ("exact", "prefix", "host", "domain")


def sanitize_url(url: Column) -> Column:
    """Strip tabs and line breaks from a URL and percent-encode spaces, as a browser does."""
    return F.replace(
        F.translate(F.make_valid_utf8(url), "\t\r\n", ""), F.lit(" "), F.lit("%20")
    )


def url_key(url: Column) -> Column:
    """``https://www.Example.com:443/A?y=2&x=1#top`` as ``com,example)/a?x=1&y=2``; a null URL as the empty key.

    The host's labels are reversed and the parameters sorted. Case, the scheme, a user, a leading
    ``www``, a default port and the fragment make no difference.
    """
    lowercase_url = F.lower(sanitize_url(url))

    def extract(group: int) -> Column:
        return F.regexp_extract(lowercase_url, _URL_PATTERN, group)

    def prefix_nonempty(prefix: str, value: Column) -> Column:
        return F.regexp_replace(value, "(?s)^(?=.)", prefix)

    labels = F.split(F.regexp_replace(extract(_HOST), r"^www[0-9]*\.|\.$", ""), r"\.")
    port = F.when(
        F.concat_ws(":", extract(_SCHEME), extract(_PORT)).isin(*_DEFAULT_PORTS), ""
    ).otherwise(extract(_PORT))
    path = F.regexp_replace(extract(_PATH), "^/?", ")/")
    query = F.array_join(F.sort_array(F.split(extract(_QUERY), "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        prefix_nonempty(":", port),
        path,
        prefix_nonempty("?", query),
    )
    return F.coalesce(key, F.lit(""))


def index_line_prefixes(key: Column, scope: str) -> Column:
    """Return the prefixes that match index lines within the key's ``scope``. Each line starts with a key and a space."""
    if scope not in SCOPES:
        raise ValueError(f"the scope must be one of {', '.join(SCOPES)}")
    host = F.regexp_extract(key, r"^(\[[^\]]*\]|[^:)]*)", 1)
    base, suffixes = {
        "exact": (key, " "),
        "prefix": (key, [""]),
        "host": (host, "):"),
        "domain": (host, "):,"),
    }[scope]
    return F.array(*(F.concat(base, F.lit(suffix)) for suffix in suffixes))
