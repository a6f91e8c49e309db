"""Build, normalise and validate marketplace URLs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    """A marketplace's host, listing path and search URL prefix."""

    host: str
    listing_path: str
    search_address: str

    @classmethod
    def parse(cls, spec: str) -> Self:
        """Parse a ``host,listing_path,search_address`` string."""
        host, listing_path, search_address = spec.split(",", 2)
        return cls(host, listing_path, search_address)


DEFAULT_SITE = Site(
    "market.example", "/marketplace/item/", "https://market.example/marketplace/"
)

# Appended to a site's search URL prefix. The placeholders are location, keyword and radius.
_SEARCH_URL_TEMPLATE = "%s/search?query=%s&sortBy=creation_time_descend&radius=%s"
# Replacements that convert the form encoding produced by ``url_encode`` to RFC 3986.
_FORM_ENCODING_FIXES = {"+": "%20", "*": "%2A", "%7E": "~"}


def strip_query_string(url: Column) -> Column:
    """Remove the first ``?`` and everything after it from a URL."""
    return F.substring_index(url, "?", 1)


def canonical_url(href: Column, site: Site = DEFAULT_SITE) -> Column:
    """Strip an href's query string and resolve root-relative paths against the site's host."""
    path = strip_query_string(href)
    absolute_url = F.concat(F.lit(f"https://{site.host}"), path)
    return F.when(path.startswith("/"), absolute_url).otherwise(path)


def is_listing_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Check whether the URL points to a listing on the site. Returns false for null."""
    return F.coalesce(url.contains(site.host + site.listing_path), F.lit(False))


def percent_encode(text: Column) -> Column:
    """Encode every UTF-8 byte other than ASCII letters, digits and ``-._~`` as ``%XX``."""
    encoded = F.url_encode(text)
    for form_encoded, replacement in _FORM_ENCODING_FIXES.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(replacement))
    return encoded


def search_url(
    location: Column, keyword: Column, radius_km: Column, site: Site
) -> Column:
    """Build the search URL for a keyword, location and radius, sorted newest first."""
    suffix = F.format_string(
        _SEARCH_URL_TEMPLATE,
        percent_encode(location),
        percent_encode(keyword),
        radius_km,
    )
    return F.concat(F.lit(site.search_address), suffix)
