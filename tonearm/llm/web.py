"""Column expressions that extract text and metadata from a web page's HTML and URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.llm.tasks import as_column

# Unclosed elements match to the end of the page, which avoids excessive backtracking.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*+(?:>|\z)"
_ROOT_LANGUAGE_PATTERN = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?\s*+([\w-]+)"""
)
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*+=\s*+["']?\s*+([\w-]+)"""
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Matches a top-level domain, or a country-code second-level domain such as "co.uk".
_SUFFIX_PATTERN = (
    r"(?:(?:ac|co|com|edu|gob|gouv|gov|ne|net|or|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
)


def language_code(tag: str | Column) -> Column:
    """Return the lowercase primary subtag ("de" for "DE-at"), or null unless it is 2-3 letters."""
    return _extract_or_null(F.lower(as_column(tag)), r"^\s*([a-z]{2,3})(?:[-_]|\s*$)")


def extract_visible_text(html: str | Column) -> Column:
    """Strip tags, comments, scripts and styles from HTML. Character references are not decoded."""
    return F.regexp_replace(as_column(html), _MARKUP_PATTERN, " ")


def declared_language(html: str | Column) -> Column:
    """Return the root element's language, falling back to a content-language meta tag, or null."""
    return F.coalesce(
        *(
            _extract_or_null(as_column(html), pattern)
            for pattern in (_ROOT_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
        )
    )


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or null if there is none."""
    host = F.regexp_extract(F.lower(as_column(url)), _HOST_PATTERN, 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def extract_public_suffix(host: str | Column) -> Column:
    """Return the public suffix, such as "de" or "co.uk"; empty for IPs and single-label hosts."""
    return F.regexp_extract(as_column(host), rf"\.({_SUFFIX_PATTERN})", 1)


def extract_domain(host: str | Column) -> Column:
    """Return the registrable domain (suffix plus one label), or the host if it has no suffix."""
    host = as_column(host)
    return F.coalesce(
        _extract_or_null(host, rf"(?:^|\.)([^.]++\.{_SUFFIX_PATTERN})"), host
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
