"""URL encoding, decoding, normalization and resolution."""

from placeflow.functions.sql import let

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"^(?:{_SCHEME})?+(?://[^/?#]*+)?+"
# An authority with an unmatched opening or closing IPv6 bracket.
_MALFORMED_AUTHORITY = (
    rf"^(?:{_SCHEME})?//[^/?\[\]]*+(?:\[[^/?\]]*+|\][^/?\[]*+)(?:[/?]|\z)"
)
# Search results redirect through /l/?uddg=TARGET; group 1 captures the first non-empty target.
_REDIRECT_TARGET = rf"{_ORIGIN}/l/\?(?:[^#]*?&)??uddg=([^&#]+)"


def form_encode(text: str) -> str:
    """Encode a query value: spaces become ``+`` and only letters, digits and ``_.-~`` are left unescaped."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def form_decode(text: str) -> str:
    """Decode a query value once. A stray ``%`` is preserved and invalid UTF-8 becomes U+FFFD."""
    return f"url_decode(regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25'))"


def percent_decode(text: str) -> str:
    """Decode like ``form_decode``, but preserve ``+``."""
    decoded = form_decode(f"replace({text}, '+', '%2B')")
    return f"IF(contains({text}, '%'), {decoded}, {text})"


def extract_host(url: str) -> str:
    """Extract the lowercase host without its port, or an empty string if the URL has no ``://``."""
    return f"lower(regexp_extract({url}, '://([^/?#:]*)', 1))"


def is_on_domain(host: str, domain: str) -> str:
    """Check whether the host is the domain or one of its subdomains."""
    return f"endswith(concat('.', {host}), concat('.', {domain}))"


def ensure_scheme(url: str) -> str:
    """Prepend ``http://`` to a non-empty URL unless it starts with lowercase ``http``."""
    return (
        f"IF({url} = '' OR startswith({url}, 'http'), {url}, concat('http://', {url}))"
    )


def site_key(url: str) -> str:
    """Normalize a URL by lowercasing it and removing the scheme, ``www.``, query, fragment and trailing slashes."""
    return rf"trim(TRAILING '/' FROM regexp_extract(lower({url}), r'^(?:https?://)?(?:www\.)?([^?#]*)', 1))"


def unwrap_redirect(href: str) -> str:
    """Extract the target of a search engine redirect. Other URLs are returned unchanged."""
    return let(
        f"IF(wrapped = '', {href}, {form_decode('wrapped')})",
        wrapped=f"regexp_extract({href}, r'{_REDIRECT_TARGET}', 1)",
    )


def resolve(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url`` per RFC 3986 and drop the fragment; return null if it is malformed.

    Case, escapes and trailing slashes are not normalized, because captures are keyed by exact URL.
    """
    origin = f"regexp_extract(page, r'{_ORIGIN}', 0)"
    directory = rf"""IF(page RLIKE r'^(?:{_SCHEME})?//[^/?]*+(?:\?|\z)',
        concat({origin}, '/'), regexp_extract(page, r'{_ORIGIN}(?:[^?]*/)?', 0))"""
    absolute_url = f"""CASE
        WHEN startswith(target, '//') THEN concat(regexp_extract(page, r'^{_SCHEME}', 0), target)
        WHEN startswith(target, '/') THEN concat({origin}, target)
        WHEN target RLIKE r'^{_SCHEME}' THEN target
        ELSE concat({directory}, target) END"""
    return let(
        f"""CASE
            WHEN target = '' THEN page
            WHEN startswith(target, '?') THEN concat(substring_index(page, '?', 1), target)
            WHEN NOT target RLIKE r'{_MALFORMED_AUTHORITY}' THEN {let(_remove_dot_segments("joined"), joined=absolute_url)}
            END""",
        page=f"substring_index({base_url}, '#', 1)",
        target=f"substring_index({href}, '#', 1)",
    )


def _remove_dot_segments(url: str) -> str:
    """Resolve ``.`` and ``..`` segments in an absolute path. URLs without one, such as ``mailto:``, are unchanged."""
    url_pattern = rf"r'(?s)({_ORIGIN}/)([^?]*)(.*)'"
    path = rf"regexp_replace(regexp_extract({url}, {url_pattern}, 2), r'(?:^|/)\.\.?\z', '$0/')"
    segments = f"""aggregate(split({path}, '/'), CAST(array() AS array<string>), (kept, segment) -> CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
        ELSE array_append(kept, segment) END)"""
    return rf"""IF({url} RLIKE r'{_ORIGIN}(?:/[^?]*)?/\.\.?(?:[/?]|\z)',
        concat(regexp_extract({url}, {url_pattern}, 1), array_join({segments}, '/'), regexp_extract({url}, {url_pattern}, 3)),
        {url})"""
