"""Anchor extraction for one page: the per-row helper behind the link jobs.

A lenient HTML tokenizer (the standard library's ``html.parser``) reads the href of
every ``a`` start tag in document order: tag and attribute names are
case-insensitive, values may be double-, single- or unquoted, character references
are decoded, and nothing inside comments, ``script`` or ``style`` counts.  Each href
is resolved against the page URL with ``urllib.parse.urljoin`` (RFC 3986 reference
resolution; leading white space and control characters and every tab, CR and LF are
dropped first, and an href with another scheme is returned unchanged).  One href
that cannot be resolved, such as ``http://[bad``, fails the whole page.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin


class LenientParser(HTMLParser):
    """A tokenizer that reads on after any malformed markup."""

    def parse_marked_section(self, i, report=1):
        # '<![x[' or '<![ if ]>': an unknown section is a comment up to the next '>'.
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1


class _AnchorHrefs(LenientParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        found = False
        value = None
        for name, attr_value in attrs:
            if name == "href":
                # A repeated attribute keeps its last value.
                found = True
                value = attr_value
        if found:
            self.hrefs.append(value if value is not None else "")


def anchor_hrefs(html: str) -> list[str]:
    """Every anchor href of the document, decoded, in document order."""
    parser = _AnchorHrefs()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def resolve_hrefs(page_url: str, hrefs: list[str]) -> tuple[list[str | None], bool]:
    """Resolved form of each href (None where it cannot be resolved) and whether
    every href resolved."""
    resolved: list[str | None] = []
    ok = True
    for href in hrefs:
        try:
            resolved.append(urljoin(page_url, href))
        except ValueError:
            resolved.append(None)
            ok = False
    return resolved, ok


def page_hrefs(page_url: str, html: str) -> list[tuple[int, str, str | None, bool, int | None]]:
    """One tuple per href: (position, href, resolved, kept, link_position).

    A link is kept when it starts with the case-sensitive text 'http' and no href of
    the page failed; link_position numbers kept links from 1.
    """
    hrefs = anchor_hrefs(html)
    resolved, ok = resolve_hrefs(page_url, hrefs)
    rows = []
    kept_count = 0
    for i, (href, target) in enumerate(zip(hrefs, resolved), start=1):
        kept = ok and target is not None and target.startswith("http")
        link_position = None
        if kept:
            kept_count += 1
            link_position = kept_count
        rows.append((i, href, target, kept, link_position))
    return rows
