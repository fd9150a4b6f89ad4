"""Visible text of one page: the per-row helper behind the word index."""

from __future__ import annotations

from payrank.functions.html_links import LenientParser

#: Elements whose content is code, not text.
UNSEEN = ("script", "style")


class _Text(LenientParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.unseen = False

    def handle_starttag(self, tag, attrs):
        self.unseen = tag in UNSEEN

    def handle_endtag(self, tag):
        self.unseen = False

    def handle_data(self, data):
        if not self.unseen:
            self.pieces.append(data)


def page_text(html: str) -> str:
    """The character data of a page, title included, with references decoded.

    Tags, comments, scripts and styles are left out; a line feed stands in their place, so
    that they separate words.
    """
    parser = _Text()
    parser.feed(html)
    parser.close()
    return "\n".join(parser.pieces)
