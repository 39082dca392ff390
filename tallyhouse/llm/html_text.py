"""Extract the visible text, title and links of an HTML page in one lenient, linear-time pass."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text, and elements whose content isn't page text.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote br caption dd div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr
    ul""".split()
)
RAW_ELEMENTS_PATTERN = "script|style|title|template|noscript"

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>{RAW_ELEMENTS_PATTERN})(?=[\s/>]){ATTRIBUTES_PATTERN}>?(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)
        |(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Page(NamedTuple):
    text: str
    title: str | None
    language: str | None
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse a page into one line of text per block, decoding entities and collapsing whitespace."""
    lines, links = [[]], []
    title = language = anchor = None
    position = 0
    for markup in MARKUP_RE.finditer(html + "<br>"):
        if text := html[position : markup.start()]:
            lines[-1].append(text := unescape(text))
            if anchor is not None:
                anchor.append(text)
        position = markup.end()

        tag = (markup["tag"] or "").lower()
        if tag.lstrip("/") in BLOCK_ELEMENTS:
            lines.append([])
        elif tag in ("a", "/a"):
            url = _get_attribute(markup["attributes"], "href")
            anchor = None if url is None else []
            if url is not None:
                links.append((url, anchor))
        elif tag == "html":
            language = _get_attribute(markup["attributes"], "lang")
        elif title is None and (markup["raw"] or "").lower() == "title":
            title = _collapse_whitespace(
                [unescape(html[slice(*markup.span("inside"))])]
            )

    text = "\n".join(filter(None, map(_collapse_whitespace, lines)))
    return Page(
        text,
        title,
        language,
        [
            {"url": url, "text": _collapse_whitespace(anchor_text)}
            for url, anchor_text in links
        ],
    )


def _collapse_whitespace(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *values in ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            return "".join(values).replace("&amp;", "&").strip()
    return None
