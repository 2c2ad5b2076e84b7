"""String cleaning and class-anchored HTML extraction as column expressions.

Pages are matched with regular expressions instead of a DOM, so every expression
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode's white space, the usual characters first; by default, trim() removes spaces only.
WHITE_SPACE = (" \n\t\r\x0b\f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Named and numeric entities the statistics pages use, decoded after tags are removed.
# "&amp;" comes last so that an escaped entity is not decoded twice.
ENTITIES = [
    ("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
    ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"), ("&copy;", "©"), ("&amp;", "&"),
]


def strip(c: Column) -> Column:
    """Remove white space, newlines included, from both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def decode_entities(c: Column) -> Column:
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def html_text(c: Column) -> Column:
    """Text content of an HTML fragment: tags removed, entities decoded where there are any."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    return F.when(F.contains(c, F.lit("&")), decode_entities(text)).otherwise(text)


def clean_text(c: Column) -> Column:
    return strip(html_text(c))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def class_token(cls: str) -> str:
    """Pattern for a class attribute that holds `cls` among its words; tried as the first word first."""
    return r'\sclass\s*=\s*"(?:[^"]*?\s)??' + _quote(cls) + r'(?:\s[^"]*)?"'


def class_exact(cls: str) -> str:
    """Pattern for a class attribute equal to `cls` as a whole."""
    return r'\sclass\s*=\s*"' + _quote(cls) + '"'


def _quote(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch)
    return "".join(out)


def opening_tag(tag: str, attr_pattern: str) -> str:
    """An opening `tag` up to its attributes, when one of them matches attr_pattern.

    The attribute is looked for from the left, where a tag's class mostly stands.
    """
    return "<" + tag + r"\b(?=[^>]*?" + attr_pattern + ")"


def until(stop: str) -> str:
    """Everything before the next `<` that `stop` follows, or before the end.

    Text between tags is taken in whole runs, which is faster than `.*?` and needs
    no stack, however many tags there are.
    """
    return "[^<]*(?:<(?!" + stop + ")[^<]*)*+"


def element_pattern(tag: str, attr_pattern: str) -> str:
    """Inner HTML (group 1) of each `tag` element whose opening tag matches attr_pattern."""
    close = "/" + tag + r"\s*>"
    return opening_tag(tag, attr_pattern) + "[^>]*>(" + until(close) + ")<" + close


def all_inner(html: Column, tag: str, attr_pattern: str) -> Column:
    """Array of inner HTML of matching elements, in document order."""
    return F.regexp_extract_all(html, F.lit(element_pattern(tag, attr_pattern)), 1)


def first_inner(html: Column, tag: str, attr_pattern: str) -> Column:
    """Inner HTML of the first matching element, or null; the page is read no further than that element."""
    element = F.regexp_extract(html, element_pattern(tag, attr_pattern), 0)
    return F.get(all_inner(element, tag, attr_pattern), 0)


def attr_value(tag_html: Column, attr: str) -> Column:
    """Value of an attribute in an opening tag, or null."""
    return F.nullif(F.regexp_extract(tag_html, r'\s' + _quote(attr) + r'\s*=\s*"([^"]*)"', 1), F.lit(""))


def last16(c: Column) -> Column:
    """The id at the end of a detail-page link: its last 16 characters."""
    return F.nullif(F.substring(c, -16, 16), F.lit(""))
