"""Regular expressions for scanning HTML in a single left-to-right pass.

As in a browser, an unclosed comment, tag or quoted attribute value extends to the end of the page. A match therefore
never fails once it has begun, there is no backtracking, and run time is linear in page length. The patterns behave the
same on the JVM and in the `re` module.
"""

import html
import re

from carelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Everything after the tag name. Quotes only count after an equals sign, and a quoted `>` does not close the tag.
ATTRIBUTES = r"""(?:[^>=]++|=[ \t\n\f\r]*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+"""
NAME_END = r"(?![^ \t\n\f\r/>])"
TAG_NAME = r"[a-zA-Z][^ \t\n\f\r/>]*+"
COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?+)"
# Doctypes, processing instructions and end tags without a name.
DECLARATION = r"<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?+"


def tag(name: str = TAG_NAME) -> str:
    """Return a pattern for a whole tag whose name, including any leading slash, matches `name` case-insensitively."""
    return rf"<(?i:{name}){NAME_END}{ATTRIBUTES}>?+"


def raw_text_element(name: str) -> str:
    """Return a pattern for a whole element such as `script`, whose content is not parsed as markup."""
    return (
        rf"{tag(name)}(?:[^<]++|<(?!/(?i:{name}){NAME_END}))*+(?:{tag('/' + name)})?+"
    )


def decode_references(text: str) -> str:
    """Decode character references once. Numeric references may be any length; out-of-range ones become U+FFFD."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*+", r"&#\1", text)
    return html.unescape(text)
