"""Anchor targets of directory-listing pages, without a DOM.

Comments and ``script`` / ``style`` elements are removed first; then every
``<a ...>`` tag's ``href`` attribute value is taken in document order.  This
suits server-generated index pages.  Earlier attributes are stepped over whole,
so text inside their values is never taken for a target.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and script or style elements, whose anchors do not count.
HIDDEN_PATTERN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
# An <a> tag's href attribute (not data-href); group 1 is the raw value.
HREF_PATTERN = (r"""(?is)<a(?:\s+(?!href\s*=)[^\s=>]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?)*+"""
                r"""\s+href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
# Character entities decoded in attribute values; &amp; goes last so that
# "&amp;lt;" decodes once, to "&lt;".
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def visible_html(html: Column) -> Column:
    """The page without comments, scripts and styles."""
    return F.regexp_replace(html, HIDDEN_PATTERN, "")


def href_values(html: Column) -> Column:
    """Raw ``href`` values of the page's anchors, in document order."""
    return F.regexp_extract_all(visible_html(html), F.lit(HREF_PATTERN), 1)


def clean_href(raw: Column) -> Column:
    """Strip surrounding quotes and decode character entities."""
    quoted = (raw.startswith('"') & raw.endswith('"')) | (raw.startswith("'") & raw.endswith("'"))
    value = F.when(quoted & (F.length(raw) >= 2), F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    for entity, char in ENTITIES:
        value = F.replace(value, F.lit(entity), F.lit(char))
    return value
