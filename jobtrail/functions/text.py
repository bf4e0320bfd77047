"""Column functions over posting text: locations, names, hashes and HTML.

Every function here maps Columns to a Column and stays inside Spark's JVM
expression engine, so it runs under whole-stage code generation on every
executor.  Regular expressions are written for Java's engine with the
exact character classes the warehouse defines, because Java's ``\\s``,
``\\b``, ``\\v`` and ``trim`` differ from the plain-text definitions below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends by the warehouse's trim: space, no-break
# space, Ogham space mark, U+2000 to U+200A, narrow no-break space, medium
# mathematical space and ideographic space.  Tab and newline are not among them.
TRIM_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# The white-space class used for collapsing and splitting: space, tab, LF, FF, CR.
# Vertical tab is deliberately not a member.
WS = "[ \\t\\n\\f\\r]"

# One layer of HTML entity decoding: the 22 entities the warehouse knows.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#34;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", " "),
    ("&#160;", " "),
    ("&mdash;", "—"),
    ("&ndash;", "–"),
    ("&rsquo;", "’"),
    ("&lsquo;", "‘"),
    ("&ldquo;", "“"),
    ("&rdquo;", "”"),
    ("&hellip;", "…"),
    ("&bull;", "•"),
    ("&middot;", "·"),
    ("&trade;", "™"),
    ("&reg;", "®"),
    ("&copy;", "©"),
    ("&deg;", "°"),
    ("&amp;", "&"),
]

# Elements whose content a reader never sees as text.
HIDDEN_ELEMENTS = "audio|iframe|noscript|script|style|svg|template|video"

# Elements that start on a new line, besides list items.
LINE_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr"
    "|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|tr|ul"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c) -> Column:
    """Trim the warehouse's blank characters (``TRIM_CHARS``) from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def collapse_whitespace(c) -> Column:
    """Trim blanks, then turn each white-space run into a single space."""
    return F.regexp_replace(trim_blank(c), WS + "+", " ")


def split_locations(c) -> Column:
    """Split a free-text location on ``|`` or ``;``, removing white space around them.

    Keeps order, repeats and empty items; commas do not split; NULL stays NULL.
    """
    unified = F.regexp_replace(trim_blank(c), WS + "*[|;]" + WS + "*", ";")
    return F.split(unified, ";", -1)


def sorted_names(c) -> Column:
    """Names of an array of ``{name}`` structs, sorted by code point, NULLs last."""
    return F.array_sort(F.transform(_col(c), lambda x: x["name"]))


def content_hash(title, content, location_name, departments, offices, url) -> Column:
    """Lowercase hex MD5 that identifies one version of a posting.

    Six parts joined by ``||`` with NULL parts as empty text: the title; the raw
    body with blanks trimmed and white space collapsed; the sorted location
    items; the sorted department names; the sorted office names; the URL.
    List order, location separators and body reflowing therefore never change
    the hash.
    """
    # array_join skips NULL names, so where the sort puts them does not
    # matter here and the native sort_array serves.
    parts = [
        _col(title),
        collapse_whitespace(content),
        F.array_join(F.sort_array(split_locations(location_name)), ","),
        F.array_join(F.sort_array(F.transform(_col(departments), lambda x: x["name"])), ","),
        F.array_join(F.sort_array(F.transform(_col(offices), lambda x: x["name"])), ","),
        _col(url),
    ]
    return F.md5(F.concat_ws("||", *[F.coalesce(p, F.lit("")) for p in parts]))


def html_unescape(c) -> Column:
    """Decode exactly one layer of the known HTML entities (``HTML_ENTITIES``).

    The text is read once: each piece after an ampersand opens with an entity's
    name or stays as it is.
    """
    chars = F.create_map(*[F.lit(x) for entity, char in HTML_ENTITIES for x in (entity[1:], char)])

    def decode(piece: Column, i: Column) -> Column:
        end = F.instr(piece, ";")
        decoded = F.concat(chars[F.substring(piece, F.lit(1), end)], F.substring(piece, end + 1, F.length(piece)))
        return F.when(i == 0, piece).otherwise(F.coalesce(decoded, F.concat(F.lit("&"), piece)))

    return F.array_join(F.transform(F.split(_col(c), "&", -1), decode), "")


def plain_text(c) -> Column:
    """The text that a reader of a twice-escaped HTML fragment sees, one line
    for each paragraph, heading, list item or table cell.

    As in a browser, white space in the source only parts words, and elements
    decide where lines begin.  List items start with a bullet.  Comments and
    elements such as scripts leave nothing behind, and there are no empty
    lines.  NULL stays NULL.
    """
    html = html_unescape(html_unescape(_col(c)))
    seen = F.regexp_replace(html, f"(?is)<!--.*?-->|<({HIDDEN_ELEMENTS})\\b.*?</\\1\\s*>", " ")
    marked = F.regexp_replace(seen, "(?i)<li(?=[\\s>])[^>]*>", "<br>• ")
    lines = F.split(marked, f"(?i)</?(?:li|{LINE_ELEMENTS})(?=[\\s/>])[^>]*>", -1)

    def read(line: Column) -> Column:
        words = html_unescape(F.regexp_replace(line, "</?[A-Za-z][^>]*>|[\u200b-\u200d\ufeff]", ""))
        return F.btrim(F.regexp_replace(words, "(?U)\\s+", " "))

    return F.array_join(F.filter(F.transform(lines, read), lambda x: ~x.isin("", "•")), "\n")


def body_passages(c) -> Column:
    """The texts between the tags of an HTML body, however often it is escaped, each
    once, with white space collapsed.  NULL text gives NULL."""
    pieces = F.split(html_unescape(html_unescape(html_unescape(c))), "<[^>]*>", -1)
    read = F.transform(pieces, lambda p: F.btrim(F.regexp_replace(p, "(?U)\\s+", " ")))
    return F.array_distinct(F.filter(read, lambda p: p != ""))


def body_words(c) -> Column:
    """All words of an HTML body in order, lower-cased: runs of letters and digits
    outside tags, however often the body is escaped.  NULL text gives NULL."""
    html = html_unescape(html_unescape(html_unescape(c)))
    shown = F.lower(F.regexp_replace(html, "<[^>]*>", " "))
    return F.regexp_extract_all(shown, F.lit("[\\p{L}\\p{N}]+"), F.lit(0))


def char_count(c) -> Column:
    """Length in code points, as a long."""
    return F.length(_col(c)).cast("long")


def word_count(c) -> Column:
    """Number of words, which are runs without white space; 0 for an empty text."""
    words = F.filter(F.split(_col(c), WS + "+", -1), lambda w: w != "")
    # Tested for NULL first: size() of NULL is -1 when ANSI mode is off.
    return F.when(_col(c).isNotNull(), F.size(words)).cast("long")


def body_key(c) -> Column:
    """MD5 of the body after ``collapse_ws_plain``: the same prose under any
    reflowing gets one key."""
    return F.md5(collapse_ws_plain(c))


def collapse_ws_plain(c) -> Column:
    """Trim space, tab, LF, FF and CR at both ends and collapse inner runs."""
    return F.regexp_replace(
        F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", ""), WS + "+", " ")
