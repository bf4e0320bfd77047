"""Column functions: text normalisation, hashing, HTML cleaning and dates."""

from jobtrail.functions.dates import (
    audit_stamp,
    days_observed,
    parse_instant,
    seconds_between,
    utc_date,
    week_start,
)
from jobtrail.functions.text import (
    body_key,
    body_passages,
    body_words,
    char_count,
    collapse_whitespace,
    collapse_ws_plain,
    content_hash,
    html_unescape,
    sorted_names,
    split_locations,
    plain_text,
    trim_blank,
    word_count,
)

__all__ = [
    "audit_stamp", "body_key", "body_passages", "body_words", "char_count", "collapse_whitespace",
    "collapse_ws_plain", "content_hash", "days_observed", "html_unescape",
    "parse_instant", "seconds_between", "sorted_names",
    "split_locations", "plain_text", "trim_blank", "utc_date",
    "week_start", "word_count",
]
