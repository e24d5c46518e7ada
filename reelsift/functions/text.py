"""Column expressions for review text: cleaning, label normalisation and mention extraction.

Every function maps Column -> Column and is built from Spark SQL built-ins (regular
expressions, split, higher-order array functions), so the work stays inside the JVM and
runs wherever the rows are. Null input gives null output throughout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written out so that the same class works in Java regexes
# and in RE2 (used by the DuckDB check queries).
WHITESPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = "[" + WHITESPACE_CHARS + "]"
NON_WHITESPACE = "[^" + WHITESPACE_CHARS + "]"

# Markup removed by strip_html: comments, script and style elements with their content, and
# any tag that starts with '<' followed by a letter, '/', '!' or '?' and runs to the next '>'.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<script\b.*?</script\s*>"
    r"|<style\b.*?</style\s*>"
    r"|<[a-z/!?][^>]*>"
)

# HTML entities decoded after the markup is gone, in this order; &amp; comes last so that
# nothing is decoded twice ('&amp;lt;' becomes '&lt;').
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&middot;", "\u00b7"),
    ("&copy;", "\u00a9"),
    ("&amp;", "&"),
]

BRACKETS_PATTERN = r"\[[^\]]*\]"
URL_PATTERN = "http" + NON_WHITESPACE + "+"
LETTERS_ONLY_PATTERN = r"^\p{L}+$"

# A rating is the run of ASCII digits right before the first '/10' that follows a digit.
RATING_PATTERN = r"([0-9]+)/10"
RATING_MIN, RATING_MAX = 1, 10

# Cue words that introduce a quoted film title (lowercase, matched without a left boundary).
TITLE_CUES = ["about", "film", "movie", "saw", "see", "seeing", "view", "viewing", "watch",
              "watched", "watching"]
TITLE_PATTERN = "(?:" + "|".join(TITLE_CUES) + r') "([^\n]+?)"'
TITLE_MAX_CHARS = 1000

# A director is one or more capitalised ASCII words after 'directed by '.
DIRECTOR_PATTERN = r"directed by ([A-Z][a-z]+(?: [A-Z][a-z]+)*)"
# The same for Java: possessive, so that very long runs of names need no stack.
DIRECTOR_PATTERN_JAVA = r"directed by ([A-Z][a-z]++(?: [A-Z][a-z]++)*+)"

LABELS = ("positive", "negative")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(text: Column | str) -> Column:
    """Remove markup and decode the common entities; a tag leaves nothing in its place.

    Only texts holding a '<' or a '&' can change, so a plain substring test on the input
    column skips the regular expression and the entity passes for all other texts.
    """
    c = _col(text)
    out = F.regexp_replace(c, MARKUP_PATTERN, "")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.when(c.contains("<") | c.contains("&"), out).otherwise(c)


def strip_brackets(text: Column | str) -> Column:
    """Delete each span from '[' to the next ']' (no nesting, may cross lines)."""
    return F.regexp_replace(_col(text), BRACKETS_PATTERN, "")


def strip_urls(text: Column | str) -> Column:
    """Delete every 'http' (case-sensitive) followed by a non-empty non-white-space run."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def split_whitespace(text: Column | str) -> Column:
    """Split on runs of Unicode white space; empty pieces at the ends are removed."""
    return F.filter(F.split(_col(text), WHITESPACE + "+"), lambda t: t != "")


def keep_words(text: Column | str, stopwords: Iterable[str], keep_case: bool = False) -> Column:
    """Keep the tokens whose lowercase form is all letters and not a stopword.

    Tokens are joined with single spaces, lowercased unless ``keep_case``. No kept token gives
    the empty string. ``stopwords`` is a small, bounded list that becomes a hash-set lookup.
    """
    stop = sorted(set(stopwords))

    def keep(t: Column) -> Column:
        low = F.lower(t)
        test = low.rlike(LETTERS_ONLY_PATTERN)
        if stop:
            test = test & ~low.isin(stop)
        return test

    kept = F.filter(split_whitespace(text), keep)
    if not keep_case:
        kept = F.transform(kept, F.lower)
    return F.array_join(kept, " ")


def clean_text(text: Column | str, stopwords: Iterable[str], keep_case: bool = False) -> Column:
    """Markup, then brackets, then links, then the word filter: the full cleaning chain."""
    return keep_words(strip_urls(strip_brackets(strip_html(text))), stopwords, keep_case)


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), "^" + WHITESPACE + "+|" + WHITESPACE + "+$", "")


def normalize_label(sentiment: Column | str) -> Column:
    """'positive' or 'negative' after trimming and lowercasing, otherwise null."""
    s = F.lower(trim_whitespace(sentiment))
    return F.when(s.isin(*LABELS), s)


def is_blank(text: Column | str) -> Column:
    """True when the text is null or holds only Unicode white space."""
    c = _col(text)
    return c.isNull() | c.rlike("^" + WHITESPACE + "*$")


def extract_rating(text: Column | str) -> Column:
    """The digits before the first '/10' as an int when 1 to 10, else null."""
    digits = F.regexp_extract(_col(text), RATING_PATTERN, 1)
    value = F.when(digits != "", digits).try_cast("int")
    return F.when(value.between(RATING_MIN, RATING_MAX), value)


def extract_title(text: Column | str) -> Column:
    """The first quoted title after a cue word, when 1 to 1000 characters long, else null."""
    title = F.regexp_extract(_col(text), TITLE_PATTERN, 1)
    return F.when(F.length(title).between(1, TITLE_MAX_CHARS), title)


def extract_director(text: Column | str) -> Column:
    """The longest run of capitalised words after the first usable 'directed by ', else null."""
    name = F.regexp_extract(_col(text), DIRECTOR_PATTERN_JAVA, 1)
    return F.when(name != "", name)
