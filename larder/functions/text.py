"""Text expressions for recall notices, URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.codes import STATE_ABBREVIATIONS

# An ISO calendar date at the start of a text.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _dash(title: Column, start: int) -> Column:
    """Place of the first hyphen or en dash (U+2013) from a character on, or 0."""
    return F.locate("-", F.translate(title, "\u2013", "-"), start)


def title_company(title: Column) -> Column:
    """Company part of a ``Company - Product`` title: the text before the first
    dash after the first character. '' without one; null for a null title."""
    dash = _dash(title, 2)
    return F.when(dash > 0, F.regexp_replace(F.substring(title, F.lit(1), dash - 1), r"(?U)\s+\z", "")).when(title.isNotNull(), "")


def title_product(title: Column) -> Column:
    """Product part of a ``Company - Product`` title: all text after the first
    dash. '' when nothing follows one; null for a null title."""
    dash = _dash(title, 1)
    return F.when(dash > 0, F.regexp_replace(F.substr(title, dash + 1), r"(?U)\A\s+", "")).when(title.isNotNull(), "")


def parse_iso_date(text: Column) -> Column:
    """The date written at the start of an ISO date or date-time text, whatever
    follows (time, offset); null for other texts or impossible dates."""
    return F.when(
        F.coalesce(text.rlike(ISO_DATE_PREFIX), F.lit(False)),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def tag_states(text: Column, states=STATE_ABBREVIATIONS) -> Column:
    """Abbreviations of the states a text mentions, in list order joined by
    ', '. A full name matches in any case, an abbreviation only in capitals,
    both even inside other words. '' for no match or a null text."""
    lowered = F.lower(text)
    hits = [
        F.when(lowered.contains(name.lower()) | text.contains(abbr), F.lit(abbr))
        for abbr, name in states
    ]
    return F.concat_ws(", ", *hits)


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def resolve_href(href: Column, base: Column) -> Column:
    """Prefix the site's base URL to an href starting with '/', else keep it."""
    return F.when(href.startswith("/"), F.concat(base, href)).otherwise(href)


def url_slug(url: Column, max_chars: int = 200) -> Column:
    """Landing file stem of a URL: trailing '/' removed, last segment, cut to
    ``max_chars`` characters."""
    stripped = F.regexp_replace(url, r"/+\z", "")
    return F.substring(F.substring_index(stripped, "/", -1), 1, max_chars)


def is_landable_slug(slug: Column) -> Column:
    """False for slugs that cannot name a file: '', '.' and '..'."""
    return slug.isNotNull() & ~slug.isin("", ".", "..")


def labelled_line(text: Column, label: str) -> Column:
    """Text after the first ``label`` up to the next newline, stripped of
    white space; null when the label is absent or the text is null."""
    pos = F.locate(label, text)
    rest = F.substr(text, pos + F.lit(len(label)))
    line = F.substring_index(rest, "\n", 1)
    return F.when(pos > 0, F.regexp_replace(line, r"(?U)\A\s+|\s+\z", ""))


def host_of(url: Column) -> Column:
    """Text between '://' and the next '/' of a URL; null without '://'."""
    pos = F.locate("://", url)
    return F.when(pos > 0, F.substring_index(F.substr(url, pos + 3), "/", 1))
