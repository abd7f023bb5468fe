"""Column expressions for the warehouse's natural and surrogate keys.

Journal code: a 3-character publisher, '/', a 6-character journal, e.g.
``abc/journa``. Article path: ``/a/PUB/JOURNA/ART`` where the publisher is
characters 4-6, the journal 8-13 and the article everything from 15 on; the
parts are cut by position, separators are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder sentence the site shows when a paper has no abstract.
ABSTRACT_PLACEHOLDER = "No abstract is available for this item."

# Host of the indexed site; stored pages carry full URLs under it.
SITE_BASE = "https://econ-index.example"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_md5(text) -> Column:
    """Lower-case hex MD5 of ``text`` grouped 8-4-4-4-12 like a UUID; NULL stays NULL."""
    return F.regexp_replace(
        F.md5(_col(text)),
        r"^(.{8})(.{4})(.{4})(.{4})(.{12})$",
        "$1-$2-$3-$4-$5",
    )


def journal_code(kuerzel) -> Column:
    """The journal code with trailing blanks removed."""
    return F.rtrim(_col(kuerzel))


def is_valid_journal_code(code) -> Column:
    """Ten characters with '/' in fourth place."""
    c = _col(code)
    return (F.length(c) == 10) & (F.substring(c, 4, 1) == F.lit("/"))


def code_pub(code) -> Column:
    return F.substring(_col(code), 1, 3)


def code_jour(code) -> Column:
    return F.substring(_col(code), 5, 6)


def journal_id(pub, jour) -> Column:
    """Stable journal ID: UUID-formatted MD5 of 'pub/jour', so retries agree."""
    return uuid_md5(F.concat(_col(pub), F.lit("/"), _col(jour)))


def path_pub(path) -> Column:
    return F.substring(_col(path), 4, 3)


def path_jour(path) -> Column:
    return F.substring(_col(path), 8, 6)


def path_art(path) -> Column:
    return F.substr(_col(path), F.lit(15))


def path_journal(path) -> Column:
    """'PUB/JOURNA' of an article path, cut by position."""
    return F.concat(path_pub(path), F.lit("/"), path_jour(path))


def is_article_path(path) -> Column:
    return _col(path).startswith("/a/")


def article_id(pub, jour, art) -> Column:
    """Deterministic article ID: UUID-formatted MD5 of pub || jour || art."""
    return uuid_md5(F.concat(_col(pub), _col(jour), _col(art)))


def strip_html_suffix(path) -> Column:
    """Drop a trailing '.html' (exactly the last five characters)."""
    p = _col(path)
    return F.when(p.endswith(".html"), drop_last_chars(p, 5)).otherwise(p)


def drop_last_chars(path, n: int) -> Column:
    """Everything but the last ``n`` characters ('' when shorter)."""
    p = _col(path)
    return p.substr(F.lit(1), F.greatest(F.length(p) - n, F.lit(0)))


def listing_url(code, page, base: str = SITE_BASE) -> Column:
    """Listing page URL: base + '/s/' + code + page number (none on page 1) + '.html'."""
    pg = _col(page)
    return F.concat(
        F.lit(base + "/s/"),
        _col(code),
        F.when(pg > 1, pg.cast("string")).otherwise(F.lit("")),
        F.lit(".html"),
    )


def paper_url(path, base: str = SITE_BASE) -> Column:
    return F.concat(F.lit(base), _col(path), F.lit(".html"))
