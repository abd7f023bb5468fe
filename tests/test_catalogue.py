"""A small made-up site, from its ranking page to its paper pages."""

import datetime as dt

from quire.plans.catalogue import crawl_to_catalogue

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
BASE = "https://econ-index.example"
PAGE_SCHEMA = "url string, fetched_ts timestamp_ntz, status int, html string"


def ranking(*journals):
    rows = "".join(
        f'<tr bgcolor="#e6e6e6"><td>{rank}</td><td><a href="/s/{code}.html">{name}, Press</a></td>'
        "<td>9.5</td><td>900</td><td>100</td><td>950</td></tr>" for rank, code, name in journals
    )
    return f"<table>{rows}</table>"


def listing(*paths):
    links = "".join(f'<li><b><a href="{p}.html">x</a></b></li>' for p in paths)
    return f"<ul>{links}</ul>"


def paper(title, authors, codes):
    return (
        f'<meta name="handle" content="h"><meta name="citation_title" content="{title}">'
        f'<meta name="citation_authors" content="{authors}"><meta name="jel_code" content="{codes}">'
        '<meta name="date" content="2020-01-01"><meta name="citation_year" content="2020">'
        '<meta name="citation_abstract" content="About trade.">'
        '<div id="refs"><a href="/a/abc/journa/v1y2020i1p11-20.html">r</a></div>'
    )


def test_each_flow_reads_what_the_one_before_stored(spark, tmp_path):
    first, second, unlisted = (f"/a/abc/journa/v1y2020i1p{p}" for p in ("1-10", "11-20", "21-30"))
    pages = [
        # The second load drops Gamma and renames Alpha; Beta is not ranked well enough to be walked.
        (f"{BASE}/top/journals.html", T1, 200, ranking((1, "abc/journa", "Alpha"), (2, "abc/gammaj", "Gamma"), (99, "abc/betajo", "Beta"))),
        (f"{BASE}/top/journals.html", T2, 200, ranking((3, "abc/journa", "Alpha Two"), (99, "abc/betajo", "Beta"))),
        (f"{BASE}/s/abc/journa.html", T2, 200, listing(first, second, "/a/abc/gammaj/v1", "/a/new/journl/v1", "/p/abc/papers/1")),
        (f"{BASE}/s/abc/gammaj.html", T2, 200, listing("/a/abc/gammaj/not-walked")),
        (f"{BASE}/s/abc/betajo.html", T2, 200, listing("/a/abc/betajo/not-walked")),
        (f"{BASE}{first}.html", T2, 200, paper("Trade", "Wu, B; Ames, A", "F1; A2")),
        (f"{BASE}{second}.html", T2, 404, None),
        (f"{BASE}{unlisted}.html", T2, 200, paper("Unlisted", "No, One", "A1")),
    ]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    root = f"{tmp_path}/out"
    rows = {r.aref: r[2:] for r in crawl_to_catalogue(spark, str(tmp_path), root).collect()}
    assert rows == {
        first: ("Alpha", 3, "Trade", 2020, "About trade.", ["Ames, A", "Wu, B"], ["A2", "F1"]),
        second: ("Alpha", 3, None, None, None, [], []),
        "/a/abc/gammaj/v1": ("Gamma", None, None, None, None, [], []),
    }
    rejects = spark.read.parquet(f"{root}/aref_rejects")
    assert [(r.aref, r.reason) for r in rejects.collect()] == [("/a/new/journl/v1", "unknown_journal")]
    links = spark.read.parquet(f"{root}/lz_references").select("referrer", "referent").collect()
    assert sorted(map(tuple, links)) == [(first, second), (unlisted, second)]


def test_without_pages_there_is_no_catalogue(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    assert crawl_to_catalogue(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
