"""quire: a Spark warehouse for economics journals, articles, papers and citations.

The package turns raw feeds (journal ranking loads, discovered article paths,
scraped paper metadata, citation links and stored web pages) into registries,
slowly changing histories, citation-graph results and reports. Every job is a
DataFrame plan; batch and streaming entry points share the same operators.

Layout:
    sources/    reading feeds and stored pages, writing delimited feed files
    functions/  column expressions: key parsing, identifiers, text normalisation
    operators/  reusable DataFrame operators: history folds, pair counting,
                graph iterations, HTML extraction, audits
    plans/      the jobs: one function per report or table, taking a feed folder
    streaming/  Structured Streaming pipelines over the same operators
"""

__version__ = "0.1.0"
