"""Readers for postings tables, raw posting CSV files and the crawl feed."""

from jobscope.sources.tables import read_feed, read_lines, read_postings

__all__ = ["read_feed", "read_lines", "read_postings"]
