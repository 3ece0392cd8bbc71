"""Structured Streaming jobs over the crawl feed and over folders of posting files."""
