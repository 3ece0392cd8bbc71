"""DataFrame -> DataFrame operators over postings, posting lines and the crawl feed."""
