"""Operators of the catalogue: HTML field extraction, shop profiles, crawl frontier, offers,
record quality checks and publishing sinks."""
