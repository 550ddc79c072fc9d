"""Scans of the input tables: captured pages, category seeds, crawl rules, staged feeds and run manifests."""
