"""Readers and writers: scraped tables, curated trees, footers, SQLite snapshots."""
