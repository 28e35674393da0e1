"""DataFrame operators: table specs, curation, gazetteer tagging, quality checks, profiles and
integrity checks (digests, checksum lists, manifests, diffs)."""
