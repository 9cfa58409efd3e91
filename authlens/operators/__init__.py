"""DataFrame operators: keying, conforming, enrichment, quality flags,
reports, metrics and data tests."""
