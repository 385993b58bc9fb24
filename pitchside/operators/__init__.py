"""DataFrame-to-DataFrame operators: entities, marts, checks, analytics, ingest and reports."""
