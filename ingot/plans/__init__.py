"""The warehouse jobs: silver, gold, checks, reports, analyses, loads and ingest."""
