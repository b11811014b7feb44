"""Multi-step flows: guarded ingest, build-and-test, snapshot publishing."""
