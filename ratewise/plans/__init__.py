"""Jobs: staging, marts, ingest, refresh and the named queries."""
