"""Jobs (ingest, transform, resume, merge) and the named queries built on them."""
