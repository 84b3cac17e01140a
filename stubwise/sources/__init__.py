"""Table readers, corpus ingest (snapshot and edit merge) and decoding."""
