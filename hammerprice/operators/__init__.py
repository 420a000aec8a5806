"""The data work: ingest, listing history, price features, summaries and checks."""
