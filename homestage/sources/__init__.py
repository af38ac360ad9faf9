"""Data sources and sinks: the listing service, JSON zones and keyed Parquet tables."""
