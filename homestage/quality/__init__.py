"""Data quality audits of source data, records dropped during loads, and warehouse tables."""
