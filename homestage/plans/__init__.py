"""The load pipeline: from requests through the raw and curated zones to the eight warehouse tables."""
