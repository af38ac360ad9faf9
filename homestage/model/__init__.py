"""The source listing schema and the eight warehouse tables derived from it."""
