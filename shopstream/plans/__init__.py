"""End-to-end batch jobs: layer derivation, Silver and Gold refreshes, reports."""
