"""Readers for input tables, agency uploads, map layers and warehouse tables."""
