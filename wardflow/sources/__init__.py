"""Readers of the landed tables and writers of landing batches and run manifests."""
