"""Inputs and outputs: readers, CSV drop ingest, warehouse loads, exports and snapshots."""
