"""Batch jobs. Each reads and writes a `Warehouse`, returns its main result, and is safe to rerun if interrupted."""
