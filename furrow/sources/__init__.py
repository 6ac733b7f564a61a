"""Data I/O: input schemas, file formats, job outputs and incrementally updated tables."""
