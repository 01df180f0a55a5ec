"""Data I/O: schemas, file-based tables, databases and safe publishing of outputs."""
