"""Data I/O: schemas, decoding, transactional tables and landing-zone readers."""
