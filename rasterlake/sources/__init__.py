"""Sources and sinks: archive tables, the current catalogue, ingest, array uploads, codestream files."""
