"""Planning over request tables: validation, default settings, byte-range read plans and output shapes."""
