"""Raster lake: multi-resolution wavelet pyramids and image-archive reports as Spark jobs.

Images are held as long sample tables (``image_id, c, y, x, v``); every operator
takes and returns DataFrames and is built from Spark's own DataFrame/SQL
operations (windows, joins, aggregates), so Catalyst plans it and the work
spreads over the cluster by image, component and line.
"""

__version__ = "0.1.0"
