"""Reference SQL (DuckDB dialect) for the shared inputs of the jobs.

Each job's reference SQL starts from these common table expressions over the
archive tables registered as views under their own names.  They restate the
validation and raster rules independently of the DataFrame code, so tests can
compare the two.
"""

# Current catalogue, component extents, validated rows, clean samples and the
# zero-filled raster, as one WITH-list prefix.
CURRENT_CATALOG = """
cat AS (
  SELECT * FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scanned_at DESC) = 1
)"""

COMPONENTS = """
comps AS (
  SELECT image_id, c,
         (height + coalesce(downsampling[c + 1].dy, 1) - 1) // coalesce(downsampling[c + 1].dy, 1) AS ch,
         (width + coalesce(downsampling[c + 1].dx, 1) - 1) // coalesce(downsampling[c + 1].dx, 1) AS cw
  FROM (SELECT *, unnest(range(num_components)) AS c FROM cat)
)"""

CLASSIFIED = """
drows AS (
  SELECT image_id, c, y, x, v, count(*) AS copies FROM samples GROUP BY ALL
),
drows2 AS (
  SELECT *, count(v) OVER (PARTITION BY image_id, c, y, x) AS n_values FROM drows
),
classified AS (
  SELECT r.image_id, r.c, r.y, r.x, r.v, r.copies,
    CASE
      WHEN k.image_id IS NULL THEN 'no_catalogue'
      WHEN r.v IS NULL THEN 'null_value'
      WHEN r.c < 0 OR r.c >= k.num_components OR r.y < 0 OR r.x < 0
        OR r.y >= (k.height + coalesce(k.downsampling[r.c + 1].dy, 1) - 1) // coalesce(k.downsampling[r.c + 1].dy, 1)
        OR r.x >= (k.width + coalesce(k.downsampling[r.c + 1].dx, 1) - 1) // coalesce(k.downsampling[r.c + 1].dx, 1)
        THEN 'outside_extent'
      WHEN (k.is_signed AND (r.v < -(1::BIGINT << (k.bit_depth - 1)) OR r.v > (1::BIGINT << (k.bit_depth - 1)) - 1))
        OR (NOT k.is_signed AND (r.v < 0 OR r.v > (1::BIGINT << k.bit_depth) - 1))
        THEN 'out_of_range'
      WHEN r.n_values > 1 THEN 'conflicting'
    END AS reason
  FROM drows2 r LEFT JOIN cat k USING (image_id)
),
clean AS (
  SELECT image_id, c, y, x, v FROM classified WHERE reason IS NULL
)"""

RASTER = """
rcomps AS (
  SELECT * FROM comps WHERE image_id IN (SELECT image_id FROM clean)
),
rgrid AS (
  SELECT image_id, c, y, unnest(range(cw)) AS x
  FROM (SELECT image_id, c, cw, unnest(range(ch)) AS y FROM rcomps)
),
raster AS (
  SELECT g.image_id, g.c, g.y, g.x, coalesce(s.v, 0) AS v, s.v IS NULL AS filled
  FROM rgrid g LEFT JOIN clean s USING (image_id, c, y, x)
)"""


def with_clean(*extra: str) -> str:
    """``WITH`` prefix defining cat, comps, classified and clean, plus ``extra`` CTEs."""
    return "WITH " + ",".join([CURRENT_CATALOG, COMPONENTS, CLASSIFIED, *extra])


def with_raster(*extra: str) -> str:
    """``WITH`` prefix that also defines the zero-filled ``raster``."""
    return with_clean(RASTER, *extra)
