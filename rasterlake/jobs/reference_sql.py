"""Reference SQL (DuckDB dialect) stating what a number of the jobs return.

Each constant restates one job's result rules directly in SQL over the archive
tables registered as views under their own names.  They are written apart
from the DataFrame code, so that tests can compare the two on real tables.
"""

from __future__ import annotations

from rasterlake.jobs.sql_fragments import CURRENT_CATALOG, with_clean, with_raster

# dtype range of an image: [lo, hi] from bit_depth and is_signed.
_LO = "CASE WHEN k.is_signed THEN -(1::BIGINT << (k.bit_depth - 1)) ELSE 0 END"
_HI = "CASE WHEN k.is_signed THEN (1::BIGINT << (k.bit_depth - 1)) - 1 ELSE (1::BIGINT << k.bit_depth) - 1 END"

CLEAN_SAMPLES = with_clean() + """
SELECT image_id, c, y, x, v FROM clean
"""

INGEST_QUALITY_BY_IMAGE = with_clean() + """,
extent AS (
  SELECT image_id, sum(ch * cw) AS positions FROM comps GROUP BY image_id
)
SELECT r.image_id,
       sum(copies) AS delivered,
       sum(copies - 1) AS exact_repeats,
       count(*) FILTER (WHERE reason = 'no_catalogue') AS no_catalogue,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'outside_extent') AS outside_extent,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE reason = 'conflicting') AS conflicting,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       any_value(e.positions) - count(*) FILTER (WHERE reason IS NULL) AS missing
FROM classified r LEFT JOIN extent e USING (image_id)
GROUP BY r.image_id
"""

IMAGE_VALUE_STATISTICS = with_clean() + f"""
SELECT s.image_id, s.c, count(*) AS n, min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v,
       count(DISTINCT v) AS distinct_values, count(*) FILTER (WHERE v = 0) AS zero_count,
       count(*) FILTER (WHERE v = {_HI}) AS at_max
FROM clean s JOIN cat k USING (image_id)
GROUP BY s.image_id, s.c
"""

SHAPES_PER_LEVEL = "WITH " + CURRENT_CATALOG + """,
comps AS (
  SELECT image_id, c, cod.levels AS levels,
         (height + coalesce(downsampling[c + 1].dy, 1) - 1) // coalesce(downsampling[c + 1].dy, 1) AS ch,
         (width + coalesce(downsampling[c + 1].dx, 1) - 1) // coalesce(downsampling[c + 1].dx, 1) AS cw
  FROM (SELECT *, unnest(range(num_components)) AS c FROM cat)
)
SELECT image_id, c, level::INT AS level,
       ((ch + (1::BIGINT << level) - 1) // (1::BIGINT << level))::INT AS height_at,
       ((cw + (1::BIGINT << level) - 1) // (1::BIGINT << level))::INT AS width_at
FROM (SELECT *, unnest(range(levels + 1)) AS level FROM comps)
"""

PREDICT_ONLY_KERNELS = "WITH " + CURRENT_CATALOG + """
SELECT image_id, cod.kernel AS kernel, coalesce(len(cod.steps), 0)::INT AS n_steps,
       cod.reversible AND coalesce(
         (SELECT bool_and(s.coef = 0) FROM unnest(cod.steps) AS t(s) WHERE s.kind = 'update'), true
       ) AS predict_only
FROM cat
"""

CONTAINER_PAGES = """
WITH p AS (SELECT DISTINCT * FROM container_pages)
SELECT path, page, compression, compression = 34712 AS is_codestream, byte_offset, nbytes,
       count(DISTINCT page) OVER (PARTITION BY path) AS pages_in_file,
       count(DISTINCT page) FILTER (WHERE compression = 34712) OVER (PARTITION BY path) AS codestream_pages
FROM p
"""

FIRST_CODESTREAM_PAGE = """
WITH p AS (SELECT DISTINCT * FROM container_pages WHERE compression = 34712),
numbered AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY page) - 1 AS i FROM p)
SELECT path, page, byte_offset, nbytes FROM numbered WHERE i = 0
"""

TILE_PART_BYTES_ROLLUP = "WITH " + CURRENT_CATALOG + """,
parts AS (
  SELECT image_id, (generate_subscripts(tile_parts, 1) - 1)::INT AS resolution, unnest(tile_parts) AS nbytes
  FROM cat WHERE tile_parts IS NOT NULL
)
SELECT image_id, resolution, sum(nbytes)::BIGINT AS nbytes, count(*) AS parts
FROM parts GROUP BY ROLLUP (image_id, resolution)
"""

READ_PLANS = "WITH " + CURRENT_CATALOG + """,
reads AS (
  SELECT DISTINCT * FROM requests WHERE lower(trim(kind)) = 'read'
),
j AS (
  SELECT r.request_id, r.image_id, k.path, k.byte_offset, k.nbytes, k.header_size, k.tile_parts,
         k.cod.levels AS n,
         greatest(least(coalesce(r.level, 0), k.cod.levels), 0) AS lvl
  FROM reads r JOIN cat k USING (image_id)
),
s AS (
  SELECT *,
    CASE WHEN tile_parts IS NOT NULL AND len(tile_parts) = n + 1
         THEN list_sum(tile_parts[1:n - lvl + 1]) END AS part_bytes
  FROM j
)
,
t AS (
  SELECT *, CASE WHEN header_size + part_bytes <= nbytes THEN header_size + part_bytes END AS partial FROM s
)
SELECT request_id, image_id, path, lvl::INT AS level, byte_offset AS start,
       coalesce(partial, nbytes) AS nbytes_to_read,
       partial IS NULL AS whole_read,
       CASE WHEN coalesce(partial, nbytes) <= 65536 THEN 1 ELSE 2 END AS reads
FROM t
"""

DECODED_CLIPPED = "WITH " + CURRENT_CATALOG + f"""
SELECT d.run_id, d.image_id, d.level, d.c, d.y, d.x,
       CASE WHEN k.bit_depth = 32 THEN d.v ELSE least(greatest(d.v, {_LO}), {_HI}) END AS v
FROM decoded d JOIN cat k USING (image_id)
"""

DECODED_WRAPPED = "WITH " + CURRENT_CATALOG + """,
w AS (
  SELECT d.*, k.is_signed,
         CASE WHEN k.bit_depth <= 8 THEN 8 WHEN k.bit_depth <= 16 THEN 16 ELSE 32 END AS b
  FROM decoded d JOIN cat k USING (image_id)
),
m AS (
  SELECT *, ((v % (1::BIGINT << b)) + (1::BIGINT << b)) % (1::BIGINT << b) AS u FROM w
)
SELECT run_id, image_id, level, c, y, x,
       CASE WHEN is_signed AND u >= (1::BIGINT << (b - 1)) THEN u - (1::BIGINT << b) ELSE u END AS v
FROM m
"""

DECODED_RANGE_AUDIT = "WITH " + CURRENT_CATALOG + f"""
SELECT d.image_id, d.level, count(*) AS n,
       count(*) FILTER (WHERE d.v < {_LO}) AS below,
       count(*) FILTER (WHERE d.v > {_HI}) AS above,
       min(d.v) AS min_v, max(d.v) AS max_v,
       (count(*) FILTER (WHERE d.v < {_LO} OR d.v > {_HI}))::DOUBLE / count(*) AS out_share
FROM decoded d JOIN cat k USING (image_id)
GROUP BY d.image_id, d.level
"""

QUANTIZED_COEFFICIENTS_STEP4 = """
SELECT image_id, c, detail_level, band, v_idx, u_idx,
       (sign(q) * floor(abs(q) / 4.0))::BIGINT AS q_index
FROM (SELECT DISTINCT * FROM coeffs)
"""

DEQUANTIZED_COEFFICIENTS_STEP4 = """
WITH qi AS (
  SELECT image_id, c, detail_level, band, v_idx, u_idx, (sign(q) * floor(abs(q) / 4.0))::BIGINT AS q_index
  FROM (SELECT DISTINCT * FROM coeffs)
)
SELECT image_id, c, detail_level, band, v_idx, u_idx,
       CASE WHEN q_index = 0 THEN 0.0 ELSE sign(q_index) * (abs(q_index) + 0.5) * 4.0 END AS value
FROM qi
"""

SUBSAMPLE_LEVEL1 = with_clean() + """
SELECT image_id, c, y // 2 AS y, x // 2 AS x, v FROM clean WHERE y % 2 = 0 AND x % 2 = 0
"""

_PAIRS = """,
pairs AS (
  SELECT d.run_id, d.image_id, d.level, d.c, d.y, d.x, d.v AS dv, s.v AS sv
  FROM decoded d JOIN clean s
    ON s.image_id = d.image_id AND s.c = d.c
   AND s.y = d.y * (1::BIGINT << d.level) AND s.x = d.x * (1::BIGINT << d.level)
)"""

DECODE_MSE_PER_COMPONENT = with_clean() + _PAIRS + """
SELECT p.run_id, p.c, any_value(p.image_id) AS image_id, count(*) AS n,
       avg(((dv - sv)::DOUBLE) ^ 2) AS mse,
       CASE WHEN avg(((dv - sv)::DOUBLE) ^ 2) = 0 OR any_value(k.bit_depth) IS NULL THEN NULL
            ELSE 10 * log10(((((1::BIGINT << any_value(k.bit_depth)) - 1))::DOUBLE ^ 2)
                            / avg(((dv - sv)::DOUBLE) ^ 2)) END AS psnr_db
FROM pairs p LEFT JOIN cat k USING (image_id)
GROUP BY p.run_id, p.c
"""

DECODE_ERROR_BOUND0 = with_clean() + _PAIRS + """,
per_run AS (
  SELECT run_id, any_value(image_id) AS image_id, min(v) AS min_v, max(v) AS max_v,
         count(*) FILTER (WHERE v < 0) AS below_bound
  FROM decoded GROUP BY run_id
),
paired AS (
  SELECT run_id, count(*) AS pairs, max(abs(dv - sv)) AS max_abs_error FROM pairs GROUP BY run_id
)
SELECT r.run_id, r.image_id, coalesce(p.pairs, 0) AS pairs, p.max_abs_error, r.min_v, r.max_v, r.below_bound
FROM per_run r LEFT JOIN paired p USING (run_id)
"""

DECODED_NEW_VALUES = with_clean() + """
SELECT d.image_id, d.v, count(*) AS occurrences
FROM decoded d
WHERE NOT EXISTS (SELECT 1 FROM clean s WHERE s.image_id = d.image_id AND s.v = d.v)
GROUP BY d.image_id, d.v
"""

DECODE_RUN_CHECKS = with_clean() + """,
runs AS (SELECT run_id, any_value(image_id) AS image_id, any_value(level) AS level FROM decoded GROUP BY run_id),
expected AS (
  SELECT r.run_id, s.c, s.y // (1::BIGINT << r.level) AS y, s.x // (1::BIGINT << r.level) AS x, s.v
  FROM runs r JOIN clean s ON s.image_id = r.image_id
  WHERE s.y % (1::BIGINT << r.level) = 0 AND s.x % (1::BIGINT << r.level) = 0
),
dec AS (SELECT DISTINCT run_id, c, y, x, v FROM decoded),
m AS (
  SELECT coalesce(e.run_id, d.run_id) AS run_id, e.v AS ev, d.v AS dv
  FROM expected e FULL OUTER JOIN dec d ON e.run_id = d.run_id AND e.c = d.c AND e.y = d.y AND e.x = d.x
)
SELECT r.run_id, r.image_id, r.level,
       count(dv) AS n_decoded, count(ev) AS n_expected,
       count(*) FILTER (WHERE dv IS NULL) AS missing,
       count(*) FILTER (WHERE ev IS NULL) AS extra,
       count(*) FILTER (WHERE ev IS NOT NULL AND dv IS NOT NULL AND ev <> dv) AS differing,
       max(abs(dv - ev)) AS max_abs_error,
       avg(((dv - ev)::DOUBLE) ^ 2) AS mse,
       count(*) FILTER (WHERE dv IS NULL OR ev IS NULL OR ev <> dv) = 0 AS lossless
FROM runs r JOIN m USING (run_id)
GROUP BY r.run_id, r.image_id, r.level
"""

REPEATED_DECODE_AGREEMENT = """
WITH outputs AS (
  SELECT image_id, level, run_id, list_sort(list(DISTINCT [c, y, x, v])) AS content
  FROM decoded GROUP BY image_id, level, run_id
)
SELECT image_id, level, count(*) AS runs, count(DISTINCT content) AS variants,
       count(DISTINCT content) = 1 AS stable
FROM outputs GROUP BY image_id, level HAVING count(*) >= 2
"""

_READ_RULES = "WITH " + CURRENT_CATALOG + """,
reads AS (
  SELECT DISTINCT request_id, image_id, level, skip_data, skip_recon FROM requests WHERE lower(trim(kind)) = 'read'
),
norm AS (
  SELECT r.request_id, r.image_id, k.image_id IS NULL AS unknown, k.cod.levels AS n,
         coalesce(r.level, 0) AS lvl,
         coalesce(r.skip_data, coalesce(r.level, 0)) AS sd,
         coalesce(r.skip_recon, coalesce(r.level, 0)) AS sr,
         r.level AS level, r.skip_recon AS skip_recon
  FROM reads r LEFT JOIN cat k USING (image_id)
),
broken AS (
  SELECT request_id, 'unknown_image' AS rule FROM norm WHERE unknown
  UNION ALL SELECT request_id, 'negative_level' FROM norm WHERE NOT unknown AND lvl < 0
  UNION ALL SELECT request_id, 'level_above_n' FROM norm WHERE NOT unknown AND lvl > n
  UNION ALL SELECT request_id, 'skip_data_above_n' FROM norm WHERE NOT unknown AND sd > n
  UNION ALL SELECT request_id, 'skip_recon_above_n' FROM norm WHERE NOT unknown AND sr > n
  UNION ALL SELECT request_id, 'recon_above_data' FROM norm WHERE NOT unknown AND sr > sd
)"""

READ_REQUEST_VIOLATIONS = _READ_RULES + """
SELECT DISTINCT request_id, rule FROM broken
"""

READ_OUTPUT_SHAPES = _READ_RULES + """
SELECT r.request_id, r.image_id,
       CASE WHEN k.num_components = 1 THEN [h, w]
            WHEN k.channel_order = 'CHW' THEN [k.num_components, h, w]
            ELSE [h, w, k.num_components] END AS shape,
       h::BIGINT * w * k.num_components
         * CASE WHEN k.bit_depth <= 8 THEN 1 WHEN k.bit_depth <= 16 THEN 2 ELSE 4 END AS nbytes_out
FROM (
  SELECT n.request_id, n.image_id, coalesce(n.skip_recon, n.level, 0) AS r FROM norm n
  WHERE n.request_id NOT IN (SELECT request_id FROM broken)
) r
JOIN cat k USING (image_id),
LATERAL (SELECT ((k.height + (1::BIGINT << r.r) - 1) // (1::BIGINT << r.r))::INT AS h,
                ((k.width + (1::BIGINT << r.r) - 1) // (1::BIGINT << r.r))::INT AS w)
"""

CATALOG_CUBE = "WITH " + CURRENT_CATALOG + """
SELECT CASE WHEN is_signed THEN 'int' ELSE 'uint' END || bit_depth AS dtype,
       cod.kernel AS kernel, cod.progression AS progression, num_components,
       GROUPING(dtype, kernel, progression, num_components)::INT AS grouping_mask,
       count(*) AS images, sum(nbytes)::BIGINT AS total_nbytes,
       sum(height::BIGINT * width * num_components)::BIGINT AS total_samples
FROM cat
GROUP BY CUBE (dtype, kernel, progression, num_components)
"""

_RANKED_UNITS = "WITH " + CURRENT_CATALOG + """,
u AS (
  SELECT u.*, upper(k.cod.progression) AS progression FROM units u JOIN cat k USING (image_id)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY image_id ORDER BY
      CASE progression WHEN 'LRCP' THEN layer WHEN 'RLCP' THEN resolution WHEN 'RPCL' THEN resolution
                       WHEN 'PCRL' THEN py WHEN 'CPRL' THEN c END,
      CASE progression WHEN 'LRCP' THEN resolution WHEN 'RLCP' THEN layer WHEN 'RPCL' THEN py
                       WHEN 'PCRL' THEN px WHEN 'CPRL' THEN py END,
      CASE progression WHEN 'LRCP' THEN c WHEN 'RLCP' THEN c WHEN 'RPCL' THEN px
                       WHEN 'PCRL' THEN c WHEN 'CPRL' THEN px END,
      CASE progression WHEN 'LRCP' THEN py WHEN 'RLCP' THEN py WHEN 'RPCL' THEN c
                       WHEN 'PCRL' THEN resolution WHEN 'CPRL' THEN resolution END,
      CASE progression WHEN 'LRCP' THEN px WHEN 'RLCP' THEN px WHEN 'RPCL' THEN layer
                       WHEN 'PCRL' THEN layer WHEN 'CPRL' THEN layer END
  ) AS rank
  FROM u
)"""

PROGRESSION_ORDER = _RANKED_UNITS + """
SELECT image_id, layer, resolution, c, py, px, progression, rank FROM ranked
"""

DEFAULT_PART_DIVISION = _RANKED_UNITS + """,
flagged AS (
  SELECT *, CASE WHEN progression = 'RLCP'
                  AND resolution <> lag(resolution) OVER (PARTITION BY image_id ORDER BY rank) THEN 1 ELSE 0 END
              AS starts
  FROM ranked
),
parted AS (
  SELECT *, sum(starts) OVER (PARTITION BY image_id ORDER BY rank ROWS UNBOUNDED PRECEDING)::INT AS part
  FROM flagged
)
SELECT image_id, part, min(rank) AS first_rank, count(*) AS units, sum(nbytes)::BIGINT AS nbytes
FROM parted GROUP BY image_id, part
"""

TILE_PART_INDEX_STATUS = "WITH " + CURRENT_CATALOG + """
SELECT image_id,
       CASE WHEN tile_parts IS NULL THEN 'missing'
            WHEN len(tile_parts) <> cod.levels + 1 THEN 'wrong_count'
            WHEN header_size + list_sum(tile_parts) > nbytes THEN 'overflow'
            ELSE 'ok' END AS status,
       len(tile_parts)::INT AS parts,
       list_sum(tile_parts)::BIGINT AS index_bytes
FROM cat
"""

DAILY_READ_BYTES = "WITH plans AS (" + READ_PLANS + """),
cat_now AS (""" + CURRENT_CATALOG.replace("cat AS (", "SELECT image_id, nbytes FROM (", 1) + """)
SELECT CAST(r.requested_at AS DATE) AS day, p.image_id, count(*) AS requests,
       sum(p.nbytes_to_read)::BIGINT AS bytes,
       count(*) FILTER (WHERE p.whole_read) AS whole_reads,
       sum(k.nbytes - p.nbytes_to_read)::BIGINT AS bytes_saved
FROM plans p
JOIN (SELECT DISTINCT request_id, requested_at FROM requests) r USING (request_id)
JOIN cat_now k USING (image_id)
GROUP BY 1, 2
"""

def _rev53_pass(src: str, keys: str, pos: str, value: str, out: str) -> str:
    """CTEs ``{out}_p`` / ``{out}``: one forward 5/3 pass of ``value`` along ``pos`` within lines ``keys``.

    Odd positions become H = X - floor((left + right) / 2), even positions
    L = X + floor((H left + H right + 2) / 4), with mirrored neighbours at the
    ends (a missing neighbour takes the other one).  ``>>`` is a floor shift.
    """
    w = f"(PARTITION BY {keys} ORDER BY {pos})"
    return f"""
{out}_n AS (
  SELECT *, lag({value}) OVER {w} AS _pl, lead({value}) OVER {w} AS _pr FROM {src}
),
{out}_p AS (
  SELECT * EXCLUDE (_pl, _pr),
         CASE WHEN {pos} % 2 = 1 THEN {value} - ((_pl + coalesce(_pr, _pl)) >> 1) ELSE {value} END AS _h
  FROM {out}_n
),
{out}_u AS (
  SELECT *, lag(_h) OVER {w} AS _hl, lead(_h) OVER {w} AS _hr FROM {out}_p
),
{out} AS (
  SELECT * EXCLUDE (_h, _hl, _hr),
         CASE WHEN {pos} % 2 = 0 AND coalesce(_hl, _hr) IS NOT NULL
              THEN _h + ((coalesce(_hl, _hr) + coalesce(_hr, _hl) + 2) >> 2) ELSE _h END AS _out
  FROM {out}_u
)"""


ROW_LIFTING_REV53 = with_raster("raster_lines AS (SELECT image_id, c, y, x, v FROM raster)") + "," + _rev53_pass(
    "raster_lines", "image_id, c, y", "x", "v", "row53"
) + """
SELECT image_id, c, y, CASE WHEN x % 2 = 1 THEN 'H' ELSE 'L' END AS band, (x >> 1)::INT AS k, _out AS value
FROM row53
"""

ROW_LIFTING_REV12 = with_raster() + """
SELECT image_id, c, y, CASE WHEN x % 2 = 1 THEN 'H' ELSE 'L' END AS band, (x >> 1)::INT AS k,
       CASE WHEN x % 2 = 1 THEN v - lag(v) OVER (PARTITION BY image_id, c, y ORDER BY x) ELSE v END AS value
FROM raster
"""

ZERO_FILLED_RASTER = with_raster() + """
SELECT image_id, c, y, x, v, filled FROM raster
"""

ONE_LEVEL_REV53_BAND_ENERGY = with_raster("cols_in AS (SELECT image_id, c, y, x, v FROM raster)") + "," + (
    _rev53_pass("cols_in", "image_id, c, x", "y", "v", "vert")
) + """,
rows_in AS (SELECT image_id, c, y, x, _out AS w FROM vert),""" + _rev53_pass(
    "rows_in", "image_id, c, y", "x", "w", "horiz"
).lstrip(",") + """
SELECT image_id, c,
       CASE WHEN x % 2 = 1 THEN 'H' ELSE 'L' END || CASE WHEN y % 2 = 1 THEN 'H' ELSE 'L' END AS band,
       count(*) AS n, sum(_out::HUGEINT * _out)::DECIMAL(38, 0) AS energy, count(*) FILTER (WHERE _out <> 0) AS nonzero
FROM horiz
GROUP BY ALL
"""

LATEST_DECODE_VS_SOURCE = with_clean() + """,
b AS (
  SELECT image_id, c, y, x, v FROM decoded WHERE level = 0
  QUALIFY row_number() OVER (PARTITION BY image_id, c, y, x ORDER BY decoded_at DESC, run_id DESC) = 1
),
m AS (
  SELECT coalesce(a.image_id, b.image_id) AS image_id, a.v AS av, b.v AS bv,
         a.c AS ac, a.y AS ay, a.x AS ax, b.c AS bc, b.y AS by_, b.x AS bx
  FROM clean a FULL OUTER JOIN b ON a.image_id = b.image_id AND a.c = b.c AND a.y = b.y AND a.x = b.x
)
SELECT image_id, count(ac) AS in_a, count(bc) AS in_b,
       count(*) FILTER (WHERE bc IS NULL) AS missing,
       count(*) FILTER (WHERE ac IS NULL) AS extra,
       count(*) FILTER (WHERE ac IS NOT NULL AND bc IS NOT NULL AND av IS DISTINCT FROM bv) AS differing,
       (max(ac) IS NOT DISTINCT FROM max(bc)) AND (max(ay) IS NOT DISTINCT FROM max(by_))
         AND (max(ax) IS NOT DISTINCT FROM max(bx)) AS same_shape,
       count(*) FILTER (WHERE bc IS NULL OR ac IS NULL OR av IS DISTINCT FROM bv) = 0 AS equal
FROM m GROUP BY image_id
"""


WRITE_REQUEST_VIOLATIONS = "WITH " + CURRENT_CATALOG + """,
writes AS (SELECT DISTINCT * FROM requests WHERE lower(trim(kind)) = 'write'),
n AS (
  SELECT w.*, coalesce(upper(w.channel_order), CASE WHEN w.ndim = 2 THEN 'HW' ELSE 'HWC' END) AS ord,
         upper(w.progression) AS prog, lower(w.kernel) AS kern,
         CASE WHEN left(w.dtype, 1) IN ('<', '>', '=', '|') THEN substr(w.dtype, 2) ELSE w.dtype END AS dt,
         k.image_id IS NULL AS unknown
  FROM writes w LEFT JOIN cat k USING (image_id)
),
m AS (
  SELECT *, CASE dt WHEN 'u1' THEN 'uint8' WHEN 'i1' THEN 'int8' WHEN 'u2' THEN 'uint16' WHEN 'i2' THEN 'int16'
                    WHEN 'u4' THEN 'uint32' WHEN 'i4' THEN 'int32' ELSE dt END AS dname,
            CASE WHEN kern = 'irv97' THEN false WHEN kern IN ('rev53', 'rev13', 'rev12') THEN true END AS kern_rev
  FROM n
)
SELECT request_id, 'order_ndim' AS rule FROM m WHERE length(ord) <> ndim
UNION ALL SELECT request_id, 'bad_order' FROM m WHERE length(ord) = ndim AND ord NOT IN ('HW', 'HWC', 'CHW')
UNION ALL SELECT request_id, 'bad_progression' FROM m
  WHERE prog IS NOT NULL AND prog NOT IN ('LRCP', 'RLCP', 'RPCL', 'PCRL', 'CPRL')
UNION ALL SELECT request_id, 'bad_kernel' FROM m WHERE kern IS NOT NULL AND kern NOT IN ('rev53', 'rev13', 'rev12', 'irv97')
UNION ALL SELECT request_id, 'kernel_reversible' FROM m WHERE reversible IS NOT NULL AND reversible <> kern_rev
UNION ALL SELECT request_id, 'bad_dtype' FROM m
  WHERE dname IS NULL OR dname NOT IN ('uint8', 'int8', 'uint16', 'int16', 'uint32', 'int32')
UNION ALL SELECT request_id, 'unknown_image' FROM m WHERE unknown
UNION ALL SELECT request_id, 'bad_levels' FROM m WHERE num_decompositions NOT BETWEEN 0 AND 32
"""

UNSTABLE_POSITIONS = """
WITH d AS (SELECT DISTINCT image_id, level, run_id, c, y, x, v FROM decoded),
runs AS (
  SELECT image_id, level, count(DISTINCT run_id) AS runs FROM d GROUP BY ALL HAVING count(DISTINCT run_id) >= 2
),
pos AS (
  SELECT d.image_id, d.level, d.c, d.y, d.x, count(DISTINCT d.v) AS n_values, count(DISTINCT d.run_id) AS n_runs,
         any_value(r.runs) AS runs
  FROM d JOIN runs r USING (image_id, level)
  GROUP BY d.image_id, d.level, d.c, d.y, d.x
)
SELECT image_id, level, c, y, x, n_values, n_runs FROM pos WHERE n_values > 1 OR n_runs < runs
"""

TILE_STATISTICS = with_clean() + """
SELECT s.image_id, s.c,
       floor((s.y + k.image_offset.y - k.tile_offset.y) / k.tile_size.h)::INT AS ty,
       floor((s.x + k.image_offset.x - k.tile_offset.x) / k.tile_size.w)::INT AS tx,
       count(*) AS n, min(v) AS min_v, max(v) AS max_v, sum(v)::BIGINT AS sum_v
FROM clean s JOIN cat k USING (image_id)
GROUP BY ALL
"""

_COLOR_IMAGES = """
color_images AS (
  SELECT image_id FROM cat
  WHERE num_components >= 3
    AND coalesce((SELECT bool_and(coalesce(d.dx, 1) = 1 AND coalesce(d.dy, 1) = 1)
                  FROM unnest(downsampling) AS t(d)), true)
),
rgb AS (
  SELECT image_id, y, x,
         max(v) FILTER (WHERE c = 0) AS r, max(v) FILTER (WHERE c = 1) AS g, max(v) FILTER (WHERE c = 2) AS b
  FROM raster WHERE image_id IN (SELECT image_id FROM color_images) AND c < 3
  GROUP BY image_id, y, x
)"""

REVERSIBLE_COLOR_FORWARD = with_raster(_COLOR_IMAGES) + """
SELECT image_id, 0 AS c, y, x, (r + 2 * g + b) >> 2 AS v FROM rgb
UNION ALL SELECT image_id, 1, y, x, b - g FROM rgb
UNION ALL SELECT image_id, 2, y, x, r - g FROM rgb
UNION ALL SELECT image_id, c, y, x, v FROM raster WHERE image_id IN (SELECT image_id FROM color_images) AND c >= 3
"""

COLOR_IMAGES_RASTER = with_raster(_COLOR_IMAGES) + """
SELECT image_id, c, y, x, v FROM raster WHERE image_id IN (SELECT image_id FROM color_images)
"""

IRREVERSIBLE_COLOR_FORWARD = with_raster(_COLOR_IMAGES) + """
SELECT image_id, 0 AS c, y, x, 0.299 * r + 0.587 * g + 0.114 * b AS value FROM rgb
UNION ALL SELECT image_id, 1, y, x, -0.16875 * r - 0.33126 * g + 0.5 * b FROM rgb
UNION ALL SELECT image_id, 2, y, x, 0.5 * r - 0.41869 * g - 0.08131 * b FROM rgb
UNION ALL SELECT image_id, c, y, x, v::DOUBLE FROM raster
  WHERE image_id IN (SELECT image_id FROM color_images) AND c >= 3
"""

CODE_BLOCK_PROFILE = "WITH " + CURRENT_CATALOG + """,
q AS (
  SELECT DISTINCT q.*, k.cod.block_w AS bw, k.cod.block_h AS bh FROM coeffs q JOIN cat k USING (image_id)
),
rows_ AS (
  SELECT image_id, c, detail_level, band, (v_idx // bh)::INT AS "by", (u_idx // bw)::INT AS bx, v_idx,
         count(*) AS n, count(*) FILTER (WHERE q <> 0) AS nonzero, max(abs(q)) AS peak
  FROM q GROUP BY ALL
)
SELECT image_id, c, detail_level, band, "by", bx, sum(n)::BIGINT AS n, sum(nonzero)::BIGINT AS nonzero,
       CASE WHEN max(peak) = 0 THEN 0 ELSE floor(log2(max(peak)))::INT + 1 END AS magnitude_bits,
       count(*) FILTER (WHERE nonzero = 0) AS zero_rows
FROM rows_ GROUP BY image_id, c, detail_level, band, "by", bx
"""

BAND_SPARSITY_BY_KERNEL = "WITH " + CURRENT_CATALOG + """,
q AS (SELECT DISTINCT q.*, k.cod.kernel AS kernel FROM coeffs q JOIN cat k USING (image_id)),
freq AS (SELECT kernel, detail_level, band, q, count(*) AS f FROM q GROUP BY ALL),
g AS (
  SELECT kernel, detail_level, band, sum(f) AS n, sum(f) FILTER (WHERE q <> 0) AS nz,
         sum(f * q::DOUBLE * q) AS energy, list(f) AS fs
  FROM freq GROUP BY ALL
)
SELECT kernel, detail_level, band, n::BIGINT AS n, coalesce(nz, 0)::BIGINT AS nonzero,
       1 - coalesce(nz, 0) / n AS zero_share,
       -list_sum(list_transform(fs, lambda f: (f / n) * log2(f / n))) AS entropy_bits,
       energy
FROM g
"""

ROW_LIFTING_REV13 = with_raster() + """
SELECT image_id, c, y, CASE WHEN x % 2 = 1 THEN 'H' ELSE 'L' END AS band, (x >> 1)::INT AS k,
       CASE WHEN x % 2 = 1
            THEN v - ((lag(v) OVER w + coalesce(lead(v) OVER w, lag(v) OVER w)) >> 1)
            ELSE v END AS value
FROM raster
WINDOW w AS (PARTITION BY image_id, c, y ORDER BY x)
"""


# The 9/7 lifting constants (ITU-T T.800 Annex F), as stated for the row transform.
_A97, _B97, _G97, _D97, _K97 = -1.586134342059924, -0.052980118572961, 0.882911075530934, 0.443506852043971, 1.230174104914001


def _lift_pass(src: str, out: str, parity: int, coef: float) -> str:
    """One 9/7 lifting step along rows: positions of ``parity`` add ``coef`` times both (mirrored) neighbours."""
    w = "(PARTITION BY image_id, c, y ORDER BY x)"
    return f"""
{out}_n AS (SELECT *, lag(w) OVER {w} AS _pl, lead(w) OVER {w} AS _pr FROM {src}),
{out} AS (
  SELECT image_id, c, y, x, _len,
         CASE WHEN x % 2 = {parity} AND coalesce(_pl, _pr) IS NOT NULL
              THEN w + ({coef}) * (coalesce(_pl, _pr) + coalesce(_pr, _pl)) ELSE w END AS w
  FROM {out}_n
)"""


ROW_LIFTING_IRV97 = with_raster(
    "s0 AS (SELECT image_id, c, y, x, count(*) OVER (PARTITION BY image_id, c, y) AS _len, v::DOUBLE AS w FROM raster)"
) + "," + ",".join([
    _lift_pass("s0", "s1", 1, _A97), _lift_pass("s1", "s2", 0, _B97),
    _lift_pass("s2", "s3", 1, _G97), _lift_pass("s3", "s4", 0, _D97),
]) + f"""
SELECT image_id, c, y, CASE WHEN x % 2 = 1 THEN 'H' ELSE 'L' END AS band, (x >> 1)::INT AS k,
       CASE WHEN _len = 1 THEN w WHEN x % 2 = 1 THEN w * {_K97} ELSE w / {_K97} END AS value
FROM s4
"""

# Law of the inverse row transform: every kernel rebuilds the raster exactly.
INVERSE_ROWS_EQUAL_RASTER = with_raster() + """
SELECT image_id, c, y, x, v FROM raster
"""

# Law of the lossless audit: every reversible-kernel image comes back with no differing sample.
LOSSLESS_AUDIT_LAW = with_raster() + """
SELECT k.image_id, k.cod.kernel AS kernel, k.cod.levels AS levels, count(*) AS n_samples, 0::BIGINT AS differing
FROM raster r JOIN cat k USING (image_id)
WHERE k.cod.kernel IN ('rev53', 'rev13', 'rev12')
GROUP BY ALL
"""

# Law of the predict-only check: every reduced level is the exact subsample and adds no values.
PREDICT_ONLY_LAW = with_raster() + """,
po AS (
  SELECT * FROM cat
  WHERE cod.reversible AND coalesce(
    (SELECT bool_and(s.coef = 0) FROM unnest(cod.steps) AS t(s) WHERE s.kind = 'update'), true)
    AND image_id IN (SELECT image_id FROM raster)
)
SELECT image_id, level::INT AS level,
       ((height + (1::BIGINT << level) - 1) // (1::BIGINT << level))
         * ((width + (1::BIGINT << level) - 1) // (1::BIGINT << level)) * num_components AS n_samples,
       0::BIGINT AS differing, 0::BIGINT AS new_values
FROM (SELECT *, unnest(range(1, cod.levels + 1)) AS level FROM po)
"""

CURRENT_CATALOG_WITH_MOVES = "WITH " + CURRENT_CATALOG + """
SELECT k.image_id, k.path, k.byte_offset, k.height, k.width, k.num_components, k.bit_depth, k.is_signed,
       k.channel_order, k.cod.levels AS levels, k.cod.kernel AS kernel, k.nbytes, k.scanned_at,
       (SELECT i.path FROM images i
        WHERE i.image_id = k.image_id AND i.scanned_at < k.scanned_at AND i.path <> k.path
        ORDER BY i.scanned_at DESC LIMIT 1) AS previous_path
FROM cat k
"""

RESOLVED_WRITE_SETTINGS = """
WITH broken AS (""" + WRITE_REQUEST_VIOLATIONS + """),
w AS (
  SELECT DISTINCT * FROM requests
  WHERE lower(trim(kind)) = 'write'
    AND request_id NOT IN (SELECT request_id FROM broken WHERE rule <> 'unknown_image')
),
r AS (
  SELECT *, coalesce(reversible,
                     CASE WHEN lower(kernel) = 'irv97' THEN false
                          WHEN lower(kernel) IN ('rev53', 'rev13', 'rev12') THEN true END,
                     true) AS rev,
            coalesce(upper(progression), 'RLCP') AS prog
  FROM w
)
SELECT request_id,
       coalesce(upper(channel_order), CASE WHEN ndim = 2 THEN 'HW' ELSE 'HWC' END) AS channel_order,
       prog AS progression,
       coalesce(lower(kernel), CASE WHEN rev THEN 'rev53' ELSE 'irv97' END) AS kernel,
       rev AS reversible,
       CASE WHEN NOT rev THEN qstep END AS qstep,
       coalesce(num_decompositions, 5) AS num_decompositions,
       coalesce(tileparts_at_resolutions, prog = 'RLCP') AS tileparts_at_resolutions,
       coalesce(tileparts_at_components, false) AS tileparts_at_components,
       coalesce(tlm, true) AS tlm
FROM r
"""

COEFFICIENT_LAYOUT = "WITH " + CURRENT_CATALOG + """,
comps AS (
  SELECT image_id, c, cod.levels AS n,
         (height + coalesce(downsampling[c + 1].dy, 1) - 1) // coalesce(downsampling[c + 1].dy, 1) AS ch,
         (width + coalesce(downsampling[c + 1].dx, 1) - 1) // coalesce(downsampling[c + 1].dx, 1) AS cw
  FROM (SELECT *, unnest(range(num_components)) AS c FROM cat)
),
lv AS (
  SELECT image_id, c, n, k,
         (ch + (1::BIGINT << (k - 1)) - 1) // (1::BIGINT << (k - 1)) AS h,
         (cw + (1::BIGINT << (k - 1)) - 1) // (1::BIGINT << (k - 1)) AS w
  FROM (SELECT *, unnest(range(1, n + 2)) AS k FROM comps)
),
bands AS (
  SELECT image_id, c, k AS detail_level, 'HL' AS band, (h + 1) // 2 AS bh, w // 2 AS bw FROM lv WHERE k <= n
  UNION ALL SELECT image_id, c, k, 'LH', h // 2, (w + 1) // 2 FROM lv WHERE k <= n
  UNION ALL SELECT image_id, c, k, 'HH', h // 2, w // 2 FROM lv WHERE k <= n
  UNION ALL SELECT image_id, c, k, 'LL', h, w FROM lv WHERE k = n + 1
),
q AS (
  SELECT image_id, c, detail_level, band, v_idx, u_idx, count(*) AS copies
  FROM coeffs WHERE image_id IN (SELECT image_id FROM cat) GROUP BY ALL
),
got AS (
  SELECT q.image_id, q.c, q.detail_level, q.band,
         count(*) FILTER (WHERE b.bh IS NOT NULL AND v_idx >= 0 AND u_idx >= 0 AND v_idx < b.bh AND u_idx < b.bw)
           AS present,
         count(*) FILTER (WHERE b.bh IS NULL OR v_idx < 0 OR u_idx < 0 OR v_idx >= b.bh OR u_idx >= b.bw) AS outside,
         sum(copies - 1) AS repeats
  FROM q LEFT JOIN bands b USING (image_id, c, detail_level, band)
  GROUP BY ALL
)
SELECT coalesce(b.image_id, g.image_id) AS image_id, coalesce(b.c, g.c) AS c,
       coalesce(b.detail_level, g.detail_level) AS detail_level, coalesce(b.band, g.band) AS band,
       coalesce(b.bh * b.bw, 0) AS expected, coalesce(g.present, 0) AS present,
       coalesce(g.outside, 0) AS outside, coalesce(g.repeats, 0)::BIGINT AS repeats
FROM bands b FULL OUTER JOIN got g USING (image_id, c, detail_level, band)
"""


ROW_MAJOR_EXPORT = with_clean() + """,
img AS (
  SELECT k.image_id, k.height AS h, k.width AS w, k.num_components AS nc,
         coalesce(upper(k.channel_order), CASE WHEN k.num_components = 1 THEN 'HW' ELSE 'HWC' END) AS ord
  FROM cat k
  WHERE (SELECT count(*) FROM clean s WHERE s.image_id = k.image_id) = k.height::BIGINT * k.width * k.num_components
),
ok AS (SELECT * FROM img WHERE ord IN ('HWC', 'CHW') OR (ord = 'HW' AND nc = 1))
SELECT ok.image_id,
       CASE ord WHEN 'HW' THEN [h, w] WHEN 'HWC' THEN [h, w, nc] ELSE [nc, h, w] END AS shape,
       ord AS channel_order,
       list(s.v ORDER BY CASE ord WHEN 'HW' THEN s.y * w + s.x
                                  WHEN 'HWC' THEN (s.y * w + s.x) * nc + s.c
                                  ELSE (s.c * h + s.y) * w + s.x END) AS values
FROM ok JOIN clean s USING (image_id)
GROUP BY ok.image_id, ord, h, w, nc
"""


# Job name -> the reference SQL of its result (default parameters).
BY_JOB = {
    "ingest_samples": CLEAN_SAMPLES,
    "ingest_quality_report": INGEST_QUALITY_BY_IMAGE,
    "image_statistics": IMAGE_VALUE_STATISTICS,
    "level_shapes": SHAPES_PER_LEVEL,
    "classify_kernels": PREDICT_ONLY_KERNELS,
    "container_page_listing": CONTAINER_PAGES,
    "entry_at": FIRST_CODESTREAM_PAGE,
    "bytes_by_resolution": TILE_PART_BYTES_ROLLUP,
    "plan_reads": READ_PLANS,
    "clip_to_dtype": DECODED_CLIPPED,
    "wrap_to_dtype": DECODED_WRAPPED,
    "range_audit": DECODED_RANGE_AUDIT,
    "quantize_coeffs": QUANTIZED_COEFFICIENTS_STEP4,
    "dequantize_coeffs": DEQUANTIZED_COEFFICIENTS_STEP4,
    "subsample_level": SUBSAMPLE_LEVEL1,
    "image_mse": DECODE_MSE_PER_COMPONENT,
    "error_stats": DECODE_ERROR_BOUND0,
    "new_values": DECODED_NEW_VALUES,
    "verify_decodes": DECODE_RUN_CHECKS,
    "determinism_audit": REPEATED_DECODE_AGREEMENT,
    "validate_read_requests": READ_REQUEST_VIOLATIONS,
    "read_output_shapes": READ_OUTPUT_SHAPES,
    "catalog_summary": CATALOG_CUBE,
    "progression_rank": PROGRESSION_ORDER,
    "divide_parts": DEFAULT_PART_DIVISION,
    "catalog_index_audit": TILE_PART_INDEX_STATUS,
    "daily_read_volume": DAILY_READ_BYTES,
    "dwt1d_rev53": ROW_LIFTING_REV53,
    "dwt1d_rev12": ROW_LIFTING_REV12,
    "densify_raster": ZERO_FILLED_RASTER,
    "band_energy": ONE_LEVEL_REV53_BAND_ENERGY,
    "compare_images": LATEST_DECODE_VS_SOURCE,
    "validate_write_requests": WRITE_REQUEST_VIOLATIONS,
    "unstable_images": UNSTABLE_POSITIONS,
    "assign_tiles": TILE_STATISTICS,
    "color_transform_forward": REVERSIBLE_COLOR_FORWARD,
    "color_transform_inverse": COLOR_IMAGES_RASTER,
    "color_transform_irreversible": IRREVERSIBLE_COLOR_FORWARD,
    "block_profile": CODE_BLOCK_PROFILE,
    "band_stats": BAND_SPARSITY_BY_KERNEL,
    "dwt1d_rev13": ROW_LIFTING_REV13,
    "dwt1d_irv97": ROW_LIFTING_IRV97,
    "idwt1d": INVERSE_ROWS_EQUAL_RASTER,
    "lossless_audit": LOSSLESS_AUDIT_LAW,
    "predict_only_subsample_check": PREDICT_ONLY_LAW,
    "current_catalog": CURRENT_CATALOG_WITH_MOVES,
    "resolve_write_settings": RESOLVED_WRITE_SETTINGS,
    "coefficient_layout_audit": COEFFICIENT_LAYOUT,
}
