-- uses: design_matrix
WITH h AS (
  SELECT league_id, season, row_no, label,
         md5('2:' || CAST(league_id AS VARCHAR) || ':' || season || ':' || CAST(row_no AS VARCHAR)) AS hx
  FROM design_matrix),
c AS (SELECT label, count(*) AS n_c FROM h GROUP BY label),
t AS (SELECT CAST(ceil(0.3 * (SELECT count(*) FROM h)) AS BIGINT) AS total, (SELECT count(*) FROM h) AS n),
q AS (SELECT c.label, (t.total * c.n_c) // t.n AS base, (t.total * c.n_c) % t.n AS frac, c.n_c, t.total
      FROM c, t),
extra AS (SELECT label, row_number() OVER (ORDER BY frac DESC, n_c DESC, label) AS k FROM q),
quota AS (SELECT q.label, q.base + CASE WHEN e.k <= q.total - (SELECT sum(base) FROM q) THEN 1 ELSE 0 END AS quota
          FROM q JOIN extra e USING (label))
SELECT h.league_id, h.season, h.row_no, h.label,
       CASE WHEN row_number() OVER (PARTITION BY h.label ORDER BY h.hx, h.league_id, h.season, h.row_no) <= quota.quota
            THEN 'test' ELSE 'train' END AS split
FROM h JOIN quota USING (label)
