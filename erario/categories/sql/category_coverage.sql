-- uses: located_units
SELECT count(*) AS units, count(categoria) AS matched, count(*) - count(categoria) AS unmatched,
       coalesce(100 * count(categoria) / nullif(count(*), 0), 0) AS pct_matched
FROM located_units
