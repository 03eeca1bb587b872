WITH p AS (
  SELECT page_id, fetched_at,
    regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<(?:script|style)\b[^>]*>.*?</(?:script|style)\s*>', '', 'g') AS h
  FROM fx_pages
), b AS (
  SELECT page_id, fetched_at, COALESCE(regexp_matches(h, '(?is)<div\b[^>]*\bid\s*=\s*"fxRateBlock"'), FALSE) AS has_block,
    regexp_extract(h, '(?is)<div\b[^>]*\bid\s*=\s*"fxRateBlock"[^>]*>(.*?)</div\s*>', 1) AS block
  FROM p
), t AS (
  SELECT *, regexp_extract_all(block, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS tables FROM b
), r AS (
  SELECT *, list_filter(
      list_transform(regexp_extract_all(tables[1], '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1),
        lambda rw: list_transform(regexp_extract_all(rw, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
          lambda c: regexp_replace(
                 replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
                   '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
                 '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))),
      lambda cells: len(cells) > 0 AND COALESCE(cells[3] <> 'Kurs Jual', TRUE)) AS quotes
  FROM t
)
