WITH p AS (
  SELECT page_id, crawl_id, page_no, fetched_at,
    regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<(?:script|style)\b[^>]*>.*?</(?:script|style)\s*>', '', 'g') AS h
  FROM policy_pages
), t AS (
  SELECT *, regexp_replace(regexp_extract(h, '(?is)<div\b[^>]*\bid\s*=\s*"policyRateHistory"[^>]*>.*?<table\b[^>]*>(.*?)</table\s*>', 1),
      '(?is)<thead\b[^>]*>.*?</thead\s*>', '', 'g') AS body
  FROM p WHERE regexp_matches(h, '(?is)<div\b[^>]*\bid\s*=\s*"policyRateHistory"[^>]*>.*?<table\b')
), rw AS (
  SELECT *, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS body_rows FROM t
), e AS (
  SELECT page_id, crawl_id, page_no, fetched_at, unnest(body_rows) AS row_html, unnest(generate_series(1, len(body_rows))) AS row_no
  FROM rw
), k AS (
  SELECT *, list_transform(
      list_filter(regexp_extract_all(row_html, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1), lambda c: NOT contains(c, chr(10))),
      lambda c: replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
             '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS kept
  FROM e
), rec AS (
  SELECT page_id, crawl_id, page_no, fetched_at, CAST(row_no AS INTEGER) AS row_no, kept[1] AS date_text, kept[2] AS rate_text FROM k
)
