{fx_page_quotes}
SELECT page_id,
  CASE WHEN has_block THEN regexp_replace(
    replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_extract_all(block, '(?is)<span\b[^>]*>(.*?)</span\s*>', 1)[2], '<[^>]*>', '', 'g'),
      '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS date_text
FROM r
