{fx_quotes}
{fx_snapshots}
, pq AS (
{fx_page_quote_rows}
), pairs AS (
  SELECT s.currency, s.observed_at, s.mid AS topic_mid, q.page_id, q.row_no, q.fetched_at, q.page_mid,
    row_number() OVER (PARTITION BY s.currency, s.observed_at
                       ORDER BY abs(epoch(q.fetched_at) - epoch(s.observed_at)), q.fetched_at, q.page_id, q.row_no) AS rn
  FROM snap s JOIN pq q ON q.currency = s.currency AND abs(epoch(q.fetched_at) - epoch(s.observed_at)) <= 900
)
SELECT s.currency, s.observed_at, s.mid AS topic_mid, p.page_id, p.row_no, p.fetched_at, p.page_mid,
  s.mid - p.page_mid AS mid_diff,
  CASE WHEN p.page_id IS NULL THEN 'no_page' WHEN p.page_mid IS NULL THEN 'page_unreadable' WHEN abs(s.mid - p.page_mid) <= 1e-6 THEN 'matched' ELSE 'differs' END AS status
FROM snap s LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p ON p.currency = s.currency AND p.observed_at = s.observed_at
