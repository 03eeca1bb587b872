{policy_records}
SELECT page_id, crawl_id, page_no, row_no, date_text, rate_text FROM rec
