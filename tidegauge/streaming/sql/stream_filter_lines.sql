WITH parsed AS {{scan_feed_lines}}
SELECT * FROM {{filter_reports feed_reports=parsed}}
