SELECT *, month_kept * 1e5 / month_total AS kept_per_100k
FROM (SELECT *, (sum(total_events) OVER so_far)::BIGINT AS month_total,
             (sum(kept_reports) OVER so_far)::BIGINT AS month_kept
      FROM (SELECT file_date, feed_rows AS total_events, after_lag AS kept_reports
            FROM {{filter_funnel}})
      WINDOW so_far AS (PARTITION BY date_trunc('month', file_date) ORDER BY file_date))
