SELECT month,
       row_number() OVER (
           PARTITION BY month ORDER BY num_mentions DESC, severity DESC, event_id)::INT AS row_no,
       event_id, event_date, a1_country, a2_country, event_code, action_geo, num_mentions,
       num_mentions / nullif(sum(num_mentions) OVER (PARTITION BY month), 0) AS mention_share,
       source_url
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM {{scored_events}})
QUALIFY row_no <= 10
