SELECT counterpart, event_date, events, rate, list_avg(before) AS baseline,
       (rate - baseline) / list_stddev_samp(before) AS z_score
FROM (SELECT *, list(rate) OVER (PARTITION BY counterpart ORDER BY event_date
                                 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
      FROM {{daily_rates}})
WHERE len(before) = 28 AND list_unique(before) > 1 AND events >= 3 AND z_score >= 3
