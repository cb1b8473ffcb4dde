-- `measure` over its mean in the base year, or failing that in the whole series, times 100.
measure * 100 / coalesce(
    nullif(avg(measure) FILTER (year(month) = base_year) OVER (PARTITION BY series), 0),
    nullif(avg(measure) OVER (PARTITION BY series), 0))
