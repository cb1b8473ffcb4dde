SELECT * FROM {{merge_reports}}
