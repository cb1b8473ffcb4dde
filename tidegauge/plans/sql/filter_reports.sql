SELECT * EXCLUDE (hostile, paired, located, timely)
FROM {{tested_reports}}
WHERE hostile AND paired AND located AND timely
