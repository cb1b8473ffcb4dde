-- The finite decimal number in `value_text`, or null.
CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(TRY_CAST(value_text AS DOUBLE))
     THEN TRY_CAST(value_text AS DOUBLE) END
