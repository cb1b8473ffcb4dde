-- The host of `source_url` without a leading "www.", or null.
nullif(
    regexp_replace(regexp_extract(lower(source_url), '^https?://([^/:?#]*)', 1), '^www\.', ''),
    '')
