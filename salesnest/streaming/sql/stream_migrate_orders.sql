SELECT * EXCLUDE (required_date, shipped_date, comments)
FROM ({{migration/migrate_from_text_dump}})
