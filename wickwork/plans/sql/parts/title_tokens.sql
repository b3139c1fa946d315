SELECT id AS news_id, unnest(regexp_extract_all(lower(title), '\pL+')) AS token FROM news_fact
