SELECT kind, lower(term) AS term, weight FROM news_terms
QUALIFY row_number() OVER (PARTITION BY kind, lower(term) ORDER BY term_id DESC) = 1
