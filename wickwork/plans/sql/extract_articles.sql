WITH found AS (
    SELECT DISTINCT page_id, url, fetched_at,
        regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) AS raw_title,
        regexp_extract(regexp_extract(html, '(?i)<time(\s[^>]*)?>'), '\s(?i:datetime)="([^"]*)"', 1)
            AS published,
        replace(regexp_extract(html, '(?s)<(?i:span class)="views">(.*?)</(?i:span)>', 1), ',', '')
            AS views
    FROM news_pages
)
SELECT page_id, url,
    CASE WHEN contains(url, '://')
        THEN lower(regexp_extract(url, '://([^/:?#]*)', 1)) END AS source,
    raw_title.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;',
        '''')
        .replace('&amp;', '&').regexp_replace('[[:space:]]+', ' ', 'g').trim(' ') AS title,
    coalesce(
        CASE WHEN regexp_full_match(published,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(published AS TIMESTAMPTZ) END,
        fetched_at
    ) AS created_date,
    CASE WHEN regexp_full_match(views, '[0-9]+') THEN TRY_CAST(views AS INT) END AS view_number
FROM found WHERE title <> ''
