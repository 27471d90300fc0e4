-- Every page against every rule, and against the hosts whose names give them away.
WITH addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
ruled AS (
    SELECT page_id, domain || prefix AS rule, verdict
    FROM addresses JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
unwanted AS (
    SELECT DISTINCT host AS domain FROM addresses
    WHERE list_has_any(regexp_split_to_array(host, '[.-]'), [
        'casino', 'poker', 'bet', 'bets', 'betting', 'adult', 'porn', 'xxx', 'pills', 'viagra',
        'ads', 'adserver', 'spam'
    ])
),
listed AS (
    SELECT page_id, arg_max(domain, length(domain)) AS domain
    FROM addresses JOIN unwanted ON ends_with('.' || host, '.' || domain)
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(domain IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, domain, NULL) AS listed_host
FROM addresses LEFT JOIN ruled USING (page_id) LEFT JOIN listed USING (page_id)
