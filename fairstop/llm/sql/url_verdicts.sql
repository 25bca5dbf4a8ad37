-- Every page against every rule, without an index.
WITH rules(rule, verdict) AS (
    VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'),
           ('com/de/', 'block'), ('*/wp-admin/*', 'block'), ('*/wp-login.php*', 'block'), ('*/login?*', 'block'),
           ('*/cart/*', 'block'), ('*/checkout/*', 'block'), ('*?replytocom=*', 'block'), ('*;jsessionid=*', 'block'),
           ('*.exe', 'block'), ('*.apk', 'block'), ('*.torrent', 'block')
    UNION ALL
    SELECT '~' || unnest(['casino', 'poker', 'bets', 'betting', 'jackpot', 'porn', 'xxx', 'adult', 'escort', 'pills',
                          'viagra', 'cialis', 'ads', 'adserver', 'spam']), 'block'
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://[^?#]*([^#]*)', 1) AS query
    FROM pages
)
SELECT page_id, host, path, if(rules.rule[1] IN ('*', '~'), NULL, rules.rule) AS rule,
       coalesce(verdict, 'allow') AS verdict, if(rules.rule[1] IN ('*', '~'), rules.rule, NULL) AS wildcard
FROM urls LEFT JOIN rules ON CASE
    WHEN rules.rule LIKE '*%' THEN host || path || query LIKE replace(rules.rule, '*', '%')
    WHEN rules.rule LIKE '~%' THEN regexp_matches('.' || host || '.', '[.-]' || rules.rule[2:] || '[:.-]')
    ELSE ends_with('.' || host, '.' || split_part(rules.rule, '/', 1)) AND starts_with(path, regexp_extract(rules.rule, '/.*'))
END
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY rules.rule[1] IN ('*', '~'), length(rules.rule) DESC, rules.rule DESC
) = 1
