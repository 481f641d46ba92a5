"""DuckDB reference queries for the site classification jobs."""

from leadlens.plans.shared_sql import AGED_VISITS, CURRENT_REPLIES, TERMS_IN_RESULT

_MAIN_DOMAIN = r"regexp_extract(lower(host), '([^.]*\.)?[^.]*$')"
_REPLY_DOMAIN = "lower(split_part(content, '|', 1))"

TAGGED_REPLIES = f"""
SELECT reply_id, coalesce(array_to_string(found, '|'), '') AS matches, len(found)::INT AS match_count,
       coalesce(array_to_string(list_sort(list_distinct(found)), '|'), '') AS category
FROM (SELECT reply_id, {TERMS_IN_RESULT} AS found FROM domain_replies)"""

REPLY_STORE = f"""
SELECT content, reply_id, result, replied_at, attempts, failures
FROM (SELECT content, count(*) AS attempts, count(*) - count(result) AS failures FROM domain_replies GROUP BY ALL)
LEFT JOIN {CURRENT_REPLIES} USING (content)"""

EXPORTED_REPLIES = (
    f"SELECT content, nullif(result, '') AS result FROM {CURRENT_REPLIES}"
)

USER_INTEREST_TAGS = f"""
WITH newest AS (
    SELECT {_REPLY_DOMAIN} AS domain, result FROM domain_replies WHERE result IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY replied_at DESC, reply_id DESC) = 1),
tags AS (SELECT domain, unnest(list_distinct({TERMS_IN_RESULT})) AS tag FROM newest),
recent AS (
    SELECT uid, {_MAIN_DOMAIN} AS domain, count(*) OVER (PARTITION BY uid) AS total FROM {AGED_VISITS}
    WHERE age < 30)
SELECT uid, tag, count(*) AS visits, count(DISTINCT domain) AS domains, count(*) / max(total) AS share
FROM recent JOIN tags USING (domain) GROUP BY ALL"""

UNCLASSIFIED_DOMAINS = f"""
SELECT main_domain, visits, users, site_name
FROM (SELECT {_MAIN_DOMAIN} AS main_domain, count(DISTINCT visit_id) AS visits, count(DISTINCT uid) AS users
      FROM host_visits WHERE host <> '' GROUP BY ALL)
LEFT JOIN (SELECT lower(main_domain) AS main_domain, last(site_name ORDER BY row_id) AS site_name
           FROM web_domains WHERE site_name IS NOT NULL GROUP BY 1) USING (main_domain)
WHERE main_domain NOT IN (SELECT {_REPLY_DOMAIN} FROM domain_replies WHERE result IS NOT NULL)"""

SITES_WITH_CLASSES = f"""
SELECT row_id, main_domain, site_name,
       coalesce(array_to_string(list_sort(list_distinct({TERMS_IN_RESULT})), '|'), '') AS category
FROM web_domains LEFT JOIN {CURRENT_REPLIES} ON content = main_domain || '|' || site_name"""
