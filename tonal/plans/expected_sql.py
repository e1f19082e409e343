"""What the jobs return, stated as plain SQL over the landed tables.

Each constant is a DuckDB query over views named like the landed tables
(``raw_articles``, ``article_scores``, ...).  The tests run them and compare with the
Spark jobs of the same name.  Shared steps (bronze, silver, gold) are composed from
the CTE bodies below.
"""

# Watermark in force per (outlet, load).  While an outlet has no watermark, a load
# leaves the newest timestamp among link groups without an undated row (m_clean);
# afterwards the watermark is a running maximum of the loads' newest timestamps.
LOAD_MARKS = """
    WITH null_keys AS (SELECT DISTINCT source, batch_id, link FROM raw_articles WHERE timestamp IS NULL),
    flagged AS (SELECT r.source, r.batch_id, r.timestamp,
                       EXISTS (SELECT 1 FROM null_keys n WHERE n.source = r.source
                               AND n.batch_id = r.batch_id AND n.link IS NOT DISTINCT FROM r.link) AS undated_group
                FROM raw_articles r),
    per_batch AS (SELECT source, batch_id, max(timestamp) AS m_all,
                         max(timestamp) FILTER (WHERE NOT undated_group) AS m_clean
                  FROM flagged GROUP BY source, batch_id),
    fc AS (SELECT *, min(batch_id) FILTER (WHERE m_clean IS NOT NULL) OVER (PARTITION BY source) AS first_mark_load
           FROM per_batch),
    fb AS (SELECT *, max(CASE WHEN batch_id = first_mark_load THEN m_clean END) OVER (PARTITION BY source) AS base
           FROM fc)
    SELECT source, batch_id,
           CASE WHEN batch_id > first_mark_load THEN
                greatest(base, coalesce(max(CASE WHEN batch_id > first_mark_load THEN m_all END)
                    OVER (PARTITION BY source ORDER BY batch_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), base)) END AS watermark
    FROM fb
"""

BRONZE_INCREMENTAL = f"""
WITH marks AS ({LOAD_MARKS}),
passing AS (
    SELECT r.*, m.watermark FROM raw_articles r JOIN marks m USING (source, batch_id)
    WHERE m.watermark IS NULL OR r.timestamp > m.watermark)
SELECT headline, link, body, timestamp, source, batch_id, ingest_seq FROM passing
QUALIFY row_number() OVER (
    PARTITION BY source, link, CASE WHEN link IS NULL THEN batch_id END
    ORDER BY batch_id DESC, timestamp DESC NULLS FIRST, ingest_seq DESC) = 1
"""

BRONZE_FULL_REFRESH = """
SELECT headline, link, body, timestamp, source, batch_id, ingest_seq FROM raw_articles
QUALIFY row_number() OVER (PARTITION BY source, link
                           ORDER BY timestamp DESC NULLS FIRST, ingest_seq DESC) = 1
"""

SILVER_ARTICLES = f"""
WITH bronze AS ({BRONZE_INCREMENTAL})
SELECT headline, link, body, timestamp, source FROM bronze
QUALIFY row_number() OVER (PARTITION BY link, source
                           ORDER BY timestamp DESC NULLS FIRST, ingest_seq DESC) = 1
"""

GOLD_ARTICLES_SCORED = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT s.link, s.headline, s.body, s.source, s.timestamp, a.sentiment_score, a.scored_at
FROM silver s JOIN article_scores a ON s.link = a.link
"""

GOLD_DAILY = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED})
SELECT source, CAST(timestamp AS DATE) AS article_date,
       avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_articles
FROM gold GROUP BY ALL
ORDER BY article_date DESC NULLS FIRST, source
"""

GOLD_TOTAL = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED})
SELECT source, avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_articles
FROM gold GROUP BY source
"""

GOLD_RECONCILE = f"""
WITH daily AS ({GOLD_DAILY}), total AS ({GOLD_TOTAL}),
d AS (SELECT source, sum(total_articles) AS daily_articles,
             sum(avg_sentiment_score * total_articles) / sum(total_articles) AS weighted_mean
      FROM daily GROUP BY source)
SELECT coalesce(d.source, t.source) AS source, d.daily_articles, t.total_articles,
       d.weighted_mean, t.avg_sentiment_score AS total_mean,
       coalesce(d.daily_articles = t.total_articles
                AND abs(d.weighted_mean - t.avg_sentiment_score)
                    <= 1e-9 * greatest(abs(d.weighted_mean), abs(t.avg_sentiment_score), 1e-300),
                false) AS consistent
FROM d FULL JOIN total t ON d.source = t.source
"""

CROSS_OUTLET_LINKS = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT link, count(DISTINCT source) AS outlets, list_sort(list(DISTINCT source)) AS sources
FROM silver WHERE link IS NOT NULL GROUP BY link HAVING count(DISTINCT source) >= 2
"""

SOURCE_WATERMARKS = f"""
WITH bronze AS ({BRONZE_INCREMENTAL})
SELECT source, max(timestamp) AS watermark, count(*) AS bronze_rows FROM bronze GROUP BY source
"""

BRONZE_WATERMARK = f"""
WITH marks AS ({LOAD_MARKS})
SELECT r.ingest_seq, r.source, r.link, r.timestamp, m.watermark
FROM raw_articles r JOIN marks m ON r.source = m.source AND m.batch_id = 31
WHERE r.batch_id = 31 AND (m.watermark IS NULL OR r.timestamp > m.watermark)
"""

LATE_ROWS = f"""
WITH marks AS ({LOAD_MARKS}),
marked AS (SELECT r.*, m.watermark,
                  (m.watermark IS NULL OR coalesce(r.timestamp > m.watermark, false)) AS ok
           FROM raw_articles r JOIN marks m USING (source, batch_id)),
first_loaded AS (SELECT source, link, min(batch_id) AS first_batch FROM marked
                 WHERE ok AND link IS NOT NULL GROUP BY source, link)
SELECT l.ingest_seq, l.batch_id, l.source, l.link, l.timestamp, l.watermark,
       (f.first_batch IS NULL OR f.first_batch >= l.batch_id) AS new_link
FROM marked l LEFT JOIN first_loaded f ON l.source = f.source AND l.link = f.link
WHERE NOT l.ok
"""

INCREMENTAL_FULL_DIFF = f"""
WITH f AS ({BRONZE_FULL_REFRESH}), i AS ({BRONZE_INCREMENTAL}),
j AS (SELECT f.source, f.link, f.ingest_seq AS full_ingest_seq, i.ingest_seq AS incr_ingest_seq,
             f.timestamp AS full_timestamp, i.timestamp AS incr_timestamp
      FROM f LEFT JOIN i ON f.source = i.source AND f.link IS NOT DISTINCT FROM i.link
      QUALIFY row_number() OVER (PARTITION BY f.source, f.link
                                 ORDER BY i.timestamp DESC NULLS FIRST, i.ingest_seq DESC) = 1)
SELECT source, link, CASE WHEN incr_ingest_seq IS NULL THEN 'missing' ELSE 'stale' END AS kind,
       full_ingest_seq, incr_ingest_seq, full_timestamp, incr_timestamp
FROM j WHERE incr_ingest_seq IS NULL OR incr_ingest_seq <> full_ingest_seq
"""

LOAD_COUNTS = """
SELECT batch_id, source, count(*) AS row_count, count(DISTINCT link) AS distinct_links,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_articles GROUP BY batch_id, source
"""

ARTICLE_VERSIONS = """
SELECT source, link, count(*) AS sightings,
       count(DISTINCT (headline, timestamp)) AS versions,
       count(DISTINCT headline) AS distinct_headlines,
       min(timestamp) AS first_published, max(timestamp) AS last_published,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM raw_articles WHERE link IS NOT NULL GROUP BY source, link
"""

OUTLET_DAILY_VOLUME = """
SELECT source, CAST(timestamp AS DATE) AS day, count(*) AS sightings,
       count(DISTINCT link) AS distinct_links,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies, min(batch_id) AS first_batch
FROM raw_articles GROUP BY ALL
"""

TOP_RESIGHTED_LINKS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, link) AS INTEGER) AS rank, link,
       count(*) AS sightings, count(DISTINCT source) AS outlets,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM raw_articles WHERE link IS NOT NULL GROUP BY link
ORDER BY rank LIMIT 20
"""

REPEATED_SIGHTINGS = """
SELECT min(ingest_seq) AS first_ingest_seq, batch_id, source, link, timestamp,
       count(*) AS copies
FROM raw_articles GROUP BY batch_id, source, headline, link, body, timestamp
HAVING count(*) >= 2
"""

FUTURE_DATED_ROWS = """
SELECT ingest_seq, source, link, timestamp, loaded_at,
       date_diff('microsecond', loaded_at, timestamp) / 3600000000.0 AS ahead_hours
FROM raw_articles WHERE timestamp > loaded_at
"""

LINK_VARIANTS = """
WITH c AS (
    SELECT link, source,
           regexp_replace(regexp_replace(regexp_replace(link, '^http://', 'https://'),
                                         '[?#].*$', ''), '/$', '') AS canonical
    FROM raw_articles WHERE link IS NOT NULL)
SELECT canonical, list_sort(list(DISTINCT link)) AS variants, count(*) AS sightings,
       count(DISTINCT source) AS outlets
FROM c GROUP BY canonical HAVING count(DISTINCT link) >= 2
"""

SOURCE_FRESHNESS = """
WITH newest AS (SELECT source, max(timestamp) AS newest FROM raw_articles GROUP BY source),
a AS (SELECT o.source, n.newest, o.warn_after_hours, o.error_after_hours,
             date_diff('microsecond', n.newest, TIMESTAMP '2026-04-30 12:00:00') / 3600000000.0 AS age_hours
      FROM outlets o LEFT JOIN newest n USING (source) WHERE o.active)
SELECT source, newest, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= warn_after_hours THEN 'pass'
            WHEN age_hours <= error_after_hours THEN 'warn' ELSE 'error' END AS status
FROM a
"""

FRESHNESS_BY_LOAD = """
WITH loads AS (SELECT batch_id, max(loaded_at) AS as_of FROM raw_articles GROUP BY batch_id),
per_load AS (SELECT source, batch_id, max(timestamp) AS load_max FROM raw_articles GROUP BY ALL),
grid AS (SELECT l.batch_id, l.as_of, o.source, o.warn_after_hours, o.error_after_hours
         FROM loads l, outlets o WHERE o.active),
a AS (SELECT g.*, max(p.load_max) OVER (PARTITION BY g.source ORDER BY g.batch_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest
      FROM grid g LEFT JOIN per_load p USING (source, batch_id)),
b AS (SELECT *, date_diff('microsecond', newest, as_of) / 3600000000.0 AS age_hours FROM a)
SELECT batch_id, source, as_of, newest, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= warn_after_hours THEN 'pass'
            WHEN age_hours <= error_after_hours THEN 'warn' ELSE 'error' END AS status
FROM b
"""

DQ_NOT_NULL = f"""
WITH bronze AS ({BRONZE_INCREMENTAL})
SELECT 'link' AS column_name, ingest_seq, source, link FROM bronze WHERE link IS NULL
UNION ALL SELECT 'headline', ingest_seq, source, link FROM bronze WHERE headline IS NULL
UNION ALL SELECT 'source', ingest_seq, source, link FROM bronze WHERE source IS NULL
UNION ALL SELECT 'timestamp', ingest_seq, source, link FROM bronze WHERE timestamp IS NULL
"""

DQ_UNIQUE = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED})
SELECT link, count(*) AS n FROM gold WHERE link IS NOT NULL GROUP BY link HAVING count(*) > 1
"""

DQ_ACCEPTED_VALUES = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT source AS value, count(*) AS n FROM silver
WHERE source IS NOT NULL AND source NOT IN ('bbc', 'cnn', 'foxnews', 'guardian', 'npr', 'nytimes')
GROUP BY source
"""

DQ_RELATIONSHIPS = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT link, sentiment_score, scored_at FROM article_scores a
WHERE link IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.link = a.link)
"""

DQ_BETWEEN = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED})
SELECT link, source, sentiment_score FROM gold WHERE sentiment_score < -1 OR sentiment_score > 1
"""

DQ_POSITIVE = f"""
WITH daily AS ({GOLD_DAILY})
SELECT source, article_date, total_articles FROM daily WHERE total_articles <= 0
"""

UNSCORED_ARTICLES = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT * FROM silver s WHERE NOT EXISTS (SELECT 1 FROM article_scores a WHERE a.link = s.link)
"""

SCORING_REQUESTS = f"""
WITH unscored AS ({UNSCORED_ARTICLES})
SELECT link, source,
       'Headline: ' || coalesce(headline, 'None') || chr(10) || chr(10) || 'Body: '
       || substring(coalesce(body, 'None'), 1, 500) AS prompt
FROM unscored WHERE link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY source) = 1
"""

# A reply is one decimal number after trimming Unicode white space.
PARSED_REPLIES = r"""
SELECT *, CASE WHEN parsed IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, parsed)) END AS clamped
FROM (SELECT *, CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN CAST(t AS DOUBLE) END AS parsed
      FROM (SELECT *, regexp_replace(response, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
            FROM model_replies))
"""

PARSE_REPLIES = f"""
SELECT reply_id, run_id, link, parsed, clamped, clamped IS NOT NULL AS ok FROM ({PARSED_REPLIES})
"""

SCORE_REJECTS = f"""
SELECT reply_id, run_id, link,
       CASE WHEN error IS NOT NULL OR response IS NULL THEN 'call_failed' ELSE 'unparsable' END AS reason,
       CASE WHEN error IS NOT NULL OR response IS NULL THEN error ELSE response END AS detail
FROM ({PARSED_REPLIES}) WHERE clamped IS NULL
"""

SCORE_INCREMENTAL = f"""
WITH p AS ({PARSED_REPLIES}),
run_time AS (SELECT run_id, max(requested_at) AS scored_at FROM model_replies GROUP BY run_id),
first AS (SELECT * FROM p WHERE clamped IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM article_scores a WHERE a.link = p.link)
          QUALIFY row_number() OVER (PARTITION BY link ORDER BY run_id, reply_id) = 1)
SELECT f.link, f.run_id, f.reply_id, f.clamped AS sentiment_score, r.scored_at
FROM first f JOIN run_time r USING (run_id)
"""

SCORING_RUN_SUMMARY = f"""
WITH p AS ({PARSED_REPLIES}), stored AS ({SCORE_INCREMENTAL}),
f AS (SELECT p.*, s.reply_id IS NOT NULL AS is_stored,
             CASE WHEN p.clamped IS NOT NULL THEN NULL
                  WHEN p.error IS NOT NULL OR p.response IS NULL THEN 'call_failed'
                  ELSE 'unparsable' END AS reason
      FROM p LEFT JOIN stored s USING (reply_id))
SELECT run_id, count(*) AS calls, count(*) FILTER (WHERE is_stored) AS stored,
       count(*) FILTER (WHERE reason = 'call_failed') AS call_failed,
       count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE clamped IS NOT NULL AND NOT is_stored) AS ignored,
       count(*) FILTER (WHERE is_stored AND (parsed < -1 OR parsed > 1)) AS clamped,
       count(DISTINCT link) AS distinct_links
FROM f GROUP BY run_id
"""

GOLD_DAILY_AFTER_SCORING = f"""
WITH silver AS ({SILVER_ARTICLES}),
scores AS (SELECT link, sentiment_score, scored_at FROM article_scores
           UNION ALL SELECT link, sentiment_score, scored_at FROM ({SCORE_INCREMENTAL})),
gold AS (SELECT s.source, s.timestamp, a.sentiment_score FROM silver s JOIN scores a ON s.link = a.link)
SELECT source, CAST(timestamp AS DATE) AS article_date,
       avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_articles
FROM gold GROUP BY ALL
"""

SCORE_COVERAGE = f"""
WITH silver AS ({SILVER_ARTICLES}),
f AS (SELECT s.source, EXISTS (SELECT 1 FROM article_scores a WHERE a.link = s.link) AS has
      FROM silver s)
SELECT source, count(*) AS articles, count(*) FILTER (WHERE has) AS scored,
       count(*) FILTER (WHERE NOT has) AS unscored,
       CAST(count(*) FILTER (WHERE has) AS DOUBLE) / count(*) AS coverage
FROM f GROUP BY source
"""

STALE_SCORES = f"""
WITH silver AS ({SILVER_ARTICLES})
SELECT s.link, s.source, s.headline, s.timestamp, a.scored_at, a.sentiment_score
FROM silver s JOIN article_scores a ON s.link = a.link WHERE s.timestamp > a.scored_at
"""

RESOLVE_LINKS = """
SELECT feed_link,
       arg_max(decoded_url, (resolved_at, decoded_url))
           FILTER (WHERE status AND decoded_url IS NOT NULL) AS decoded_url,
       count(*) AS attempts, count(*) FILTER (WHERE status IS NOT TRUE) AS failures
FROM link_resolutions GROUP BY feed_link
HAVING count(*) FILTER (WHERE status AND decoded_url IS NOT NULL) > 0
"""

FETCH_OUTCOMES = """
SELECT request_id, page, any_value(source) AS source, any_value(batch_id) AS batch_id,
       count(*) AS attempts, count(*) FILTER (WHERE status = 429) AS rate_limited,
       arg_max(status, (attempt, payload_id)) AS final_status, bool_or(status = 200) AS ok,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM payloads GROUP BY request_id, page
"""


def _check_rows(table: str, source_sql: str, checks: list[tuple[str, str, str]]) -> str:
    """One SELECT per check: (column, check_name, SQL counting its failures)."""
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
        f"({count}) AS failures FROM ({source_sql})" for column, check, count in checks)


_ACCEPTED = "('bbc', 'cnn', 'foxnews', 'guardian', 'npr', 'nytimes')"


def _not_null(*cols):
    return [(c, "not_null", f"count(*) FILTER (WHERE {c} IS NULL)") for c in cols]


def _accepted(col):
    return [(col, "accepted_values",
             f"count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {_ACCEPTED})")]


def _between(col):
    return [(col, "between", f"count(*) FILTER (WHERE {col} < -1 OR {col} > 1)")]


def _positive(col):
    return [(col, "positive", f"count(*) FILTER (WHERE {col} <= 0)")]


def _unique(name, col, within=""):
    keys = f"{within}, {col}" if within else col
    return (f"SELECT '{name}', '{col}', 'unique', count(*) FROM (SELECT {keys} FROM {name} "
            f"WHERE {col} IS NOT NULL GROUP BY {keys} HAVING count(*) > 1)")


DQ_SUITE = f"""
WITH bronze AS ({BRONZE_INCREMENTAL}), silver AS ({SILVER_ARTICLES}),
gold_articles_scored AS ({GOLD_ARTICLES_SCORED}), gold_daily AS ({GOLD_DAILY}),
gold_total AS ({GOLD_TOTAL}),
checks AS (
{_check_rows("bronze", "SELECT * FROM bronze", _not_null("link", "headline", "source", "timestamp"))}
UNION ALL {_unique("bronze", "link", within="source")}
UNION ALL {_check_rows("silver", "SELECT * FROM silver",
                       _not_null("link", "headline", "source", "timestamp") + _accepted("source"))}
UNION ALL {_unique("silver", "link")}
UNION ALL {_check_rows("gold_articles_scored", "SELECT * FROM gold_articles_scored",
                       _not_null("link", "headline", "source", "timestamp", "sentiment_score")
                       + _accepted("source") + _between("sentiment_score"))}
UNION ALL {_unique("gold_articles_scored", "link")}
UNION ALL SELECT 'gold_articles_scored', 'link', 'relationships', count(*)
          FROM gold_articles_scored g WHERE link IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.link = g.link)
UNION ALL {_check_rows("gold_daily", "SELECT * FROM gold_daily",
                       _not_null("source", "article_date", "avg_sentiment_score", "total_articles")
                       + _accepted("source") + _between("avg_sentiment_score") + _positive("total_articles"))}
UNION ALL {_check_rows("gold_total", "SELECT * FROM gold_total",
                       _not_null("source", "avg_sentiment_score", "total_articles") + _accepted("source")
                       + _between("avg_sentiment_score") + _positive("total_articles"))}
UNION ALL {_unique("gold_total", "source")})
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""

OUTLET_TONE_TREND = f"""
WITH daily AS ({GOLD_DAILY}),
d AS (SELECT *, CAST(article_date - DATE '1970-01-01' AS BIGINT) AS day_number
      FROM daily WHERE article_date IS NOT NULL)
SELECT source, article_date, total_articles,
       sum(avg_sentiment_score * total_articles) OVER w / sum(total_articles) OVER w AS trend_score,
       sum(total_articles) OVER w AS window_articles
FROM d
WINDOW w AS (PARTITION BY source ORDER BY day_number RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

SCORE_DRIFT = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED})
SELECT source, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, count(*) AS scored,
       count(*) FILTER (WHERE sentiment_score = -1) / count(*) AS share_minus_one,
       count(*) FILTER (WHERE sentiment_score = 0) / count(*) AS share_zero,
       count(*) FILTER (WHERE sentiment_score = 1) / count(*) AS share_plus_one
FROM gold WHERE timestamp IS NOT NULL GROUP BY ALL
"""

PAGED_FIRST_N = """
WITH p AS (
    SELECT * FROM payloads WHERE source = 'nytimes' AND status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY attempt, payload_id) = 1),
parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.response.docs') END AS docs
           FROM p),
valid AS (SELECT * FROM parsed WHERE docs IS NOT NULL AND json_type(docs) = 'ARRAY'),
stops AS (SELECT request_id, min(page) FILTER (WHERE json_array_length(docs) = 0) AS stop_page
          FROM valid GROUP BY request_id),
kept AS (SELECT v.* FROM valid v JOIN stops s USING (request_id)
         WHERE s.stop_page IS NULL OR v.page < s.stop_page),
ranked AS (SELECT *, coalesce(sum(json_array_length(docs)) OVER (
                      PARTITION BY request_id ORDER BY page
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS first_rank
           FROM kept),
items AS (SELECT request_id, page, payload_id, first_rank, docs,
                 unnest(range(CAST(json_array_length(docs) AS BIGINT))) AS pos FROM ranked)
SELECT request_id, CAST(first_rank + pos AS INTEGER) AS rank, page, CAST(pos AS INTEGER) AS item_pos,
       payload_id, json_extract_string(docs, '$[' || pos || '].web_url') AS web_url
FROM items WHERE first_rank + pos <= 100
"""

# Unicode white space for DuckDB's regular expressions (its \s is ASCII only).
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _duck_date(column: str) -> str:
    """DuckDB SQL reading a date text column as naive UTC (the forms the jobs accept)."""
    from tonal.functions.dates import ISO_8601, MONTHS, RFC_822, ZONE_HOURS
    t = f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"

    def g(pattern, i):
        return f"regexp_extract({t}, '{pattern}', {i})"

    def offset(zone):
        named = " ".join(f"WHEN '{k}' THEN {v * 3600}" for k, v in ZONE_HOURS.items())
        hh = f"CAST(substr(regexp_replace({zone}, '[^0-9]', '', 'g'), 1, 2) AS INTEGER)"
        mm = f"CAST(substr(regexp_replace({zone}, '[^0-9]', '', 'g'), 3, 2) AS INTEGER)"
        sign = f"CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END"
        return (f"CASE WHEN {zone} = '' THEN 0 WHEN regexp_matches({zone}, '^[+-]') THEN "
                f"CASE WHEN {hh} < 24 AND {mm} < 60 THEN {sign} * ({hh} * 3600 + {mm} * 60) END "
                f"ELSE CASE {zone} {named} END END")

    def utc(y, mo, d, h, mi, s, frac, zone):
        wall = (f"try_cast({y} || '-' || lpad(CAST({mo} AS VARCHAR), 2, '0') || '-' || lpad({d}, 2, '0') || ' ' "
                f"|| {h} || ':' || {mi} || ':' || {s} || '.' || rpad(substr({frac}, 1, 6), 6, '0') AS TIMESTAMP)")
        return f"({wall} - to_seconds(({offset(zone)})))"

    months = " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTHS.items())
    iso = [g(ISO_8601, i) for i in range(9)]
    rfc = [g(RFC_822, i) for i in range(8)]
    from_iso = utc(iso[1], iso[2], iso[3], iso[4], iso[5], iso[6], iso[7], iso[8])
    from_rfc = utc(rfc[3], f"(CASE lower({rfc[2]}) {months} END)", rfc[1], rfc[4], rfc[5], rfc[6], "''", rfc[7])
    return (f"CASE WHEN regexp_matches({t}, '{ISO_8601}') THEN {from_iso} "
            f"WHEN regexp_matches({t}, '{RFC_822}') THEN {from_rfc} END")


def _json_items(source: str, path: str, fields: dict[str, str], first_n: bool = False) -> str:
    """Items of fetched JSON payloads with their 0-based position and chosen fields."""
    cols = ", ".join(f"json_extract_string(items, '$[' || pos || ']{p}') AS {name}" for name, p in fields.items())
    return f"""
    WITH p AS (SELECT * FROM payloads WHERE source = '{source}' AND status = 200),
    parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '{path}') END AS items FROM p),
    valid AS (SELECT * FROM parsed WHERE items IS NOT NULL AND json_type(items) = 'ARRAY'),
    it AS (SELECT payload_id, batch_id, source, items,
                  unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM valid)
    SELECT payload_id, CAST(pos AS INTEGER) AS item_pos, batch_id, source, {cols} FROM it"""


INGEST_GUARDIAN = f"""
WITH x AS ({_json_items("guardian", "$.response.results", {
    "headline": ".webTitle", "link": ".webUrl", "body": ".fields.trailText",
    "date_text": ".webPublicationDate"})}),
d AS (SELECT *, {_duck_date("date_text")} AS timestamp FROM x)
SELECT payload_id, item_pos, batch_id, headline, link, body, timestamp, source FROM d
WHERE timestamp IS NOT NULL
"""

INGEST_NYTIMES = f"""
WITH first_n AS ({PAGED_FIRST_N}),
x AS ({_json_items("nytimes", "$.response.docs", {
    "headline": ".headline.main", "link": ".web_url", "abstract": ".abstract",
    "lead": ".lead_paragraph", "date_text": ".pub_date"})}),
chosen AS (SELECT x.* FROM x JOIN first_n f ON f.payload_id = x.payload_id AND f.item_pos = x.item_pos),
b AS (SELECT *, CASE WHEN regexp_matches(abstract, '^{_WS}*$') THEN lead ELSE abstract END AS body FROM chosen),
d AS (SELECT *, {_duck_date("date_text")} AS timestamp FROM b
      WHERE body IS NULL OR NOT regexp_matches(body, '^{_WS}*$'))
SELECT payload_id, item_pos, batch_id, headline, link, body, timestamp, source FROM d
WHERE timestamp IS NOT NULL
"""

HEADLINE_WORD_TONE = f"""
WITH gold AS ({GOLD_ARTICLES_SCORED}),
said AS (SELECT source, sentiment_score,
                unnest(list_distinct(list_transform(regexp_extract_all(headline, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word
         FROM gold)
SELECT source, word, count(*) AS articles, avg(sentiment_score) AS avg_sentiment_score FROM said GROUP BY source, word
"""

# Every pair of one day is compared here; the job itself meets articles under rare words only.
SAME_STORY_TONE = f"""
WITH silver AS ({SILVER_ARTICLES}),
tones AS (SELECT link, avg(sentiment_score) AS tone FROM article_scores GROUP BY link),
told AS (SELECT s.source, s.link, CAST(s.timestamp AS DATE) AS day, t.tone,
                list_distinct(list_transform(regexp_extract_all(s.headline, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w))) AS words
         FROM silver s JOIN tones t ON s.link = t.link WHERE s.timestamp IS NOT NULL),
pairs AS (SELECT a.source AS source_a, a.link AS link_a, b.source AS source_b, b.link AS link_b, a.day AS article_date,
                 len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS words, a.tone AS tone_a, b.tone AS tone_b
          FROM told a JOIN told b ON a.day = b.day AND a.source < b.source
          WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT source_a, link_a, source_b, link_b, article_date, shared / (words - shared) AS similarity, tone_a, tone_b
FROM pairs WHERE shared / (words - shared) >= 0.5
"""

REVISION_TONE_GAP = f"""
WITH silver AS ({SILVER_ARTICLES}),
scored AS (SELECT link, max(scored_at) AS scored_at FROM article_scores GROUP BY link),
gaps AS (SELECT s.source, date_diff('microsecond', c.scored_at, s.timestamp) / 3600000000.0 AS gap
         FROM silver s JOIN scored c ON s.link = c.link
         WHERE s.timestamp > c.scored_at
           AND EXISTS (SELECT 1 FROM raw_articles r WHERE r.source = s.source AND r.link = s.link AND r.timestamp < s.timestamp))
SELECT source, count(*) AS revised_articles, avg(gap) AS avg_gap_hours, median(gap) AS median_gap_hours, max(gap) AS max_gap_hours
FROM gaps GROUP BY source
"""

ARTICLE_HISTORY = f"""
WITH marks AS ({LOAD_MARKS}),
held AS (SELECT r.* FROM raw_articles r JOIN marks m USING (source, batch_id)
         WHERE m.watermark IS NULL OR r.timestamp > m.watermark
         QUALIFY row_number() OVER (PARTITION BY source, link, batch_id ORDER BY timestamp DESC NULLS FIRST, ingest_seq DESC) = 1)
SELECT ingest_seq, headline, link, body, timestamp, source, batch_id AS from_batch,
       CASE WHEN link IS NOT NULL THEN lead(batch_id) OVER (PARTITION BY source, link ORDER BY batch_id) END AS to_batch
FROM held
"""

REQUEST_PLAN = """
WITH extra AS (SELECT *, CASE kind WHEN 'json_api' THEN 'show-fields=trailText' WHEN 'json_api_paged' THEN 'page=0'
                                   WHEN 'aggregator' THEN 'hl=en-US&gl=US&ceid=US:en' ELSE '' END AS parameters
               FROM outlets WHERE active)
SELECT source, endpoint || CASE WHEN parameters = '' THEN '' WHEN contains(endpoint, '?') THEN '&' ELSE '?' END || parameters AS url,
       kind IN ('json_api', 'json_api_paged') AS needs_key
FROM extra
"""

# Every report is built here, one per load, and the first and last figures are picked from them.
GOLD_RESTATEMENTS = f"""
WITH held AS ({ARTICLE_HISTORY}),
loads AS (SELECT batch_id, lead(min(loaded_at)) OVER (ORDER BY batch_id) AS next_at FROM raw_articles GROUP BY batch_id),
known AS (SELECT l.batch_id, a.link, a.sentiment_score FROM loads l JOIN article_scores a ON l.next_at IS NULL OR a.scored_at < l.next_at
          UNION ALL
          SELECT l.batch_id, s.link, s.sentiment_score FROM loads l JOIN ({SCORE_INCREMENTAL}) s ON s.run_id <= l.batch_id),
report AS (SELECT l.batch_id, h.source, CAST(h.timestamp AS DATE) AS article_date, count(*) AS articles, avg(k.sentiment_score) AS tone
           FROM loads l JOIN held h ON h.from_batch <= l.batch_id AND (h.to_batch IS NULL OR l.batch_id < h.to_batch)
           JOIN known k ON k.batch_id = l.batch_id AND k.link = h.link
           GROUP BY ALL)
SELECT source, article_date, min(batch_id) AS first_batch, arg_min(articles, batch_id) AS first_articles, arg_min(tone, batch_id) AS first_avg,
       coalesce(max(articles) FILTER (WHERE batch_id = (SELECT max(batch_id) FROM loads)), 0) AS last_articles,
       max(tone) FILTER (WHERE batch_id = (SELECT max(batch_id) FROM loads)) AS last_avg
FROM report GROUP BY source, article_date
"""
