"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each constant is a standalone statement over views named after the tables
(``app_events``, ``clean_history``, ``feature_actions``). They restate the
rules of the contract plainly, row by row, and serve as independent checks of
the Spark plans. Payload canonicalisation is not expressible here, so the
shared ``merged`` CTE breaks the last survivor tie on the minified payload
text instead; this only matters for copies equal in every other column.
"""

# Valid landed rows in clean shape (repeats included), then the merged table C.
_CLEAN_CTES = r"""
WITH std AS (
    SELECT
        event_id,
        lower(trim(event_name, ' ')) AS event_name,
        event_time,
        user_id,
        session_id,
        lower(trim(platform, ' ')) AS platform,
        schema_version,
        properties,
        event_date AS folder_date,
        received_at,
        CASE
            WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
            THEN timezone('UTC',
                try_strptime(left(event_time, 19), '%Y-%m-%dT%H:%M:%S')
                - to_minutes(CAST(CASE
                    WHEN substr(event_time, 20) = 'Z' THEN 0
                    ELSE (CASE WHEN substr(event_time, 20, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(event_time, 21, 2) AS INTEGER) * 60
                            + coalesce(TRY_CAST(nullif(substr(event_time, 23, 2), '') AS INTEGER), 0))
                  END AS BIGINT)))
        END AS event_ts
    FROM app_events
),
valid AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_day
    FROM std
    WHERE coalesce(trim(event_id, ' ') <> '', false)
      AND event_ts IS NOT NULL
      AND user_id IS NOT NULL
      AND coalesce(trim(session_id, ' ') <> '', false)
      AND coalesce(schema_version = 1, false)
      AND coalesce(event_name IN ('signup', 'login', 'feature_use', 'purchase', 'logout'), false)
      AND coalesce(platform IN ('web', 'ios', 'android'), false)
),
new_rows AS (
    SELECT event_id, event_name, event_time, event_ts, event_day AS event_date, user_id, session_id,
           platform, schema_version,
           CASE WHEN regexp_matches(properties, '^[ \t\n\r]*\{') THEN CAST(try_cast(properties AS JSON) AS VARCHAR) END
               AS properties_json
    FROM valid
),
both_rows AS (
    SELECT event_id, event_name, event_time, event_ts, event_date, user_id, session_id, platform,
           schema_version, properties_json
    FROM clean_history
    UNION ALL
    SELECT * FROM new_rows
),
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY event_ts, event_name, event_time, event_date, user_id, session_id, platform,
                     schema_version, properties_json NULLS LAST) AS rn
        FROM both_rows)
    WHERE rn = 1
)
"""

CLEAN_STAGE_COUNTS_SQL = _CLEAN_CTES + """
SELECT
    (SELECT count(*) FROM app_events) AS raw_rows,
    (SELECT count(*) FROM valid) AS valid_rows,
    (SELECT count(*) FROM app_events) - (SELECT count(*) FROM valid) AS rejected_rows,
    (SELECT count(DISTINCT event_id) FROM valid) AS output_rows
"""

ROWS_PER_DAY_SQL = """
SELECT event_date, count(*) AS rows FROM app_events GROUP BY event_date
"""

LATE_ARRIVALS_SQL = _CLEAN_CTES + """
SELECT event_day,
       count(*) AS valid_rows,
       count(*) FILTER (WHERE folder_date <> event_day) AS other_folder_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) >= 86400000000) AS late_rows,
       max(CAST(floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT)) AS max_delay_s
FROM valid GROUP BY event_day
"""

DAILY_ACTIVE_USERS_SQL = _CLEAN_CTES + """
SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS events, count(DISTINCT session_id) AS sessions
FROM merged GROUP BY event_date
"""

PLATFORM_MIX_BY_DAY_SQL = _CLEAN_CTES + """
SELECT event_date, platform, count(*) AS events, count(DISTINCT user_id) AS users
FROM merged GROUP BY event_date, platform
"""

ROLLING_ACTIVE_USERS_SQL = _CLEAN_CTES + """
, days AS (SELECT DISTINCT event_date AS d FROM merged)
SELECT d AS event_date,
       (SELECT count(DISTINCT user_id) FROM merged WHERE event_date = d) AS dau,
       (SELECT count(DISTINCT user_id) FROM merged WHERE event_date BETWEEN d - 6 AND d) AS wau,
       (SELECT count(DISTINCT user_id) FROM merged WHERE event_date BETWEEN d - 27 AND d) AS mau
FROM days
"""

SESSION_SUMMARY_SQL = _CLEAN_CTES + """
SELECT session_id,
       min(user_id) AS user_id,
       arg_min(platform, (event_ts, event_id)) AS platform,
       min(event_ts) AS start_ts,
       max(event_ts) AS end_ts,
       CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'feature_use') AS feature_uses,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       bool_or(event_name = 'signup') AS has_signup
FROM merged GROUP BY session_id
"""

SESSION_INTEGRITY_SQL = _CLEAN_CTES + """
SELECT * FROM (
    SELECT session_id, count(DISTINCT user_id) AS users, count(DISTINCT platform) AS platforms,
           count(DISTINCT event_date) AS days, count(*) AS events
    FROM merged GROUP BY session_id)
WHERE users > 1 OR platforms > 1 OR days > 1
"""

HOURLY_EVENT_COUNTS_SQL = _CLEAN_CTES + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS window_start, event_name,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM merged GROUP BY 1, 2
"""

SESSIONIZE_BY_GAP_SQL = _CLEAN_CTES + """
, ordered AS (
    SELECT user_id, event_ts, event_id, session_id,
           CASE WHEN lag(event_ts) OVER w IS NULL
                  OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > 1800 THEN 1 ELSE 0 END AS starts
    FROM merged
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS events, count(DISTINCT session_id) AS source_sessions
FROM numbered GROUP BY user_id, session_no
"""

FEATURE_TRANSITIONS_SQL = _CLEAN_CTES + """
, fu AS (
    SELECT session_id, event_ts, event_id,
           CASE WHEN json_type(CAST(properties_json AS JSON), '$.feature_name') = 'VARCHAR'
                THEN json_extract_string(properties_json, '$.feature_name') END AS feature_name
    FROM merged WHERE event_name = 'feature_use'
),
pairs AS (
    SELECT session_id,
           lag(feature_name) OVER w AS from_feature,
           feature_name AS to_feature,
           lag(event_id) OVER w AS prev_id
    FROM fu
    WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, event_id)
)
SELECT from_feature, to_feature, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM pairs WHERE prev_id IS NOT NULL GROUP BY 1, 2
"""

CHECK_SESSION_SHAPE_SQL = _CLEAN_CTES + """
SELECT session_id, count(*) AS n_events,
       string_agg(CASE event_name WHEN 'login' THEN 'L' WHEN 'feature_use' THEN 'F'
                                  WHEN 'purchase' THEN 'P' WHEN 'logout' THEN 'O' END, ''
                  ORDER BY event_ts, event_id) AS shape,
       regexp_full_match(string_agg(CASE event_name WHEN 'login' THEN 'L' WHEN 'feature_use' THEN 'F'
                                  WHEN 'purchase' THEN 'P' WHEN 'logout' THEN 'O' END, ''
                  ORDER BY event_ts, event_id), 'LF{1,8}P?O') AS conforms
FROM merged WHERE event_name <> 'signup' GROUP BY session_id
"""

TOP_USERS_BY_EVENTS_SQL = _CLEAN_CTES + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / (SELECT count(*) FROM merged) AS share
FROM (SELECT user_id, count(*) AS events FROM merged GROUP BY user_id)
ORDER BY events DESC, user_id LIMIT 20
"""

FIRST_SIGNUP_SQL = _CLEAN_CTES + """
SELECT user_id,
       arg_min(event_id, (event_ts, event_id)) AS event_id,
       min(event_ts) AS event_ts,
       arg_min(platform, (event_ts, event_id)) AS platform,
       arg_min(CASE WHEN json_type(CAST(properties_json AS JSON), '$.method') = 'VARCHAR'
                    THEN json_extract_string(properties_json, '$.method') END, (event_ts, event_id)) AS method,
       count(*) AS signups
FROM merged WHERE event_name = 'signup' GROUP BY user_id
"""

SAMPLE_EVENTS_BY_DAY_SQL = _CLEAN_CTES + """
SELECT event_id, event_date, user_id, event_name FROM merged
WHERE CAST(('0x' || left(md5('42:sample:' || event_id), 8)) AS BIGINT) < 0.01 * 4294967296
"""

RULE_VIOLATION_COUNTS_SQL = _CLEAN_CTES + """
SELECT * FROM (VALUES
    ('event_id', (SELECT count(*) FROM std WHERE NOT coalesce(trim(event_id, ' ') <> '', false))),
    ('event_time', (SELECT count(*) FROM std WHERE event_ts IS NULL)),
    ('user_id', (SELECT count(*) FROM std WHERE user_id IS NULL)),
    ('session_id', (SELECT count(*) FROM std WHERE NOT coalesce(trim(session_id, ' ') <> '', false))),
    ('schema_version', (SELECT count(*) FROM std WHERE NOT coalesce(schema_version = 1, false))),
    ('event_name', (SELECT count(*) FROM std
                    WHERE NOT coalesce(event_name IN ('signup', 'login', 'feature_use', 'purchase', 'logout'), false))),
    ('platform', (SELECT count(*) FROM std WHERE NOT coalesce(platform IN ('web', 'ios', 'android'), false)))
) AS t(rule, rows_failed)
"""

# Typed payload fields of the merged table, read as documented.
_PAYLOAD_CTE = r"""
, typed AS (
    SELECT *,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.method') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.method') END AS method,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.success') = 'BOOLEAN'
             THEN CAST(json_extract(properties_json, '$.success') AS BOOLEAN) END AS success,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.feature_name') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.feature_name') END AS feature_name,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.action') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.action') END AS action,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.duration_ms') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(properties_json, '$.duration_ms') AS BIGINT) END AS duration_ms,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.object_type') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.object_type') END AS object_type,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.object_id') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.object_id') END AS object_id,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(properties_json, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.currency') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.currency') END AS currency,
        CASE WHEN json_type(CAST(properties_json AS JSON), '$.plan') = 'VARCHAR'
             THEN json_extract_string(properties_json, '$.plan') END AS plan
    FROM merged
),
first_signup AS (
    SELECT user_id, min(event_ts) AS signup_ts,
           arg_min(method, (event_ts, event_id)) AS method
    FROM typed WHERE event_name = 'signup' GROUP BY user_id
)
"""

FEATURE_USAGE_DAILY_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT event_date, feature_name, action, count(*) AS uses, count(DISTINCT user_id) AS users,
       sum(duration_ms) AS total_duration_ms, avg(duration_ms) AS avg_duration_ms
FROM typed WHERE event_name = 'feature_use' GROUP BY ALL
"""

PURCHASE_REVENUE_DAILY_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT event_date, plan, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(amount) AS revenue
FROM typed WHERE event_name = 'purchase' GROUP BY ALL
"""

LOGIN_FAILURE_RATE_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT event_date, platform, count(*) AS logins, count(*) FILTER (WHERE success = false) AS failed,
       count(*) FILTER (WHERE success = false) / count(*) AS failure_rate
FROM typed WHERE event_name = 'login' GROUP BY ALL
"""

OBJECT_ACTIVITY_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT object_id, min(object_type) AS object_type, count(*) AS events, count(DISTINCT user_id) AS users,
       list_sort(list_distinct(list(action) FILTER (WHERE action IS NOT NULL))) AS actions,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM typed WHERE event_name = 'feature_use' AND object_id IS NOT NULL GROUP BY object_id
"""

SIGNUP_METHODS_DAILY_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT CAST(timezone('UTC', signup_ts) AS DATE) AS signup_date, method, count(*) AS new_users
FROM first_signup GROUP BY ALL
"""

SIGNUP_TO_PURCHASE_CONVERSION_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT CAST(timezone('UTC', s.signup_ts) AS DATE) AS cohort_date, count(*) AS signups,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM typed p WHERE p.event_name = 'purchase' AND p.user_id = s.user_id
             AND p.event_ts >= s.signup_ts AND p.event_ts <= s.signup_ts + INTERVAL 7 DAY)) AS purchasers_7d,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM typed p WHERE p.event_name = 'purchase' AND p.user_id = s.user_id
             AND p.event_ts >= s.signup_ts AND p.event_ts <= s.signup_ts + INTERVAL 7 DAY)) / count(*) AS conversion
FROM first_signup s GROUP BY 1
"""

RETENTION_BY_COHORT_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
, cohorts AS (SELECT user_id, CAST(timezone('UTC', signup_ts) AS DATE) AS cohort_date FROM first_signup),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT user_id, event_date FROM merged)
SELECT c.cohort_date, CAST(a.event_date - c.cohort_date AS INTEGER) AS day_offset, z.cohort_size,
       count(DISTINCT c.user_id) AS retained, count(DISTINCT c.user_id) / z.cohort_size AS rate
FROM cohorts c JOIN active a USING (user_id) JOIN sizes z USING (cohort_date)
WHERE a.event_date - c.cohort_date BETWEEN 0 AND 28
GROUP BY 1, 2, 3
"""

USER_ACTIVITY_PROFILE_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT event_date) AS active_days,
       count(DISTINCT session_id) AS sessions, count(*) AS events, list_sort(list_distinct(list(platform))) AS platforms,
       coalesce(sum(amount) FILTER (WHERE event_name = 'purchase' AND currency = 'USD'), 0.0) AS revenue_usd
FROM typed GROUP BY user_id
"""

USER_FIRST_PURCHASE_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
, firsts AS (
    SELECT user_id, arg_min(event_id, (event_ts, event_id)) AS event_id, min(event_ts) AS event_ts,
           arg_min(plan, (event_ts, event_id)) AS plan, arg_min(amount, (event_ts, event_id)) AS amount,
           arg_min(currency, (event_ts, event_id)) AS currency
    FROM typed WHERE event_name = 'purchase' GROUP BY user_id
)
SELECT f.user_id, f.event_id, f.event_ts, f.plan, f.amount, f.currency,
       CAST(epoch(f.event_ts) - epoch(s.signup_ts) AS BIGINT) AS seconds_from_signup
FROM firsts f LEFT JOIN first_signup s USING (user_id)
"""

FEATURE_ADOPTION_DAILY_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
, dau AS (SELECT event_date, count(DISTINCT user_id) AS dau FROM merged GROUP BY event_date)
SELECT t.event_date, t.feature_name, count(DISTINCT t.user_id) AS users, d.dau,
       count(DISTINCT t.user_id) / d.dau AS adoption
FROM typed t JOIN dau d USING (event_date)
WHERE t.event_name = 'feature_use' AND t.feature_name IS NOT NULL
GROUP BY t.event_date, t.feature_name, d.dau
"""

WEEKLY_RETENTION_BY_COHORT_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
, cohorts AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', signup_ts) AS DATE)) AS DATE) AS cohort_week
              FROM first_signup),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT user_id, event_date FROM merged)
SELECT c.cohort_week, CAST(floor((a.event_date - c.cohort_week) / 7) AS INTEGER) AS week_offset, z.cohort_size,
       count(DISTINCT c.user_id) AS retained, count(DISTINCT c.user_id) / z.cohort_size AS rate
FROM cohorts c JOIN active a USING (user_id) JOIN sizes z USING (cohort_week)
WHERE a.event_date - c.cohort_week >= 0
GROUP BY 1, 2, 3
"""

SESSION_FUNNEL_SQL = _CLEAN_CTES + """
, per AS (
    SELECT session_id, min(event_ts) AS start_ts, bool_or(event_name = 'login') AS l,
           bool_or(event_name = 'feature_use') AS f, bool_or(event_name = 'purchase') AS p,
           bool_or(event_name = 'logout') AS o
    FROM merged GROUP BY session_id
)
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS start_date, count(*) AS sessions,
       count(*) FILTER (WHERE l) AS with_login, count(*) FILTER (WHERE f) AS with_feature_use,
       count(*) FILTER (WHERE p) AS with_purchase, count(*) FILTER (WHERE o) AS with_logout,
       count(*) FILTER (WHERE l AND f AND o) AS completed
FROM per GROUP BY 1
"""

SESSION_FUNNEL_BY_PLATFORM_SQL = _CLEAN_CTES + """
, per AS (
    SELECT session_id, min(event_ts) AS start_ts, arg_min(platform, (event_ts, event_id)) AS platform,
           list(event_name) AS names
    FROM merged GROUP BY session_id
)
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS start_date, platform, count(*) AS sessions,
       count(*) FILTER (WHERE list_contains(names, 'login')) AS with_login,
       count(*) FILTER (WHERE list_contains(names, 'feature_use')) AS with_feature_use,
       count(*) FILTER (WHERE list_contains(names, 'purchase')) AS with_purchase,
       count(*) FILTER (WHERE list_contains(names, 'logout')) AS with_logout,
       count(*) FILTER (WHERE list_has_all(names, ['login', 'feature_use', 'logout'])) AS completed
FROM per GROUP BY 1, 2
"""

WEEKLY_GROWTH_ACCOUNTING_SQL = _CLEAN_CTES + """
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM merged),
weeks AS (
    SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS w FROM active
)
SELECT w AS week_start,
       (SELECT count(*) FROM active a WHERE a.w = weeks.w) AS active_users,
       (SELECT count(*) FROM active a WHERE a.w = weeks.w
           AND NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.w < a.w)) AS new_users,
       (SELECT count(*) FROM active a WHERE a.w = weeks.w
           AND EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.w = a.w - 7)) AS retained_users,
       (SELECT count(*) FROM active a WHERE a.w = weeks.w
           AND EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.w < a.w - 7)
           AND NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.w = a.w - 7)) AS resurrected_users,
       (SELECT count(*) FROM active a WHERE a.w = weeks.w - 7
           AND NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.w = a.w + 7)) AS churned_users
FROM weeks
"""

EXPERIMENT_CONVERSION_SQL = _CLEAN_CTES + """
, exposures AS (
    SELECT user_id, event_ts, event_id, properties_json ->> '$.experiment.id' AS id, properties_json ->> '$.experiment.arm' AS arm
    FROM merged
    WHERE json_type(properties_json, '$.experiment.id') = 'VARCHAR' AND json_type(properties_json, '$.experiment.arm') = 'VARCHAR'
),
firsts AS (
    SELECT * FROM exposures QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY event_ts, event_id) = 1
),
judged AS (
    SELECT id, arm, EXISTS (SELECT 1 FROM merged m WHERE m.user_id = firsts.user_id AND m.event_name = 'purchase'
                            AND m.event_ts >= firsts.event_ts) AS bought
    FROM firsts
)
SELECT id AS experiment_id, arm, count(*) AS users, count(*) FILTER (WHERE bought) AS converted,
       count(*) FILTER (WHERE bought) / count(*) AS rate
FROM judged GROUP BY id, arm
"""

ERASE_USERS_SQL = """
WITH requests AS (
    SELECT DISTINCT user_id, 'sess-' || user_id || '-' AS session_start FROM clean_history WHERE CAST(user_id AS VARCHAR) LIKE '%7'
)
SELECT user_id,
       (SELECT count(*) FROM clean_history h WHERE h.user_id = r.user_id OR starts_with(h.session_id, session_start)) AS history_rows,
       (SELECT count(*) FROM app_events e WHERE e.user_id = r.user_id OR starts_with(e.session_id, session_start)) AS event_rows,
       (SELECT count(*) FROM event_lines l WHERE contains(l.line, session_start)
           OR regexp_matches(l.line, '"user_id"\\s*:\\s*"?' || r.user_id || '([^0-9]|$)')) AS line_rows
FROM requests r
"""

EVENTS_PER_SESSION_HISTOGRAM_SQL = _CLEAN_CTES + """
, per AS (SELECT session_id, arg_min(platform, (event_ts, event_id)) AS platform, count(*) AS events
          FROM merged GROUP BY session_id)
SELECT platform, events, count(*) AS sessions FROM per GROUP BY ALL
"""

TO_ENVELOPE_SQL = """
SELECT 'evt-' || CAST(event_id AS VARCHAR) AS event_id,
       CASE event_type WHEN 'view' THEN 'login' WHEN 'click' THEN 'feature_use' WHEN 'error' THEN 'logout'
                       ELSE event_type END AS event_name,
       strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
       user_id,
       'sess-' || CAST(user_id AS VARCHAR) || '-' || strftime(ts, '%Y-%m-%d') || '-1' AS session_id,
       CASE WHEN user_id % 20 < 12 THEN 'web' WHEN user_id % 20 < 17 THEN 'ios'
            WHEN user_id IS NOT NULL THEN 'android' END AS platform,
       CAST(1 AS BIGINT) AS schema_version
FROM events
"""

RENUMBER_SESSIONS_SQL = """
WITH pairs AS (
    SELECT user_id, session_id, min(event_ts) AS start_ts FROM clean_history GROUP BY user_id, session_id
)
SELECT user_id, session_id, start_ts,
       row_number() OVER (PARTITION BY user_id, CAST(timezone('UTC', start_ts) AS DATE)
                          ORDER BY start_ts, session_id) AS idx,
       'sess-' || CAST(user_id AS VARCHAR) || '-' || strftime(timezone('UTC', start_ts), '%Y-%m-%d') || '-'
           || CAST(row_number() OVER (PARTITION BY user_id, CAST(timezone('UTC', start_ts) AS DATE)
                                      ORDER BY start_ts, session_id) AS VARCHAR) AS session_key
FROM pairs
"""

BUILD_FAULTY_RAW_SQL = """
WITH h AS (
    SELECT *,
           CAST(('0x' || left(md5('42:fault:' || event_id), 8)) AS BIGINT) AS h_fault,
           CAST(('0x' || left(md5('42:kind:' || event_id), 8)) AS BIGINT) % 5 AS kind,
           CAST(('0x' || left(md5('42:retry:' || event_id), 8)) AS BIGINT) AS h_retry
    FROM clean_history
),
faulted AS (
    SELECT CASE WHEN h_fault < 0.01 * 4294967296 AND kind = 4 THEN '' ELSE event_id END AS event_id,
           CASE WHEN h_fault < 0.01 * 4294967296 AND kind = 3 THEN upper(event_name) ELSE event_name END AS event_name,
           CASE WHEN h_fault < 0.01 * 4294967296 AND kind = 1 THEN '2026-13-99T99:99:99Z' ELSE event_time END AS event_time,
           CASE WHEN h_fault < 0.01 * 4294967296 AND kind = 0 THEN NULL ELSE user_id END AS user_id,
           session_id,
           CASE WHEN h_fault < 0.01 * 4294967296 AND kind = 2 THEN ' WEB ' ELSE platform END AS platform,
           schema_version,
           properties_json AS properties,
           event_date,
           h_retry,
           event_id AS key
    FROM h
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY h_retry, key) AS r,
           CAST(floor(count(*) OVER (PARTITION BY event_date) * 0.01) AS BIGINT) AS k
    FROM faulted
)
SELECT event_id, event_name, event_time, user_id, session_id, platform, schema_version, properties, event_date
FROM faulted
UNION ALL
SELECT event_id, event_name, event_time, user_id, session_id, platform, schema_version, properties, event_date
FROM ranked WHERE r <= k
"""

FEATURE_USAGE_BY_PLAN_SQL = _CLEAN_CTES + _PAYLOAD_CTE + """
, held AS (
    SELECT e.user_id, e.event_name, e.feature_name,
           (SELECT max_by(p.plan, (p.event_ts, p.event_id)) FROM typed p
            WHERE p.event_name = 'purchase' AND p.plan IS NOT NULL AND p.user_id = e.user_id AND p.event_ts <= e.event_ts) AS plan
    FROM typed e
),
plans AS (SELECT plan, count(DISTINCT user_id) AS plan_users FROM held GROUP BY plan)
SELECT h.plan, h.feature_name, count(*) AS uses, count(DISTINCT h.user_id) AS users, p.plan_users,
       count(DISTINCT h.user_id) / p.plan_users AS adoption
FROM held h JOIN plans p ON h.plan IS NOT DISTINCT FROM p.plan
WHERE h.event_name = 'feature_use'
GROUP BY h.plan, h.feature_name, p.plan_users
"""

MISSING_DATA_REPORT_SQL = _CLEAN_CTES + """
, days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM merged),
kinds AS (SELECT DISTINCT platform, event_name FROM merged),
counted AS (
    SELECT d.event_date, k.platform, k.event_name, count(m.event_id) AS events
    FROM days d CROSS JOIN kinds k
    LEFT JOIN merged m ON m.event_date = d.event_date AND m.platform = k.platform AND m.event_name = k.event_name
    GROUP BY ALL
),
usual AS (
    SELECT *, CAST(median(events) OVER week AS BIGINT) AS usual_events, count(*) OVER week AS days_before
    FROM counted
    WINDOW week AS (PARTITION BY platform, event_name ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT event_date, platform, event_name, events, usual_events, events / nullif(usual_events, 0) AS share
FROM usual WHERE days_before = 7 AND (events > 0 OR usual_events > 0)
"""

DAILY_FIGURES_RESTATED_SQL = _CLEAN_CTES + """
, arrivals AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS as_of_date FROM app_events WHERE received_at IS NOT NULL),
tables AS (
    SELECT a.as_of_date, v.event_day AS event_date, v.user_id,
           row_number() OVER (PARTITION BY a.as_of_date, v.event_id
                              ORDER BY v.event_ts, v.event_name, v.event_time, v.event_day, v.user_id) AS rn
    FROM arrivals a JOIN valid v ON CAST(timezone('UTC', v.received_at) AS DATE) <= a.as_of_date
),
figures AS (SELECT event_date, as_of_date, count(DISTINCT user_id) AS dau, count(*) AS events FROM tables WHERE rn = 1 GROUP BY ALL),
every AS (
    SELECT d.event_date, a.as_of_date, coalesce(f.dau, 0) AS dau, coalesce(f.events, 0) AS events
    FROM (SELECT DISTINCT event_date FROM figures) d CROSS JOIN arrivals a LEFT JOIN figures f USING (event_date, as_of_date)
)
SELECT event_date, as_of_date, dau, events FROM every
WINDOW days AS (PARTITION BY event_date ORDER BY as_of_date)
QUALIFY (dau, events) <> (lag(dau, 1, 0) OVER days, lag(events, 1, 0) OVER days)
"""

REFERENCE_SQL = {
    "feature_usage_by_plan": FEATURE_USAGE_BY_PLAN_SQL,
    "missing_data_report": MISSING_DATA_REPORT_SQL,
    "daily_figures_restated": DAILY_FIGURES_RESTATED_SQL,
    "feature_adoption_daily": FEATURE_ADOPTION_DAILY_SQL,
    "weekly_retention_by_cohort": WEEKLY_RETENTION_BY_COHORT_SQL,
    "feature_usage_daily": FEATURE_USAGE_DAILY_SQL,
    "purchase_revenue_daily": PURCHASE_REVENUE_DAILY_SQL,
    "login_failure_rate": LOGIN_FAILURE_RATE_SQL,
    "object_activity": OBJECT_ACTIVITY_SQL,
    "signup_methods_daily": SIGNUP_METHODS_DAILY_SQL,
    "signup_to_purchase_conversion": SIGNUP_TO_PURCHASE_CONVERSION_SQL,
    "retention_by_cohort": RETENTION_BY_COHORT_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "user_first_purchase": USER_FIRST_PURCHASE_SQL,
    "session_funnel": SESSION_FUNNEL_SQL,
    "session_funnel_by_platform": SESSION_FUNNEL_BY_PLATFORM_SQL,
    "weekly_growth_accounting": WEEKLY_GROWTH_ACCOUNTING_SQL,
    "experiment_conversion": EXPERIMENT_CONVERSION_SQL,
    "erase_users": ERASE_USERS_SQL,
    "events_per_session_histogram": EVENTS_PER_SESSION_HISTOGRAM_SQL,
    "to_envelope": TO_ENVELOPE_SQL,
    "renumber_sessions": RENUMBER_SESSIONS_SQL,
    "build_faulty_raw": BUILD_FAULTY_RAW_SQL,
    "clean_stage_counts": CLEAN_STAGE_COUNTS_SQL,
    "rows_per_day": ROWS_PER_DAY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "platform_mix_by_day": PLATFORM_MIX_BY_DAY_SQL,
    "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "session_integrity": SESSION_INTEGRITY_SQL,
    "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
    "sessionize_by_gap": SESSIONIZE_BY_GAP_SQL,
    "feature_transitions": FEATURE_TRANSITIONS_SQL,
    "check_session_shape": CHECK_SESSION_SHAPE_SQL,
    "top_users_by_events": TOP_USERS_BY_EVENTS_SQL,
    "first_signup": FIRST_SIGNUP_SQL,
    "sample_events_by_day": SAMPLE_EVENTS_BY_DAY_SQL,
    "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
}
