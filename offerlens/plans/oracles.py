"""Reference SQL stating what several jobs return, for checking them in DuckDB.

Each constant is plain SQL over the input tables (registered as views
under their names) and is named for what it computes.  The tests compare the
Spark jobs with these statements on the sample data; they are a second,
independent statement of the rules, not a code path of the jobs.

``PARSED_EVENTS_SQL`` is the shared prefix: the copy-free log with its first
payload entry unpacked (key respelled, numbers kept as written).
"""

from __future__ import annotations

from offerlens.functions.normal import normal_quantile

PARSED_EVENTS_SQL = r"""
WITH raw_log AS (
    SELECT DISTINCT seq, person, event, value, "time", ingested_at FROM offer_transcript
), staged AS (
    SELECT *,
        CASE WHEN json_valid(value) THEN value::JSON END AS js,
        regexp_extract(value, '^\s*\{\s*"(?:[^"\\]|\\.)*"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1) AS num,
        regexp_matches(value, '^\s*\{\s*"(?:[^"\\]|\\.)*"\s*:\s*"') AS str
    FROM raw_log
), keyed AS (
    SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN json_keys(js)[1] END AS raw_key FROM staged
), events AS (
    SELECT seq, person, event, "time", ingested_at,
        CASE WHEN raw_key = 'offer id' THEN 'offer_id' ELSE raw_key END AS key,
        CASE WHEN raw_key IS NULL THEN NULL
             WHEN num <> '' THEN num
             ELSE json_extract_string(js, '$.*')[1] END AS first_value,
        COALESCE(raw_key IS NOT NULL AND num <> '', false) AS is_number,
        COALESCE(raw_key IS NOT NULL AND str, false) AS is_string,
        CASE WHEN raw_key IS NOT NULL AND num <> '' THEN CAST(num AS DOUBLE) END AS amount
    FROM keyed
), tx AS (
    SELECT seq, person AS user_id, amount, CAST(trunc(amount) AS BIGINT) AS amount_units
    FROM events WHERE event = 'transaction' AND amount IS NOT NULL
), spend AS (
    SELECT p.id AS user_id,
        CAST(COUNT(tx.amount_units) AS BIGINT) AS n_transactions,
        COALESCE(AVG(tx.amount_units), 0.0) AS average_transaction,
        COALESCE(STDDEV_SAMP(tx.amount_units), 0.0) AS stddev_transaction
    FROM member_profiles p LEFT JOIN tx ON tx.user_id = p.id GROUP BY p.id
), completed AS (
    SELECT seq, person AS user_id, first_value AS offer_id FROM events
    WHERE event = 'offer completed' AND key = 'offer_id'
), received AS (
    SELECT person AS user_id, first_value AS value FROM events WHERE event = 'offer received'
), eligible AS (
    SELECT c.seq, c.user_id, c.offer_id, o.difficulty FROM completed c
    JOIN offer_portfolio o ON o.id = c.offer_id
    WHERE c.user_id IN (SELECT user_id FROM received WHERE user_id IS NOT NULL)
      AND c.offer_id IN (SELECT value FROM received WHERE value IS NOT NULL)
), matrix AS (
    SELECT e.user_id, e.offer_id, AVG(e.difficulty - s.average_transaction) AS yield
    FROM eligible e LEFT JOIN spend s ON s.user_id = e.user_id
    GROUP BY e.user_id, e.offer_id
), cells AS (
    SELECT * FROM matrix WHERE yield IS NOT NULL
), model_users AS (
    SELECT DISTINCT c.user_id, s.average_transaction, s.stddev_transaction AS sigma
    FROM cells c JOIN spend s ON s.user_id = c.user_id
), model_offers AS (
    SELECT DISTINCT c.offer_id, o.difficulty FROM cells c JOIN offer_portfolio o ON o.id = c.offer_id
), standin AS (
    SELECT u.user_id, o.offer_id, CAST(o.difficulty AS DOUBLE) - u.average_transaction AS score, u.sigma
    FROM model_users u, model_offers o
)
"""

_AGE_BAND = """CASE WHEN {x} > 110 THEN 'false_age' WHEN {x} > 80 THEN '80-110y' WHEN {x} > 70 THEN '70-80y'
    WHEN {x} > 60 THEN '60-70y' WHEN {x} > 50 THEN '50-60y' WHEN {x} > 40 THEN '40-50y' WHEN {x} > 30 THEN '30-40y'
    WHEN {x} > 20 THEN '20-30y' WHEN {x} > 10 THEN '10-20y' WHEN {x} > 2 THEN '2-10y' WHEN {x} > 0 THEN '<2y' END"""
_INCOME_BAND = """CASE WHEN {x} > 100000 THEN '>100,000USD' WHEN {x} > 80000 THEN '80,000-100,000USD'
    WHEN {x} > 60000 THEN '60,000-80,000USD' WHEN {x} > 40000 THEN '40,000-60,000USD'
    WHEN {x} > 20000 THEN '20,000-40,000USD' WHEN {x} > 0 THEN '<20,000USD' END"""

SPEND_STATS_SQL = PARSED_EVENTS_SQL + "SELECT * FROM spend"

TRUNCATE_AMOUNTS_SQL = PARSED_EVENTS_SQL + "SELECT seq, user_id, amount, amount_units FROM tx"

FILTER_RECEIPTS_SQL = PARSED_EVENTS_SQL + """
SELECT seq, person AS user_id, key, first_value AS value, "time" FROM events WHERE event = 'offer received'"""

CLEAN_TRANSCRIPT_SQL = PARSED_EVENTS_SQL + """
SELECT seq, person AS user_id, event, key, first_value AS value, "time" FROM events"""

DEDUPE_TRANSCRIPT_SQL = "SELECT DISTINCT seq, person, event, value, \"time\", ingested_at FROM offer_transcript"

BIN_AGE_SQL = f"SELECT id AS user_id, age, {_AGE_BAND.format(x='age')} AS age_band FROM member_profiles"

BIN_INCOME_SQL = f"SELECT id AS user_id, income, {_INCOME_BAND.format(x='income')} AS income_band FROM member_profiles"

CLEAN_PROFILE_SQL = PARSED_EVENTS_SQL + f"""
SELECT p.id AS user_id, p.gender, {_AGE_BAND.format(x='p.age')} AS age_band,
    {_INCOME_BAND.format(x='p.income')} AS income_band, s.average_transaction, s.stddev_transaction
FROM member_profiles p JOIN spend s ON s.user_id = p.id"""

PROFILE_BAND_COUNTS_SQL = f"""
SELECT {_AGE_BAND.format(x='age')} AS age_band, {_INCOME_BAND.format(x='income')} AS income_band,
    COUNT(*) AS n_profiles, CAST(SUM(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_no_gender
FROM member_profiles GROUP BY ALL"""

ONE_HOT_GENDER_SQL = """
SELECT p.id AS user_id, g.gender_value, CASE WHEN p.gender = g.gender_value THEN 1 ELSE 0 END AS flag
FROM member_profiles p, (SELECT DISTINCT gender AS gender_value FROM member_profiles WHERE gender IS NOT NULL) g"""

MULTI_HOT_CHANNELS_SQL = """
SELECT o.id AS offer_id, v.channel, CASE WHEN list_contains(COALESCE(o.channels, []), v.channel) THEN 1 ELSE 0 END AS flag
FROM offer_portfolio o,
    (SELECT DISTINCT unnest(channels) AS channel FROM offer_portfolio) v
WHERE v.channel IS NOT NULL"""

ELIGIBLE_COMPLETIONS_SQL = PARSED_EVENTS_SQL + "SELECT seq, user_id, offer_id FROM eligible"

COMPLETION_YIELD_SQL = PARSED_EVENTS_SQL + """
SELECT e.seq, e.user_id, e.offer_id, e.difficulty, s.average_transaction,
    e.difficulty - s.average_transaction AS yield
FROM eligible e LEFT JOIN spend s ON s.user_id = e.user_id"""

YIELD_MATRIX_SQL = PARSED_EVENTS_SQL + "SELECT user_id, offer_id, yield FROM matrix"

MATRIX_STATS_SQL = PARSED_EVENTS_SQL + """
SELECT COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT offer_id) AS n_offers, COUNT(*) AS n_cells,
    COUNT(yield) AS n_observed,
    CASE WHEN COUNT(DISTINCT user_id) * COUNT(DISTINCT offer_id) > 0
         THEN COUNT(yield) / (COUNT(DISTINCT user_id) * COUNT(DISTINCT offer_id)) END AS density
FROM matrix"""

ENRICH_EVENTS_SQL = PARSED_EVENTS_SQL + """
SELECT e.seq, e.person AS user_id, e.event, e."time", s.average_transaction
FROM events e LEFT JOIN spend s ON s.user_id = e.person"""

MEDIAN_SIGMA_SQL = PARSED_EVENTS_SQL + """
SELECT median(stddev_transaction) AS median_sigma, COUNT(*) AS n_profiles FROM spend"""

MEDIAN_OFFER_YIELD_SQL = PARSED_EVENTS_SQL + """
SELECT offer_id, median(score) AS median_yield, COUNT(*) AS n_users FROM standin GROUP BY offer_id"""

RANK_POPULAR_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY median(score) DESC, offer_id) AS INTEGER) AS rank, offer_id,
    median(score) AS median_yield
FROM standin GROUP BY offer_id"""

LOOKUP_USER_SCORES_SQL = PARSED_EVENTS_SQL + """
SELECT user_id, offer_id, score, sigma FROM standin WHERE user_id = (SELECT MIN(user_id) FROM model_users)"""

CUSTOMER_ACTIVITY_SQL = PARSED_EVENTS_SQL + """
SELECT person AS user_id,
    CAST(SUM(CASE WHEN event = 'transaction' THEN 1 ELSE 0 END) AS BIGINT) AS n_transactions,
    CAST(SUM(CASE WHEN event = 'offer received' THEN 1 ELSE 0 END) AS BIGINT) AS n_received,
    CAST(SUM(CASE WHEN event = 'offer viewed' THEN 1 ELSE 0 END) AS BIGINT) AS n_viewed,
    CAST(SUM(CASE WHEN event = 'offer completed' THEN 1 ELSE 0 END) AS BIGINT) AS n_completed,
    COALESCE(SUM(CASE WHEN event = 'transaction' THEN amount END), 0.0) AS total_amount,
    MIN("time") AS first_hour, MAX("time") AS last_hour,
    person IN (SELECT id FROM member_profiles) AS in_profile
FROM events WHERE person IS NOT NULL GROUP BY person"""

LATE_ARRIVALS_SQL = PARSED_EVENTS_SQL + """
, timed AS (
    SELECT TIMESTAMPTZ '2026-01-05 00:00:00+00' + to_hours("time") AS hour_start,
        (epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2026-01-05 00:00:00+00' + to_hours("time" + 1))) / 3.6e9 AS delay
    FROM events
)
SELECT CAST(timezone('UTC', hour_start) AS DATE) AS day, COUNT(*) AS n_events,
    CAST(SUM(CASE WHEN delay > 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_late_2h,
    CAST(SUM(CASE WHEN delay > 72 THEN 1 ELSE 0 END) AS BIGINT) AS n_late_72h,
    MAX(delay) AS max_delay_hours
FROM timed GROUP BY 1"""

INGEST_TRANSCRIPT_SQL = PARSED_EVENTS_SQL + """
, judged AS (
    SELECT seq, person, event, key AS payload_key, first_value AS payload_value, "time",
        CASE WHEN person IS NULL OR person = '' THEN 'no_person'
             WHEN event IS NULL OR event NOT IN ('transaction', 'offer received', 'offer viewed', 'offer completed') THEN 'bad_event'
             WHEN key IS NULL THEN 'bad_payload'
             WHEN event = 'transaction' AND NOT is_number THEN 'bad_value'
             WHEN event <> 'transaction' AND NOT is_string THEN 'bad_value' END AS reason
    FROM events
)
SELECT seq, person, event, payload_key, payload_value, "time", reason IS NULL AS accepted, reason FROM judged"""

QUARANTINE_SUMMARY_SQL = INGEST_TRANSCRIPT_SQL.replace(
    "SELECT seq, person, event, payload_key, payload_value, \"time\", reason IS NULL AS accepted, reason FROM judged",
    "SELECT reason, event, COUNT(*) AS n_events, COUNT(DISTINCT person) AS n_persons FROM judged "
    "WHERE reason IS NOT NULL GROUP BY reason, event",
)

YIELD_HISTOGRAM_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(floor(yield) AS BIGINT) AS bin_start, COUNT(*) AS n_cells, COUNT(DISTINCT user_id) AS n_users,
    COUNT(DISTINCT offer_id) AS n_offers
FROM cells GROUP BY 1"""

USER_YIELD_SUMMARY_SQL = PARSED_EVENTS_SQL + """
SELECT user_id, COUNT(*) AS n_offers, AVG(yield) AS mean_yield,
    first(offer_id ORDER BY yield DESC, offer_id) AS best_offer_id,
    MAX(yield) AS best_yield,
    CAST(SUM(CASE WHEN yield > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
FROM cells GROUP BY user_id"""

ROUTE_USERS_SQL = PARSED_EVENTS_SQL + """
SELECT r.request_id, r.user_id, COALESCE(r.confidence, 0.9) AS confidence,
    CASE WHEN r.user_id IS NULL OR r.user_id = '' OR COALESCE(r.confidence, 0.9) <= 0
              OR COALESCE(r.confidence, 0.9) >= 1 THEN 'invalid'
         WHEN r.user_id IN (SELECT user_id FROM model_users) THEN 'personal'
         ELSE 'cold_start' END AS strategy
FROM rec_requests r"""

OFFER_TYPE_YIELD_SQL = PARSED_EVENTS_SQL + """
SELECT o.offer_type, COUNT(*) AS n_cells, AVG(c.yield) AS mean_yield, MIN(c.yield) AS min_yield,
    MAX(c.yield) AS max_yield, median(c.yield) AS median_yield,
    AVG(CASE WHEN c.yield > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM cells c JOIN offer_portfolio o ON o.id = c.offer_id GROUP BY o.offer_type"""

SEGMENT_YIELD_SQL = PARSED_EVENTS_SQL + f"""
SELECT p.gender, {_AGE_BAND.format(x='p.age')} AS age_band, {_INCOME_BAND.format(x='p.income')} AS income_band,
    COUNT(*) AS n_cells, COUNT(DISTINCT c.user_id) AS n_users, AVG(c.yield) AS mean_yield,
    AVG(CASE WHEN c.yield > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM cells c JOIN member_profiles p ON p.id = c.user_id GROUP BY ALL"""

COMPLETIONS_WITHOUT_RECEIPT_SQL = PARSED_EVENTS_SQL + """
, flagged AS (
    SELECT e.*, NOT EXISTS (
        SELECT 1 FROM received r WHERE r.user_id = e.user_id AND r.value = e.offer_id) AS without
    FROM eligible e
)
SELECT offer_id, COUNT(*) AS n_eligible, CAST(SUM(CASE WHEN without THEN 1 ELSE 0 END) AS BIGINT) AS n_without_receipt,
    COUNT(DISTINCT CASE WHEN without THEN user_id END) AS n_users_without_receipt
FROM flagged GROUP BY offer_id"""

SCORE_MATRIX_SQL = PARSED_EVENTS_SQL + """
, hashed AS (
    SELECT u.user_id, o.offer_id,
        list_sum([('0x' || substr(md5('0:user:' || u.user_id || ':' || i), 1, 8))::BIGINT / 4294967296.0
                  * ('0x' || substr(md5('0:offer:' || o.offer_id || ':' || i), 1, 8))::BIGINT / 4294967296.0
                  FOR i IN range(4)]) AS score
    FROM model_users u, model_offers o
)
SELECT user_id, offer_id, score FROM hashed"""

RANK_PERSONAL_SQL = SCORE_MATRIX_SQL.replace(
    "SELECT user_id, offer_id, score FROM hashed",
    "SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, offer_id) AS INTEGER) AS rank, "
    "offer_id, score FROM hashed",
)

TRAINING_LOSS_SQL = SCORE_MATRIX_SQL.replace(
    "SELECT user_id, offer_id, score FROM hashed",
    "SELECT COALESCE(SUM((c.yield - h.score) ^ 2), 0.0) AS sse, COUNT(*) AS n_cells, "
    "CASE WHEN COUNT(*) > 0 THEN sqrt(SUM((c.yield - h.score) ^ 2) / COUNT(*)) END AS rmse "
    "FROM cells c JOIN hashed h ON h.user_id = c.user_id AND h.offer_id = c.offer_id",
)


def confidence_filter_sql(confidence: float = 0.9) -> str:
    """Model user x offer pairs kept at a confidence, decided as ``score > sigma * z``."""
    z = normal_quantile(confidence)
    return PARSED_EVENTS_SQL + f"SELECT user_id, offer_id, score FROM standin WHERE sigma > 0 AND score > sigma * {z!r}"


_RECEIPTS_SQL = PARSED_EVENTS_SQL + """, receipts AS (
    SELECT e.seq, e.person AS user_id, o.id AS offer_id, e."time" AS received_hour, 24 * o.duration AS open_hours
    FROM events e JOIN offer_portfolio o ON o.id = e.first_value
    WHERE e.event = 'offer received' AND e.key = 'offer_id' AND e.person IS NOT NULL
)"""

RECEIPT_OUTCOMES_SQL = _RECEIPTS_SQL + """, firsts AS (
    SELECT r.seq, r.user_id, r.offer_id, r.received_hour,
        MIN(e."time") FILTER (e.event = 'offer viewed') AS first_view_hour,
        MIN(e."time") FILTER (e.event = 'offer completed') AS first_completion_hour
    FROM receipts r LEFT JOIN events e ON e.person = r.user_id AND e.first_value = r.offer_id AND e.key = 'offer_id'
        AND e."time" BETWEEN r.received_hour AND r.received_hour + r.open_hours
    GROUP BY ALL
)
SELECT *, CASE WHEN first_view_hour <= first_completion_hour THEN 'completed_after_view'
    WHEN first_completion_hour IS NOT NULL THEN 'completed_unseen'
    WHEN first_view_hour IS NOT NULL THEN 'viewed' ELSE 'ignored' END AS outcome
FROM firsts"""

SPEND_AROUND_OFFERS_SQL = _RECEIPTS_SQL + """, counted AS (
    SELECT * FROM receipts
    WHERE received_hour - open_hours >= (SELECT MIN("time") FROM offer_transcript)
      AND received_hour + open_hours <= (SELECT MAX("time") + 1 FROM offer_transcript)
), purchases AS (
    SELECT tx.user_id, tx.amount_units, e."time" FROM tx JOIN events e USING (seq)
), spans AS (
    SELECT c.seq, c.offer_id, c.user_id IN (SELECT id FROM member_profiles) AS in_profile,
        COALESCE(SUM(p.amount_units) FILTER (p."time" < c.received_hour), 0) AS before,
        COALESCE(SUM(p.amount_units) FILTER (p."time" >= c.received_hour), 0) AS during
    FROM counted c LEFT JOIN purchases p ON p.user_id = c.user_id
        AND p."time" >= c.received_hour - c.open_hours AND p."time" < c.received_hour + c.open_hours
    GROUP BY c.seq, c.offer_id, c.user_id
)
SELECT o.id AS offer_id, i.in_profile, COUNT(s.seq) AS n_receipts, AVG(s.before) AS mean_before,
    AVG(s.during) AS mean_during, AVG(s.during) - AVG(s.before) AS change
FROM offer_portfolio o CROSS JOIN (VALUES (true), (false)) i(in_profile)
LEFT JOIN spans s ON s.offer_id = o.id AND s.in_profile = i.in_profile
GROUP BY o.id, i.in_profile"""

YIELD_BY_LAUNCH_SQL = PARSED_EVENTS_SQL + """, launches AS (
    SELECT l.*, LEAD(start_hour) OVER (PARTITION BY offer_id ORDER BY start_hour) AS next_start
    FROM offer_launches l WHERE NOT EXISTS (
        SELECT 1 FROM offer_launches n WHERE n.offer_id = l.offer_id AND n.start_hour = l.start_hour AND n.launch_id > l.launch_id)
), per_customer AS (
    SELECT e.user_id, e.offer_id, l.launch_id, l.start_hour, COALESCE(l.difficulty, e.difficulty) AS difficulty, COUNT(*) AS n
    FROM eligible e JOIN events v USING (seq)
    LEFT JOIN launches l ON l.offer_id = e.offer_id AND v."time" >= l.start_hour AND v."time" < COALESCE(l.next_start, v."time" + 1)
    GROUP BY ALL
)
SELECT offer_id, launch_id, start_hour, difficulty, CAST(SUM(n) AS BIGINT) AS n_completions,
    COUNT(s.user_id) AS n_customers, AVG(difficulty - s.average_transaction) AS mean_yield
FROM per_customer c LEFT JOIN spend s ON s.user_id = c.user_id GROUP BY ALL"""

POINT_IN_TIME_YIELDS_SQL = PARSED_EVENTS_SQL + """, known AS (
    SELECT c.seq, c.user_id, c.offer_id, o.difficulty FROM completed c JOIN offer_portfolio o ON o.id = c.offer_id
    WHERE EXISTS (SELECT 1 FROM events r WHERE r.event = 'offer received' AND r.person = c.user_id AND r.seq < c.seq)
      AND EXISTS (SELECT 1 FROM events r WHERE r.event = 'offer received' AND r.first_value = c.offer_id AND r.seq < c.seq)
), history AS (
    SELECT k.*, COUNT(tx.amount_units) AS n_transactions, COALESCE(AVG(tx.amount_units), 0) AS mean_spend
    FROM known k LEFT JOIN tx ON tx.user_id = k.user_id AND tx.seq < k.seq GROUP BY ALL
)
SELECT h.seq, h.user_id, h.offer_id, h.n_transactions, CASE WHEN p.id IS NOT NULL THEN mean_spend END AS average_transaction,
    CASE WHEN p.id IS NOT NULL THEN difficulty - mean_spend END AS yield
FROM history h LEFT JOIN member_profiles p ON p.id = h.user_id"""

_PLAIN_ID = r"translate(regexp_replace({x}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPAIR_REQUEST_IDS_SQL = PARSED_EVENTS_SQL + f""", plain AS (
    SELECT {_PLAIN_ID.format(x="id")} AS plain, MIN(id) AS repaired_id FROM member_profiles GROUP BY 1 HAVING COUNT(*) = 1
)
SELECT r.request_id, r.user_id, p.repaired_id,
    CASE WHEN COALESCE(r.confidence, 0.9) <= 0 OR COALESCE(r.confidence, 0.9) >= 1 THEN 'invalid'
         WHEN p.repaired_id IN (SELECT user_id FROM model_users) THEN 'personal' ELSE 'cold_start' END AS strategy
FROM rec_requests r JOIN plain p ON p.plain = {_PLAIN_ID.format(x="r.user_id")}
WHERE p.plain <> '' AND r.user_id NOT IN (SELECT id FROM member_profiles)"""

STORE_LOG_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(ingested_at) // 86400000000 AS INTEGER) AS delivery_day,
    DATE '2026-01-05' + CAST("time" // 24 AS INTEGER) AS day, COUNT(*) AS n_added,
    CAST(SUM(COUNT(*)) OVER (PARTITION BY day ORDER BY delivery_day) AS BIGINT) AS n_stored
FROM (SELECT DISTINCT seq, "time", ingested_at FROM offer_transcript) GROUP BY 1, 2"""

EXPIRY_REMINDERS_SQL = _RECEIPTS_SQL + """, due AS (
    SELECT r.*, epoch_us(e.ingested_at) AS arrived,
        epoch_us(TIMESTAMPTZ '2026-01-05 00:00:00+00') + CAST((r.received_hour + r.open_hours - 24) * 3600000000 AS BIGINT) AS due_us
    FROM receipts r JOIN events e USING (seq)
)
SELECT seq, user_id, offer_id, make_timestamptz(due_us) AS due_at FROM due d
WHERE arrived < due_us AND due_us <= (SELECT MAX(epoch_us(ingested_at)) FROM offer_transcript)
  AND NOT EXISTS (
    SELECT 1 FROM events c WHERE c.event = 'offer completed' AND c.key = 'offer_id' AND c.person = d.user_id AND c.first_value = d.offer_id
      AND c."time" BETWEEN d.received_hour AND d.received_hour + d.open_hours AND epoch_us(c.ingested_at) < due_us)"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    return {
        "profile_band_counts": PROFILE_BAND_COUNTS_SQL,
        "eligible_completions": ELIGIBLE_COMPLETIONS_SQL,
        "completion_yield": COMPLETION_YIELD_SQL,
        "yield_matrix": YIELD_MATRIX_SQL,
        "matrix_stats": MATRIX_STATS_SQL,
        "median_sigma": MEDIAN_SIGMA_SQL,
        "median_offer_yield": MEDIAN_OFFER_YIELD_SQL,
        "rank_popular": RANK_POPULAR_SQL,
        "lookup_user_scores": LOOKUP_USER_SCORES_SQL,
        "customer_activity": CUSTOMER_ACTIVITY_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "yield_histogram": YIELD_HISTOGRAM_SQL,
        "user_yield_summary": USER_YIELD_SUMMARY_SQL,
        "route_users": ROUTE_USERS_SQL,
        "offer_type_yield": OFFER_TYPE_YIELD_SQL,
        "segment_yield": SEGMENT_YIELD_SQL,
        "completions_without_receipt": COMPLETIONS_WITHOUT_RECEIPT_SQL,
        "score_matrix": SCORE_MATRIX_SQL,
        "rank_personal": RANK_PERSONAL_SQL,
        "training_loss": TRAINING_LOSS_SQL,
        "confidence_filter": confidence_filter_sql(),
        "receipt_outcomes": RECEIPT_OUTCOMES_SQL,
        "spend_around_offers": SPEND_AROUND_OFFERS_SQL,
        "yield_by_launch": YIELD_BY_LAUNCH_SQL,
        "point_in_time_yields": POINT_IN_TIME_YIELDS_SQL,
        "stream_expiry_reminders": EXPIRY_REMINDERS_SQL,
    }
