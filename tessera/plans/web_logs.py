"""Web traffic analytics and application log search.

Requests are re-sent as exact copies with the same ``request_id``; every query counts a request once. Per-user
sequences (sessions, country switches) are cut into day buckets so that a user holding a large share of the
traffic is never sorted in one task (see ``tessera.operators.sequence``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.web import (ERROR_WORD, country_code, log_level, log_reason, log_service, log_timestamp,
                                   page_path, page_section)
from tessera.operators.ranking import top_k_per_group, top_k_with_ties
from tessera.operators.relational import explode_list_cell
from tessera.operators.sequence import with_previous, with_session_start
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

SESSION_GAP_SECONDS = 30 * 60
COUNTRY_SWITCH_SECONDS = 5 * 60


def unique_requests(spark: SparkSession, root: str) -> DataFrame:
    """Web requests with re-sent copies removed (copies share their ``request_id`` and every value)."""
    return read_table(spark, root, "web_requests").dropDuplicates(["request_id"])


def _day(ts: str) -> F.Column:
    return F.to_date(F.col(ts))


# ---------------------------------------------------------------- users

def multi_country_users(spark: SparkSession, root: str) -> DataFrame:
    """Users seen from at least two countries, with the sorted set of country codes."""
    seen = (read_table(spark, root, "web_requests").select("user_id", country_code("country").alias("country"))
            .filter(F.col("user_id").isNotNull() & F.col("country").isNotNull()))
    # collect_set is a partial aggregate: each task ships one small set per user, however hot the user.
    return (seen.groupBy("user_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .withColumn("n_countries", F.size("countries").cast("int"))
            .filter(F.col("n_countries") >= 2))


MULTI_COUNTRY_USERS_SQL = """
WITH s AS (SELECT user_id, upper(trim(country)) AS country FROM web_requests
           WHERE user_id IS NOT NULL AND country IS NOT NULL)
SELECT user_id, list_sort(list(DISTINCT country)) AS countries, CAST(count(DISTINCT country) AS INT) AS n_countries
FROM s GROUP BY user_id HAVING count(DISTINCT country) >= 2
"""


def recent_pages_per_user(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each user's last ``k`` pages, newest first, beside the user's total request count.

    The ``row_number() <= k`` filter is planned with a partial group limit before the shuffle, so a hot user
    contributes at most ``k`` rows per task to the final list.
    """
    req = (unique_requests(spark, root).filter(F.col("user_id").isNotNull())
           .select("user_id", "request_id", "request_ts", page_section("page").alias("page")))
    w = Window.partitionBy("user_id").orderBy(F.col("request_ts").desc(), F.col("request_id").desc())
    last = req.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
    pages = last.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "page"))), lambda x: x["page"]).alias("pages"))
    totals = req.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_requests"))
    return pages.join(totals, "user_id").select("user_id", "pages", "total_requests")


RECENT_PAGES_PER_USER_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests WHERE user_id IS NOT NULL),
n AS (SELECT user_id, regexp_extract(regexp_replace(split_part(lower(page), '?', 1), '/+$', ''), '^(/?[^/]*)', 1) AS page,
             row_number() OVER (PARTITION BY user_id ORDER BY request_ts DESC, request_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS total_requests FROM r)
SELECT user_id, list(page ORDER BY rn) AS pages, any_value(total_requests) AS total_requests
FROM n WHERE rn <= 20 GROUP BY user_id
"""


# ---------------------------------------------------------------- pages

def web_hourly_stats(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1),
                     lookback_days: int = 7) -> DataFrame:
    """Requests, latency and server errors per hour and page section over the lookback before ``as_of``."""
    start = as_of - dt.timedelta(days=lookback_days)
    req = (read_table(spark, root, "web_requests")
           .filter((F.col("request_ts") >= F.lit(start)) & (F.col("request_ts") < F.lit(as_of)))
           .dropDuplicates(["request_id"]))
    return (req.groupBy(F.date_trunc("hour", "request_ts").alias("hour_start"), page_section("page").alias("page"))
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("response_ms").alias("avg_ms"),
                 F.max("response_ms").alias("max_ms"),
                 F.count(F.when(F.col("status_code") >= 500, 1)).alias("errors")))


_SECTION_SQL = r"regexp_extract(regexp_replace(split_part(lower(page), '?', 1), '/+$', ''), '^(/?[^/]*)', 1)"

WEB_HOURLY_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests
           WHERE request_ts >= TIMESTAMPTZ '2024-06-24 00:00:00+00' AND request_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT date_trunc('hour', request_ts) AS hour_start, {_SECTION_SQL} AS page, count(*) AS requests,
       avg(response_ms) AS avg_ms, max(response_ms) AS max_ms, count(*) FILTER (WHERE status_code >= 500) AS errors
FROM r GROUP BY 1, 2
"""


def top_pages(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested page sections, keeping pages tied with the k-th."""
    counts = (unique_requests(spark, root).groupBy(page_section("page").alias("page"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return top_k_with_ties(counts, "requests", k)


TOP_PAGES_SQL = f"""
WITH c AS (SELECT {_SECTION_SQL} AS page, count(*) AS requests
           FROM (SELECT DISTINCT ON (request_id) * FROM web_requests) GROUP BY 1)
SELECT page, requests FROM c WHERE requests >= (SELECT min(requests) FROM (SELECT requests FROM c ORDER BY requests DESC LIMIT 5))
"""


def link_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Requests and known users per page section and link parameter, such as 'ref'; shows where tagged links lead.

    A request counts once per parameter name, however often its address repeats it.
    """
    tagged = unique_requests(spark, root).select("request_id", "user_id", page_section("page").alias("section"),
                                                 F.get(F.split("page", r"\?", 2), F.lit(1)).alias("query"))
    items = explode_list_cell(tagged.filter("query IS NOT NULL"), "query", "&")
    names = items.select("request_id", "user_id", "section", F.lower(F.split("query", "=", 2).getItem(0)).alias("parameter")).distinct()
    return names.groupBy("section", "parameter").agg(F.count("*").alias("requests"), F.count_distinct("user_id").alias("users"))


LINK_PARAMETERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests),
p AS (SELECT DISTINCT request_id, user_id, {_SECTION_SQL} AS section, trim(unnest(string_split(substr(page, strpos(page, '?') + 1), '&'))) AS item
      FROM r WHERE strpos(page, '?') > 0),
n AS (SELECT DISTINCT request_id, user_id, section, lower(string_split(item, '=')[1]) AS parameter FROM p WHERE item <> '')
SELECT section, parameter, count(*) AS requests, count(DISTINCT user_id) AS users FROM n GROUP BY 1, 2
"""


# ---------------------------------------------------------------- sessions and alerts

def web_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per-user sessions that close after ``gap_seconds`` without a request."""
    req = unique_requests(spark, root).filter(F.col("user_id").isNotNull())
    marked = with_session_start(req, ["user_id"], ["request_ts", "request_id"], _day("request_ts"), gap_seconds)
    return (marked.groupBy("user_id", "session_start")
            .agg((F.max("request_ts") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                 F.count(F.lit(1)).alias("request_count"),
                 F.count_distinct(page_path("page")).alias("distinct_pages"),
                 F.count(F.when(F.col("status_code") >= 500, 1)).alias("error_count")))


WEB_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(request_ts) OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS prev_ts FROM r),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR request_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS sid FROM g)
SELECT user_id, min(request_ts) AS session_start, max(request_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS request_count,
       count(DISTINCT regexp_replace(split_part(lower(page), '?', 1), '/+$', '')) AS distinct_pages,
       count(*) FILTER (WHERE status_code >= 500) AS error_count
FROM s GROUP BY user_id, sid
"""


FUNNEL_PAGES = ("/home", "/products", "/cart", "/checkout")


def checkout_funnel(spark: SparkSession, root: str, pages: tuple[str, ...] = FUNNEL_PAGES, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per month, how many sessions visit ``pages`` in this order, and the share that goes on from each page to the next.

    Only the earliest time at which a session can have reached a step is kept, so each step is one aggregation.
    """
    req = unique_requests(spark, root).filter(F.col("user_id").isNotNull()).select("user_id", "request_ts", "request_id", page_section("page").alias("page"))
    keys = ["user_id", "session_start"]
    visits = write_table(with_session_start(req, ["user_id"], ["request_ts", "request_id"], _day("request_ts"), gap_seconds)
                         .select(*keys, "page", F.struct("request_ts", "request_id").alias("at")), work_path(spark, "session_visits"))
    reached = visits.select(*keys).distinct()
    month = F.trunc("session_start", "month").alias("month_start")
    per_month = reached.groupBy(month).agg(F.count("*").alias("n0"))
    for step, page in enumerate(pages, 1):
        hits = visits.filter(F.col("page") == page).join(reached, keys)
        if step > 1:
            hits = hits.filter(F.col("at") > F.col("since"))
        reached = hits.groupBy(*keys).agg(F.min("at").alias("since"))
        per_month = per_month.join(reached.groupBy(month).agg(F.count("*").alias(f"n{step}")), "month_start", "left")
    counts = per_month.na.fill(0)
    rows = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(page).alias("page"), F.col(f"n{step}").alias("sessions"),
                              F.try_divide(100.0 * F.col(f"n{step}"), F.col(f"n{step - 1}")).alias("pct_of_previous"))
                     for step, page in enumerate(pages, 1)])
    return counts.select("month_start", F.inline(rows))


CHECKOUT_FUNNEL_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) user_id, request_ts, request_id, {_SECTION_SQL} AS page FROM web_requests WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(request_ts) OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS prev_ts FROM r),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR request_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS sid FROM g),
p AS (SELECT date_trunc('month', min(request_ts))::DATE AS month_start,
             string_agg(CASE page WHEN '/home' THEN 'h' WHEN '/products' THEN 'p' WHEN '/cart' THEN 'c' WHEN '/checkout' THEN 'o' ELSE '-' END, ''
                        ORDER BY request_ts, request_id) AS path FROM s GROUP BY user_id, sid),
m AS (SELECT month_start, count(*) AS n0, count_if(path LIKE '%h%') AS n1, count_if(path LIKE '%h%p%') AS n2,
             count_if(path LIKE '%h%p%c%') AS n3, count_if(path LIKE '%h%p%c%o%') AS n4 FROM p GROUP BY 1)
SELECT month_start, 1 AS step, '/home' AS page, n1 AS sessions, 100 * n1 / nullif(n0, 0) AS pct_of_previous FROM m
UNION ALL SELECT month_start, 2, '/products', n2, 100 * n2 / nullif(n1, 0) FROM m
UNION ALL SELECT month_start, 3, '/cart', n3, 100 * n3 / nullif(n2, 0) FROM m
UNION ALL SELECT month_start, 4, '/checkout', n4, 100 * n4 / nullif(n3, 0) FROM m
"""


def country_switch_alerts(spark: SparkSession, root: str, within_seconds: int = COUNTRY_SWITCH_SECONDS) -> DataFrame:
    """Requests from a different country than the user's previous request, at most ``within_seconds`` later."""
    req = (unique_requests(spark, root).withColumn("country", country_code("country"))
           .filter(F.col("user_id").isNotNull() & F.col("country").isNotNull())
           .select("user_id", "request_id", "request_ts", "country"))
    prev = with_previous(req, ["user_id"], ["request_ts", "request_id"], _day("request_ts"),
                         ["request_ts", "country"])
    micros = F.unix_micros("request_ts") - F.unix_micros("prev_request_ts")
    return (prev.filter(F.col("prev_exists") & (F.col("country") != F.col("prev_country"))
                        & (micros <= F.lit(within_seconds * 1_000_000)))
            .select("user_id", "request_id", "request_ts", "prev_country", "country",
                    F.floor(micros / F.lit(1_000_000)).cast("long").alias("seconds_apart")))


COUNTRY_SWITCH_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) user_id, request_id, request_ts, upper(trim(country)) AS country
           FROM web_requests WHERE user_id IS NOT NULL AND country IS NOT NULL),
p AS (SELECT *, lag(country) OVER w AS prev_country, lag(request_ts) OVER w AS prev_ts FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY request_ts, request_id))
SELECT user_id, request_id, request_ts, prev_country, country,
       CAST((epoch_us(request_ts) - epoch_us(prev_ts)) // 1000000 AS BIGINT) AS seconds_apart
FROM p WHERE prev_ts IS NOT NULL AND country <> prev_country AND request_ts - prev_ts <= INTERVAL 5 MINUTE
"""


def web_error_rate_alerts(spark: SparkSession, root: str, max_rate: float = 0.10, max_errors: int = 10) -> DataFrame:
    """Five-minute windows whose server-error share exceeds ``max_rate`` or whose errors exceed ``max_errors``."""
    req = unique_requests(spark, root)
    per = (req.groupBy(F.window("request_ts", "5 minutes").alias("w"))
           .agg(F.count(F.lit(1)).alias("total_requests"),
                F.count(F.when(F.col("status_code") >= 500, 1)).alias("error_requests")))
    return (per.withColumn("error_rate", F.col("error_requests") / F.col("total_requests"))
            .filter((F.col("error_rate") > max_rate) | (F.col("error_requests") > max_errors))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_requests", "error_requests", "error_rate"))


WEB_ERROR_RATE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, request_ts) AS window_start, count(*) AS total_requests,
             count(*) FILTER (WHERE status_code >= 500) AS error_requests FROM r GROUP BY 1)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, total_requests, error_requests,
       error_requests / total_requests AS error_rate
FROM w WHERE error_requests / total_requests > 0.10 OR error_requests > 10
"""


def web_low_volume_alerts(spark: SparkSession, root: str, floor: int = 2) -> DataFrame:
    """Minutes with fewer than ``floor`` requests, empty minutes included, with the drop from the mean minute.

    The calendar of minutes is generated with ``spark.range`` (distributed) between the first and last
    request minute; only the three bounds reach the driver.
    """
    per_minute = (unique_requests(spark, root)
                  .groupBy(F.date_trunc("minute", "request_ts").alias("minute_start"))
                  .agg(F.count(F.lit(1)).alias("request_count")))
    first, last, total = per_minute.select(F.unix_seconds(F.min("minute_start")),
                                           F.unix_seconds(F.max("minute_start")),
                                           F.sum("request_count")).first()
    if first is None:
        return per_minute.select("minute_start", "request_count",
                                 F.lit(None).cast("double").alias("drop_pct")).limit(0)
    minutes = (last - first) // 60 + 1
    baseline = total / minutes
    calendar = spark.range(0, minutes).select(
        F.timestamp_seconds(F.lit(first) + F.col("id") * 60).alias("minute_start"))
    counted = (calendar.join(per_minute, "minute_start", "left")
               .select("minute_start", F.coalesce("request_count", F.lit(0)).cast("long").alias("request_count")))
    return (counted.filter(F.col("request_count") < floor)
            .withColumn("drop_pct", F.round((F.lit(baseline) - F.col("request_count")) / F.lit(baseline) * 100, 2)))


WEB_LOW_VOLUME_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM web_requests),
m AS (SELECT date_trunc('minute', request_ts) AS minute_start, count(*) AS request_count FROM r GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(minute_start) FROM m), (SELECT max(minute_start) FROM m),
                                      INTERVAL 1 MINUTE)) AS minute_start),
c AS (SELECT cal.minute_start, coalesce(m.request_count, 0) AS request_count FROM cal LEFT JOIN m USING (minute_start)),
b AS (SELECT avg(request_count) AS baseline FROM c)
SELECT minute_start, request_count, round((baseline - request_count) / baseline * 100, 2) AS drop_pct
FROM c, b WHERE request_count < 2
"""


# ---------------------------------------------------------------- application log

def parse_error_lines(lines: DataFrame) -> DataFrame:
    """Error lines (the word ERROR in any case) with their timestamp, level, service and reason."""
    return (lines.filter(F.col("line").rlike(ERROR_WORD))
            .select("line", log_timestamp("line").alias("log_ts"), log_level("line").alias("level"),
                    log_service("line").alias("service"), log_reason("line").alias("reason")))


def log_search(spark: SparkSession, root: str) -> DataFrame:
    """Every error line of the application log, repeats kept, with its parsed fields."""
    return parse_error_lines(read_table(spark, root, "app_log"))


_LOG_FIELDS_SQL = r"""
SELECT line,
  CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
       THEN strptime(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})', 1), '%Y-%m-%d %H:%M:%S,%g') END AS log_ts,
  CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} [A-Za-z]+')
       THEN upper(regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} ([A-Za-z]+)', 1)) END AS level,
  CASE WHEN regexp_matches(line, '\[[^\]]*\]') THEN regexp_extract(line, '\[([^\]]*)\]', 1) END AS service,
  CASE WHEN contains(line, ']') THEN trim(regexp_extract(line, '^[^\]]*\] (.*?)(?: while|:|$)', 1)) END AS reason
FROM app_log WHERE regexp_matches(line, '(?i)\bERROR\b')
"""

LOG_SEARCH_SQL = _LOG_FIELDS_SQL


def log_top_reasons(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent error reasons per service (dense rank, ties kept)."""
    errors = (log_search(spark, root).filter((F.col("level") == "ERROR") & F.col("reason").isNotNull())
              .groupBy("service", F.lower("reason").alias("reason_lc"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k_per_group(errors, ["service"], [F.col("occurrences").desc()], k, rank_col="rank", dense=True)


LOG_TOP_REASONS_SQL = f"""
WITH e AS ({_LOG_FIELDS_SQL}),
c AS (SELECT service, lower(reason) AS reason_lc, count(*) AS occurrences FROM e
      WHERE level = 'ERROR' AND reason IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY service ORDER BY occurrences DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""
