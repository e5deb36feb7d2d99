import pytest

from tessera.plans import web_logs as w
from tests.oracle import assert_matches_sql

CASES = [
    (w.multi_country_users, w.MULTI_COUNTRY_USERS_SQL),
    (w.recent_pages_per_user, w.RECENT_PAGES_PER_USER_SQL),
    (w.web_hourly_stats, w.WEB_HOURLY_STATS_SQL),
    (w.top_pages, w.TOP_PAGES_SQL),
    (w.link_parameters, w.LINK_PARAMETERS_SQL),
    (w.web_sessions, w.WEB_SESSIONS_SQL),
    (w.country_switch_alerts, w.COUNTRY_SWITCH_ALERTS_SQL),
    (w.web_error_rate_alerts, w.WEB_ERROR_RATE_ALERTS_SQL),
    (w.web_low_volume_alerts, w.WEB_LOW_VOLUME_ALERTS_SQL),
    (w.log_search, w.LOG_SEARCH_SQL),
    (w.log_top_reasons, w.LOG_TOP_REASONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)
