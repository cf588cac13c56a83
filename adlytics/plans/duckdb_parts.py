"""Fragments shared by the DuckDB statements that restate what some jobs return.

The statements are independent restatements of the jobs in plain SQL; the
test suite runs them over the same tables and compares the results.
"""

from __future__ import annotations

from adlytics.layout import DEVICE_ID_COLUMNS

# Characters that are not Java whitespace, as an RE2 class: everything except
# tab to carriage return, the information separators U+001C-U+001F, and the
# Unicode space separators other than U+00A0, U+2007 and U+202F.
_NON_BLANK_CLASS = r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def not_blank_sql(column: str) -> str:
    return f"regexp_matches(coalesce({column}, ''), '{_NON_BLANK_CLASS}')"


IDS_LIST_SQL = (
    "list_filter(["
    + ", ".join(
        f"CASE WHEN {not_blank_sql(c)} THEN '{p}: ' || {c} END" for c, p in DEVICE_ID_COLUMNS
    )
    + "], lambda x: x IS NOT NULL)"
)

PRIMARY_ID_SQL = (
    "coalesce("
    + ", ".join(f"CASE WHEN {not_blank_sql(c)} THEN '{p}: ' || {c} END" for c, p in DEVICE_ID_COLUMNS)
    + ")"
)


def metrics_sql(ad_requests: str = "processnode = 3", money_divisor: str = "1") -> str:
    billable = "iseffective = 1 AND isbilling = 1"
    return f"""
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND {ad_requests} THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN {billable} AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN {billable} AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(coalesce(sum(CASE WHEN {billable} AND iswin = 1 THEN coalesce(winprice, 0) ELSE 0 END), 0) AS DOUBLE)
           / {money_divisor} AS ad_spend,
       CAST(coalesce(sum(CASE WHEN {billable} AND iswin = 1 THEN coalesce(adpayment, 0) ELSE 0 END), 0) AS DOUBLE)
           / {money_divisor} AS ad_cost"""


def strict_dictionary_sql(table: str = "appdict_lines") -> str:
    """The strictly parsed app dictionary as a DuckDB subquery."""
    return f"""(
    SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
    FROM (
        SELECT line_no,
               CASE WHEN value <> '' AND regexp_replace(value, '\\t+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(value, '\\t+$', ''), chr(9)) END AS f
        FROM {table}
    )
    WHERE len(f) >= 6
    GROUP BY f[5]
)"""
