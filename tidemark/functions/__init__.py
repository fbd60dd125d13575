"""Column expressions: keys, value text, dates, URL parts and flags."""

from tidemark.functions.dates import parse_event_date, refresh_cutoff, shard_date
from tidemark.functions.flags import is_logged_in, session_key
from tidemark.functions.keys import bag_lookup, event_key, param_value, surrogate_key
from tidemark.functions.urls import page_path, query_params, sharing_source, url_fragment, url_host, utm_content

__all__ = [
    "bag_lookup", "event_key", "is_logged_in", "page_path", "param_value",
    "parse_event_date", "query_params", "refresh_cutoff", "session_key", "shard_date", "sharing_source",
    "surrogate_key", "url_fragment", "url_host", "utm_content",
]
