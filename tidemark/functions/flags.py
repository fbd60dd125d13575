"""Small derived columns: login flag and session key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGGED_OUT_MARKER = "0"


def is_logged_in(user_id: Column | str = "user_id") -> Column:
    """True when the login id is present and not the logged-out marker; never NULL."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.coalesce(u != F.lit(LOGGED_OUT_MARKER), F.lit(False))


def session_key(session_param: Column | str, client_id: Column | str = "client_id") -> Column:
    """``<session parameter>-<client>``, unique across clients; NULL if either part is NULL."""
    s = F.col(session_param) if isinstance(session_param, str) else session_param
    c = F.col(client_id) if isinstance(client_id, str) else client_id
    return F.concat(s, F.lit("-"), c)
