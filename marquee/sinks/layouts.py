"""Columns of the tables that capture runs feed, and how runs update them.

A key's first run sets the ``keep`` columns, and its latest run sets the
``update`` columns, nulls included.
"""

from __future__ import annotations

from typing import NamedTuple


class Layout(NamedTuple):
    keys: tuple[str, ...]
    update: tuple[str, ...]
    keep: tuple[str, ...] = ()
    # Columns whose values name the table's folders, the date first.
    folders: tuple[str, ...] = ()


MEASURES = ("shows", "gross", "sold", "total_seats", "venues", "fastfilling", "housefull", "occupancy")
CURRENT = (*MEASURES, "cities", "nett_cr_est", "fetched_at")
LOGGED = ("total_seats", "sold", "available", "gross", "occupancy", "last_updated_at")

LAYOUTS = {
    "current_daily": Layout(("source", "variant_key"), ("date_for", *CURRENT)),
    "current_advance": Layout(("source", "variant_key", "date_for"), CURRENT, folders=("date_for",)),
    "history": Layout(
        ("source", "mode", "variant_key", "date_for", "snapshot_at"),
        ("shows", "gross", "sold", "total_seats", "occupancy", "nett_cr_est"), folders=("date_for",),
    ),
    "city": Layout(
        ("source", "mode", "variant_key", "date_for", "city"), ("state", "region", *MEASURES), folders=("date_for",)
    ),
    "chain": Layout(
        ("source", "mode", "variant_key", "date_for", "chain"), ("sold_adj", "gross_adj", *MEASURES), ("is_pic",),
        ("date_for",),
    ),
    "show_log_bms": Layout(
        ("show_date", "session_key"), (*LOGGED, "mins_left"), ("variant_key", "first_seen_at"), ("show_date",)
    ),
    "show_log_district": Layout(
        ("show_date", "session_key"), (*LOGGED, "variant_key", "movie"), ("first_seen_at",), ("show_date",)
    ),
    # Sessions of both feeds. A session's cinema decides its folder within the date.
    "session_log": Layout(
        ("source", "show_date", "session_key", "venue_group"), (*LOGGED, "mins_left", "variant_key"),
        ("movie", "venue", "time", "session_id", "audi", "chain", "city", "state", "first_seen_at"),
        ("show_date", "venue_group"),
    ),
    "variants": Layout(("variant_key",), ("language", "lang_group", "format"), ("movie_slug", "created_at")),
}
