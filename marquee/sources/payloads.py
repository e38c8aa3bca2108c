"""Landed payloads: status checks and flattening into show rows.

Bodies are parsed once with an explicit schema whose leaves are all strings
(numbers may arrive quoted or bare) plus a corrupt-record column, so the same
projection yields both the payload's status and its content. Quarantined
payloads keep their status instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.clock import format_show_time, show_date_code
from marquee.functions.numeric import half_even, to_count, to_price
from marquee.functions.text import compose_variant_key

S = T.StringType()
BAD = "_corrupt"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD}


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# Venue-feed body: ShowDetails[] -> Venues, Event[] -> ChildEvents[] ->
# ShowTimes[] -> Categories[].
VENUE_CATEGORY = _struct(MaxSeats=S, SeatsAvail=S, CurPrice=S)
VENUE_SHOW = _struct(
    ShowDateCode=S, ShowTime=S, Attributes=S, SessionId=S, Categories=T.ArrayType(VENUE_CATEGORY)
)
VENUE_CHILD = _struct(EventDimension=S, EventLanguage=S, ShowTimes=T.ArrayType(VENUE_SHOW))
VENUE_EVENT = _struct(EventTitle=S, ChildEvents=T.ArrayType(VENUE_CHILD))
VENUE_DETAIL = _struct(Venues=_struct(VenueName=S, VenueAdd=S, VenueCompName=S), Event=T.ArrayType(VENUE_EVENT))
VENUE_BODY = _struct(ShowDetails=T.ArrayType(VENUE_DETAIL), **{BAD: S})

# Movie-feed page JSON: one movieSessions entry under a dynamic key.
MOVIE_AREA = _struct(sTotal=S, sAvail=S, price=S)
MOVIE_SESSION = _struct(showTime=S, audi=S, sid=S, areas=T.ArrayType(MOVIE_AREA))
MOVIE_CINEMA = _struct(
    data=_struct(id=S, name=S, chainKey=S, clientId=S, city=S, state=S), sessions=T.ArrayType(MOVIE_SESSION)
)
MOVIE_ENTRY = _struct(
    meta=_struct(movie=_struct(content_id=S, name=S, primary_language=S, duration=S)),
    arrangedSessions=T.ArrayType(MOVIE_CINEMA),
)
MOVIE_BODY = _struct(
    props=_struct(pageProps=_struct(data=_struct(serverState=_struct(movieSessions=T.MapType(S, MOVIE_ENTRY))))),
    **{BAD: S},
)

# Venue catalog body.
CATALOG_VENUE = _struct(
    VenueCode=S, VenueName=S, VenueAddress=S, City=S, State=S, RegionCode=S, SubRegionCode=S,
    VenueLatitude=S, VenueLongitude=S, AvailableFormats=S,
)
CATALOG_BODY = _struct(
    cinemas=_struct(BookMyShow=_struct(aiVN=_struct(venues=T.ArrayType(CATALOG_VENUE)))), **{BAD: S}
)

# What stands before and after the page data embedded in a movie-feed HTML page.
PAGE_DATA_START = '<script id="__NEXT_DATA__" type="application/json">'
PAGE_DATA_END = "</script>"

# Whitespace that may stand before a body's value.
LEADING = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def first_char(body: Column) -> Column:
    """The first character after leading whitespace, '' if there is none."""
    return F.substring(F.ltrim(body, F.lit(LEADING)), 1, 1)


def computed(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with ``columns``, each computed once a row however often it is used.

    They come out of a generator, whose output Spark neither copies into the
    expressions that use it nor computes again for every row of a later one.
    Filters on them stay behind it, and so behind a spread of the rows.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def embedded_page_data(page: Column) -> Column:
    """The text of the first page-data script that is closed, null if there is none or it is empty.

    Found by plain search: a pattern that steps through pages of megabytes takes longer than parsing them.
    """
    start = F.locate(PAGE_DATA_START, page)
    rest = F.substr(page, start + len(PAGE_DATA_START))
    found = (start > 0) & F.contains(rest, F.lit(PAGE_DATA_END))
    return F.when(found, F.nullif(F.substring_index(rest, PAGE_DATA_END, 1), F.lit("")))


def is_json(text: Column, first: str | None = None) -> Column:
    """Whether ``text`` is one whole JSON value, and begins with ``first`` if given, whatever it holds.

    Spark's JSON functions ignore what follows a complete value. Put inside
    an array and inside an object, a text with anything behind its value
    can't be valid in both.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))

    def one(kind: T.DataType) -> Column:
        return F.size(F.from_json(wrapped, T.ArrayType(kind), {"allowSingleQuotes": "false"})) == 1

    # An object is read through without keeping any of it.
    if first == "{":
        in_array = one(T.StructType([]))
    elif first is None:
        in_array = F.when(first_char(text) == "{", one(T.StructType([]))).otherwise(one(S))
    else:
        in_array = one(S)
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}")))) == 1
    begins = F.lit(True) if first is None else first_char(text) == first
    return F.coalesce(begins & in_array & in_object, F.lit(False))


def parse_venue_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``status``: bad_body unless the trimmed body is a JSON object.

    An object of another shape than expected is ok and has no shows.
    """
    body = F.col("body")
    parsed = F.when(first_char(body) == "{", F.from_json(body, VENUE_BODY, PARSE_OPTIONS))
    status = F.when(is_json(body, "{"), F.lit("ok")).otherwise(F.lit("bad_body"))
    return computed(payloads, status.alias("status")).withColumn("parsed", parsed)


def parse_movie_pages(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``status`` (ok, not_found, http_error, bad_body).

    The page JSON is the body itself when it is a JSON object, else the first
    embedded page-data script.
    """
    body = F.col("body")
    df = computed(pages, F.when(first_char(body) == "{", body).otherwise(embedded_page_data(body)).alias("_text"))
    text = F.col("_text")
    df = df.withColumn("parsed", F.when(F.col("http_status") == 200, F.from_json(text, MOVIE_BODY, PARSE_OPTIONS)))
    status = (
        F.when(F.col("http_status") == 404, F.lit("not_found"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(is_json(text), F.lit("ok"))
        .otherwise(F.lit("bad_body"))
    )
    return df.withColumn("status", status).drop("_text")


def parse_catalog_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``status``: http_error for non-200, bad_body unless a JSON object."""
    body = F.col("body")
    parsed = F.when((F.col("http_status") == 200) & (first_char(body) == "{"), F.from_json(body, CATALOG_BODY, PARSE_OPTIONS))
    df = payloads.withColumn("parsed", parsed)
    status = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(is_json(body, "{"), F.lit("ok"))
        .otherwise(F.lit("bad_body"))
    )
    return df.withColumn("status", status)


def payload_status(venue_payloads: DataFrame, movie_pages: DataFrame, catalog_payloads: DataFrame) -> DataFrame:
    """One status row per landed payload of the three feeds."""
    parts = [
        parse_venue_payloads(venue_payloads).select(F.lit("venue").alias("kind"), "payload_id", "status"),
        parse_movie_pages(movie_pages).select(F.lit("movie").alias("kind"), "payload_id", "status"),
        parse_catalog_payloads(catalog_payloads).select(F.lit("catalog").alias("kind"), "payload_id", "status"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _empty_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array())


def seat_measures(tiers: Column, seats: str, free: str, price: str) -> dict[str, Column]:
    """total_seats, sold, available and gross of one show from its seat tiers.

    Missing numbers count as 0, nothing is clamped, and the gross sum follows
    tier order before rounding to paise. No tiers gives zeros.
    """
    tiers = _empty_if_null(tiers)
    zero = F.lit(0).cast("long")
    total = F.aggregate(tiers, zero, lambda acc, t: acc + to_count(t[seats]))
    sold = F.aggregate(tiers, zero, lambda acc, t: acc + (to_count(t[seats]) - to_count(t[free])))
    gross = F.aggregate(
        tiers, F.lit(0.0), lambda acc, t: acc + (to_count(t[seats]) - to_count(t[free])) * to_price(t[price])
    )
    return {"total_seats": total, "sold": sold, "available": total - sold, "gross": half_even(gross, 2)}


PAYLOAD_KEEP = ("payload_id", "run_id", "venue_code", "date_code", "captured_at", "landed_at")


def venue_children(parsed_payloads: DataFrame) -> DataFrame:
    """One row per child event (format and language) of ShowDetails[0], with positions.

    Columns kept from the payload: payload_id, run_id, venue_code, date_code,
    captured_at and landed_at when present.
    """
    keep = [c for c in PAYLOAD_KEEP if c in parsed_payloads.columns]
    detail = F.get(F.col("parsed.ShowDetails"), 0)
    # Taken out first: the whole body would otherwise go along with each of its events.
    details = computed(parsed_payloads, detail["Venues"].alias("_venue"), detail["Event"].alias("_events"))
    events = details.select(*keep, "_venue", F.posexplode(_empty_if_null(F.col("_events"))).alias("event_pos", "_event"))
    titled = events.select(
        *keep, "_venue", "event_pos", F.col("_event.EventTitle").alias("_title"), F.col("_event.ChildEvents").alias("_children")
    )
    children = titled.select(
        *keep, "_venue", "event_pos", "_title", F.posexplode(_empty_if_null(F.col("_children"))).alias("child_pos", "_child")
    )
    return children.select(
        *keep, "_venue", "event_pos", "child_pos", "_title",
        F.col("_child.EventDimension").alias("_format"), F.col("_child.EventLanguage").alias("_language"),
        F.col("_child.ShowTimes").alias("_showtimes"),
    )


def venue_showtimes(parsed_payloads: DataFrame) -> DataFrame:
    """One row per ShowTimes entry of ShowDetails[0], with positions and seat measures."""
    children = venue_children(parsed_payloads)
    keep = [c for c in children.columns if c != "_showtimes"]
    showtimes = children.select(
        *keep, F.posexplode(_empty_if_null(F.col("_showtimes"))).alias("show_pos", "_show")
    )
    return showtimes.withColumns(seat_measures(F.col("_show.Categories"), "MaxSeats", "SeatsAvail", "CurPrice"))


def flatten_venue_feed(parsed_payloads: DataFrame) -> DataFrame:
    """Show rows of ok venue-feed payloads for the payload's requested date."""
    shows = venue_showtimes(parsed_payloads.where(F.col("status") == "ok"))
    shows = shows.where(F.col("_show.ShowDateCode") == F.col("date_code"))
    return shows.select(
        *[c for c in PAYLOAD_KEEP if c in shows.columns],
        "event_pos", "child_pos", "show_pos",
        compose_variant_key(F.col("_title"), F.col("_format"), F.col("_language")).alias("movie"),
        F.coalesce(F.col("_venue.VenueName"), F.lit("")).alias("venue"),
        F.col("_venue.VenueAdd").alias("address"),
        F.coalesce(F.col("_venue.VenueCompName"), F.lit("Unknown")).alias("chain"),
        F.coalesce(F.col("_show.ShowTime"), F.lit("")).alias("time"),
        F.coalesce(F.col("_show.Attributes"), F.lit("")).alias("audi"),
        F.coalesce(F.col("_show.SessionId"), F.lit("")).alias("session_id"),
        "total_seats", "sold", "available", "gross",
        F.lit("BMS").alias("source"),
    )


def movie_sessions(parsed_pages: DataFrame) -> DataFrame:
    """One row per session of the first movieSessions entry, with positions and measures."""
    keep = [c for c in ("payload_id", "run_id", "movie_id", "city_slug", "date_code", "captured_at", "landed_at")
            if c in parsed_pages.columns]
    entry = F.get(F.map_values(F.col("parsed.props.pageProps.data.serverState.movieSessions")), 0)
    # Taken out first: the whole page would otherwise go along with each of its cinemas.
    entries = computed(parsed_pages, entry["meta"]["movie"].alias("_movie"), entry["arrangedSessions"].alias("_cinemas"))
    cinemas = entries.select(*keep, "_movie", F.posexplode(_empty_if_null(F.col("_cinemas"))).alias("cinema_pos", "_cinema"))
    sessions = cinemas.select(
        *keep, "_movie", "cinema_pos", F.col("_cinema.data").alias("_data"),
        F.posexplode(_empty_if_null(F.col("_cinema.sessions"))).alias("session_pos", "_session"),
    )
    start = F.col("_session.showTime")
    return sessions.withColumns(
        {
            "time": format_show_time(start),
            "show_date_code": show_date_code(start),
            **seat_measures(F.col("_session.areas"), "sTotal", "sAvail", "price"),
        }
    )


def _or_default(col: Column, default: str) -> Column:
    """Null or empty text takes ``default``."""
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(col)


def flatten_movie_feed(parsed_pages: DataFrame) -> DataFrame:
    """Show rows of ok movie-feed pages for the page's requested date."""
    sessions = movie_sessions(parsed_pages.where(F.col("status") == "ok"))
    sessions = sessions.where(F.col("show_date_code") == F.col("date_code"))
    data = F.col("_data")
    chain = F.coalesce(F.nullif(data["chainKey"], F.lit("")), F.nullif(data["clientId"], F.lit("")), F.lit("Unknown"))
    return sessions.select(
        *[c for c in ("payload_id", "run_id", "date_code", "captured_at", "landed_at") if c in sessions.columns],
        "cinema_pos", "session_pos",
        _or_default(F.col("_movie.name"), "Unknown").alias("movie"),
        _or_default(data["name"], "Unknown").alias("venue"),
        chain.alias("chain"),
        _or_default(data["city"], "Unknown").alias("city"),
        _or_default(data["state"], "Unknown").alias("state"),
        "time",
        F.coalesce(F.col("_session.audi"), F.lit("")).alias("audi"),
        F.coalesce(F.col("_session.sid"), F.lit("")).alias("session_id"),
        "total_seats", "sold", "available", "gross",
        F.col("_movie.content_id").alias("district_movie_id"),
        _or_default(data["id"], "Unknown").alias("district_venue_id"),
        F.coalesce(data["clientId"], F.lit("")).alias("client_id"),
        F.coalesce(F.col("_movie.primary_language"), F.lit("")).alias("language"),
        F.col("_movie.duration").try_cast("bigint").alias("runtime_minutes"),
        F.lit("District").alias("source"),
    )


def catalog_entries(parsed_catalogs: DataFrame) -> DataFrame:
    """One row per venue entry of ok catalog payloads, with its position."""
    ok = parsed_catalogs.where(F.col("status") == "ok")
    return ok.select(
        "payload_id", "run_id", "city_slug", "captured_at",
        F.posexplode(_empty_if_null(F.col("parsed.cinemas.BookMyShow.aiVN.venues"))).alias("entry_pos", "_v"),
    )
