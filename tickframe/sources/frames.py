"""Decoding recorded socket frames into the eight typed feeds.

A frame is ``{"stream": "<symbol>@<channel>", "data": {...}}``. Each frame
is parsed once into Spark's VARIANT type, which keeps keys that differ only
by letter case (``e`` / ``E``) apart and tells JSON booleans from strings.
Fields are taken as text and converted leniently: numbers may come as JSON
numbers or numeric strings, and anything else becomes null.

The same functions serve batch replays and streams: they are pure
``DataFrame -> DataFrame`` transformations over ``(frame_offset, recv_ts,
value)``. ``decode_feeds`` turns all frames into the rows of all feeds in one
pass; ``decode_layout`` takes the frames of one layout only, and a cheap
substring test on the raw text spares it from parsing the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.functions.parsing import text_to_double, text_to_long
from tickframe import schemas

# Channel markers tested in this order; the first contained in the stream name names the feed.
CHANNELS = (
    ("@aggTrade", "agg_trade"),
    ("@trade", "trade"),
    ("@kline_1", "klines1"),
    ("@kline_3", "klines3"),
    ("@kline_5", "klines5"),
    ("@ticker", "ticker"),
    ("@bookTicker", "bookTicker"),
    ("@depth", "depth"),
)

# The parser ignores what follows a JSON value, so a frame is parsed as the first of two
# array elements: only a whole frame leaves the second one in its place.
END = "end of frame"


def _get(path: str, as_type: str = "string") -> str:
    """A value of the frame by its path, which starts with ``$``."""
    return f"try_variant_get(_env, '$[0]{path[1:]}', '{as_type}')"


def parse_envelopes(frames: DataFrame) -> DataFrame:
    """Frames that are complete JSON objects with a string ``stream`` and an
    object ``data``. Adds ``stream`` and keeps the parsed envelope for decoding."""
    # Spark copies a projected expression into every condition that uses it. It never does so
    # with what explode returns, so each frame is parsed once.
    parsed = frames.selectExpr("*", f"""explode(array(try_parse_json(concat('[', value, ',"{END}"]')))) AS _env""")
    valid = (
        f"try_variant_get(_env, '$[1]', 'string') = '{END}' AND try_variant_get(_env, '$[2]', 'variant') IS NULL "
        f"AND schema_of_variant({_get('$.stream', 'variant')}) = 'STRING' "
        f"AND {_get('$.data', 'struct<_present:string>')} IS NOT NULL"
    )
    return parsed.where(valid).selectExpr("*", f"{_get('$.stream')} AS stream")


def stamp_receive_time(frames: DataFrame) -> DataFrame:
    """Adds ``recv_unix`` (epoch seconds rounded to the millisecond) and
    ``recv_iso`` (UTC ISO-8601 with ``Z``, microseconds omitted when zero).

    Both come from the recorded arrival time only, with integer arithmetic
    that does not depend on the session time zone, so replays are stable."""
    us = "unix_micros(recv_ts)"
    day = 86_400_000_000
    in_day = f"pmod({us}, {day}L)"
    date = f"CAST(date_from_unix_date(CAST(floor({us} / {day}) AS INT)) AS STRING)"

    def two(e: str) -> str:
        return f"lpad(CAST({e} AS STRING), 2, '0')"

    hh = two(f"floor({in_day} / 3600000000)")
    mm = two(f"floor(pmod({in_day}, 3600000000L) / 60000000)")
    ss = two(f"floor(pmod({in_day}, 60000000L) / 1000000)")
    micros = f"pmod({us}, 1000000L)"
    fraction = f"CASE WHEN {micros} <> 0 THEN concat('.', lpad(CAST({micros} AS STRING), 6, '0')) ELSE '' END"
    iso = f"concat({date}, 'T', {hh}, ':', {mm}, ':', {ss}, {fraction}, 'Z')"
    recv_unix = f"CAST(floor(({us} + 500) / 1000) AS BIGINT) / 1000D"
    return frames.selectExpr("*", f"{recv_unix} AS recv_unix", f"{iso} AS recv_iso")


def feed_of(stream: str = "stream") -> str:
    """The feed named by the first channel marker the stream contains, else null."""
    cases = " ".join(f"WHEN contains({stream}, '{marker}') THEN '{feed}'" for marker, feed in CHANNELS)
    return f"CASE {cases} END"


def route_frames(envelopes: DataFrame) -> DataFrame:
    """Adds ``feed``; frames on unknown channels are dropped."""
    return envelopes.selectExpr("*", f"{feed_of()} AS feed").where("feed IS NOT NULL")


def may_belong_to(feed: str) -> str:
    """A necessary condition on the raw text for a frame to route to ``feed``:
    it holds the channel marker, or characters written as JSON escapes."""
    marker = {f: m for m, f in CHANNELS}[feed]
    return f"contains(value, '{marker}') OR contains(value, '\\\\u')"


def envelopes_for(frames: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Parsed, stamped and routed frames of the given feeds only."""
    prefilter = " OR ".join(may_belong_to(f) for f in feeds)
    routed = route_frames(parse_envelopes(frames.where(prefilter)))
    wanted = ", ".join(f"'{f}'" for f in feeds)
    return stamp_receive_time(routed.where(f"feed IN ({wanted})"))


def _convert(text: str, dtype) -> str:
    """The typed value of a field taken as text, or of a boolean taken as a variant."""
    name = dtype.simpleString()
    if name == "bigint":
        return text_to_long(text)
    if name == "double":
        return text_to_double(text)
    if name == "boolean":
        return f"CASE WHEN schema_of_variant({text}) = 'BOOLEAN' THEN try_variant_get({text}, '$', 'boolean') END"
    return text


def _objects(layout: str) -> tuple[list[str], dict[str, str]]:
    """The payload objects of ``layout``, and where each column lies in them.

    Each JSON object level (``$.data``, ``$.data.k``) is read with a single
    cast of the variant to a struct of its fields, matched by exact
    (case-sensitive) key; booleans are kept as variants so their JSON type
    can be checked. The struct is then re-cast by position to plain field
    names, because ``e`` and ``E`` cannot be told apart by name in SQL."""
    parents: dict[str, list] = {}
    for name, path in KEYS[layout].items():
        parent, key = path.rsplit(".", 1)
        parents.setdefault(parent, []).append((name, key))
    feeds = ", ".join(f"'{feed}'" for feed in LAYOUT_FEEDS[layout])
    objects, places = [], {}
    for i, (parent, members) in enumerate(parents.items()):
        kinds = ["variant" if schemas.TYPED[layout][name].dataType == schemas.B else "string" for name, _ in members]
        by_key = ", ".join(f"`{key}`: {kind}" for (_, key), kind in zip(members, kinds))
        by_slot = ", ".join(f"c{j}: {kind}" for j, kind in enumerate(kinds))
        value = f"CAST({_get(parent, f'struct<{by_key}>')} AS struct<{by_slot}>)"
        objects.append(f"CASE WHEN feed IN ({feeds}) THEN {value} END AS _{layout}{i}")
        places |= {name: f"_{layout}{i}.c{j}" for j, (name, _) in enumerate(members)}
    return objects, places


def _levels() -> str:
    """The ``[price, qty]`` levels of a depth frame: those of ``b`` (side ``bid``), then those of ``a`` (``ask``)."""

    def levels(side: str, key: str) -> str:
        arr = f"coalesce({_get(f'$.data.{key}', 'array<array<string>>')}, CAST(array() AS array<array<string>>))"
        return f"transform({arr}, lv -> named_struct('price', get(lv, 0), 'qty', get(lv, 1), 'side', '{side}'))"

    return f"concat({levels('bid', 'b')}, {levels('ask', 'a')})"


def _decode(envelopes: DataFrame, layouts: tuple[str, ...]) -> DataFrame:
    """``feed`` and the typed columns of all ``layouts``; those of other layouts are null."""
    objects, places, types = [], {}, {}
    for layout in layouts:
        read, found = _objects(layout)
        objects += read
        for name, place in found.items():
            places.setdefault(name, []).append(place)
        types |= {f.name: f.dataType for f in schemas.TYPED[layout].fields}
    if "depth" in layouts:
        # A depth frame gives one row per level, any other frame one row.
        one = "CAST(array(NULL) AS array<struct<price: string, qty: string, side: string>>)"
        objects.append(f"explode(CASE WHEN feed = 'depth' THEN {_levels()} ELSE {one} END) AS _level")
        for name in ("price", "qty", "side"):
            places.setdefault(name, []).append(f"_level.{name}")
    # A frame has the objects of its own layout only, so at most one place of a column holds a value.
    texts = [f"coalesce({', '.join(found)}) AS `{name}`" for name, found in places.items()]
    values = [f"{_convert(f'`{name}`', dtype) if name in places else name} AS `{name}`" for name, dtype in types.items()]
    head = ("feed", "recv_unix", "recv_iso")
    return envelopes.selectExpr(*head, *objects).selectExpr(*head, *texts).selectExpr("feed", *values)


# JSON keys of each column, as sent by the exchange (case-sensitive).
TRADE_KEYS = {
    "event_type": "$.data.e", "event_time": "$.data.E", "symbol": "$.data.s",
    "trade_id": "$.data.t", "price": "$.data.p", "quantity": "$.data.q",
    "buyer_order_id": "$.data.b", "seller_order_id": "$.data.a", "trade_time": "$.data.T",
    "is_the_buyer_the_market_maker": "$.data.m",
}
AGG_TRADE_KEYS = {
    "event_type": "$.data.e", "event_time": "$.data.E", "symbol": "$.data.s",
    "aggregate_trade_id": "$.data.a", "price": "$.data.p", "quantity": "$.data.q",
    "first_trade_id": "$.data.f", "last_trade_id": "$.data.l", "trade_time": "$.data.T",
    "is_the_buyer_the_market_maker": "$.data.m",
}
KLINE_KEYS = {
    "event_type": "$.data.e", "event_time": "$.data.E", "symbol": "$.data.s",
    "kline_start_time": "$.data.k.t", "kline_close_time": "$.data.k.T",
    "symbol2": "$.data.k.s", "interval": "$.data.k.i", "first_trade_id": "$.data.k.f",
    "last_trade_id": "$.data.k.L", "open_price": "$.data.k.o", "close_price": "$.data.k.c",
    "high_price": "$.data.k.h", "low_price": "$.data.k.l", "base_asset_volume": "$.data.k.v",
    "number_of_trades": "$.data.k.n", "is_this_kline_closed": "$.data.k.x",
    "quote_asset_volume": "$.data.k.q", "taker_buy_base_asset_volume": "$.data.k.V",
    "taker_buy_quote_asset_volume": "$.data.k.Q",
}
TICKER_KEYS = {
    "event_type": "$.data.e", "event_time": "$.data.E", "symbol": "$.data.s",
    "price_change": "$.data.p", "price_change_percent": "$.data.P",
    "weighted_average_price": "$.data.w", "prev_close_price": "$.data.x",
    "last_price": "$.data.c", "last_quantity": "$.data.Q", "best_bid_price": "$.data.b",
    "best_bid_quantity": "$.data.B", "best_ask_price": "$.data.a",
    "best_ask_quantity": "$.data.A", "open_price": "$.data.o", "high_price": "$.data.h",
    "low_price": "$.data.l", "total_traded_base_asset_volume": "$.data.v",
    "total_traded_quote_asset_volume": "$.data.q", "statistics_open_time": "$.data.O",
    "statistics_close_time": "$.data.C", "first_trade_id": "$.data.F",
    "last_trade_id": "$.data.L", "total_number_of_trades": "$.data.n",
}
BOOK_TICKER_KEYS = {
    "order_book_update_id": "$.data.u", "symbol": "$.data.s", "best_bid_price": "$.data.b",
    "best_bid_qty": "$.data.B", "best_ask_price": "$.data.a", "best_ask_qty": "$.data.A",
}
DEPTH_KEYS = {
    "event_type": "$.data.e", "event_time": "$.data.E", "symbol": "$.data.s",
    "first_update_id": "$.data.U", "final_update_id": "$.data.u",
}


KEYS = {
    "trade": TRADE_KEYS, "agg_trade": AGG_TRADE_KEYS, "kline": KLINE_KEYS,
    "ticker": TICKER_KEYS, "bookTicker": BOOK_TICKER_KEYS, "depth": DEPTH_KEYS,
}
LAYOUT_FEEDS = {
    "trade": ("trade",),
    "agg_trade": ("agg_trade",),
    "kline": ("klines1", "klines3", "klines5"),
    "ticker": ("ticker",),
    "bookTicker": ("bookTicker",),
    "depth": ("depth",),
}


def _decode_one(envelopes: DataFrame, layout: str) -> DataFrame:
    feeds = ", ".join(f"'{feed}'" for feed in LAYOUT_FEEDS[layout])
    return _decode(envelopes.where(f"feed IN ({feeds})"), (layout,)).select(schemas.TYPED[layout].names)


def decode_trades(envelopes: DataFrame) -> DataFrame:
    return _decode_one(envelopes, "trade")


def decode_agg_trades(envelopes: DataFrame) -> DataFrame:
    return _decode_one(envelopes, "agg_trade")


def decode_klines(envelopes: DataFrame) -> DataFrame:
    """All three candle feeds in one layout, with ``feed`` naming which."""
    candles = envelopes.where("feed IN ('klines1', 'klines3', 'klines5')")
    return _decode(candles, ("kline",)).select("feed", *schemas.TYPED["kline"].names)


def decode_ticker(envelopes: DataFrame) -> DataFrame:
    return _decode_one(envelopes, "ticker")


def decode_book_ticker(envelopes: DataFrame) -> DataFrame:
    return _decode_one(envelopes, "bookTicker")


def explode_depth(envelopes: DataFrame) -> DataFrame:
    """One row per level of the bid and ask sides of each depth frame.

    A missing or empty side gives no rows; zero sizes are kept."""
    return _decode_one(envelopes, "depth")


DECODERS = {
    "trade": decode_trades,
    "agg_trade": decode_agg_trades,
    "kline": decode_klines,
    "ticker": decode_ticker,
    "bookTicker": decode_book_ticker,
    "depth": explode_depth,
}


def decode_layout(frames: DataFrame, layout: str) -> DataFrame:
    """Typed rows of one feed layout straight from raw frames."""
    return DECODERS[layout](envelopes_for(frames, LAYOUT_FEEDS[layout]))


def decode_feeds(frames: DataFrame) -> DataFrame:
    """The rows of all eight feeds in one pass over the frames.

    ``feed`` names each row's feed. The columns are those of all feeds
    together; a row holds null in the columns that its feed lacks."""
    return _decode(envelopes_for(frames, schemas.FEEDS), tuple(LAYOUT_FEEDS))
