"""Small hand-built feeds for exact cases."""

from __future__ import annotations

from tickframe import schemas

# A minute boundary in epoch milliseconds; rows are placed at offsets from it.
BASE_MS = 1_759_224_240_000


def at(offset_ms: int) -> dict:
    """Receive-time columns of a row received ``offset_ms`` after the base minute."""
    ms = BASE_MS + offset_ms
    return {"recv_unix": ms / 1000.0, "recv_iso": f"t{ms}"}


def frame(spark, layout: str, rows: list[dict], typed: bool = True):
    schema = (schemas.TYPED if typed else schemas.STAGED)[layout]
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def trade(offset_ms, price, qty, maker, trade_id, symbol="AAA"):
    return {"symbol": symbol, "trade_id": trade_id, "price": price, "quantity": qty,
            "is_the_buyer_the_market_maker": maker, **at(offset_ms)}


def quote(offset_ms, bid, ask, update_id, bid_qty=1.0, ask_qty=1.0, symbol="AAA"):
    return {"symbol": symbol, "order_book_update_id": update_id, "best_bid_price": bid, "best_ask_price": ask,
            "best_bid_qty": bid_qty, "best_ask_qty": ask_qty, **at(offset_ms)}


def level(offset_ms, side, price, qty, update_id, symbol="AAA"):
    return {"symbol": symbol, "final_update_id": update_id, "first_update_id": update_id, "event_time": BASE_MS,
            "price": price, "qty": qty, "side": side, **at(offset_ms)}


def ticker(offset_ms, last_price, event_time, symbol="AAA"):
    return {"symbol": symbol, "event_time": event_time, "last_price": last_price, **at(offset_ms)}
