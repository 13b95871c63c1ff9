import math

from tickwise.sources import feed, tables

# Exchange messages made up for the test, with the fields in the exchange's own order.
SAMPLE = '{"e":"trade","E":1751871661377,"s":"ZEPHUSDT","t":88,"p":"0.0318","q":"7.25","T":1751871661004,"m":false}'


def _classify(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "recv_seq long, payload string")
    return {r.recv_seq: r for r in feed.classify_messages(df).collect()}


def test_sample_message_parses(spark):
    df = spark.createDataFrame([(1, SAMPLE)], "recv_seq long, payload string")
    row = feed.parse_trades(df, "2026-06-15 00:00:00").collect()[0]
    assert (row.symbol, row.price, row.quantity) == ("ZEPHUSDT", 0.0318, 7.25)
    assert row.event_time_ms == 1751871661004
    assert str(row.processing_time) == "2026-06-15 00:00:00"


def test_outcomes(spark):
    cases = {
        '{"e":"aggTrade","s":"BTCUSDT","p":"1","q":"1","T":1}': "not_trade",
        '{"s":"BTCUSDT","p":"1","q":"1","T":1}': "not_trade",
        '{"result":null,"id":7}': "not_trade",
        '[1, 2]': "not_trade",
        'not json': "bad_json",
        '': "bad_json",
        SAMPLE + " text": "bad_json",
        SAMPLE + SAMPLE: "bad_json",
        SAMPLE + "}": "bad_json",
        SAMPLE + "," + SAMPLE: "bad_json",
        '{"e":"trade","s":"X","p":"1","q":"1","T":5.0}': "bad_value",
        '   ': "bad_json",
        '{"e":"trade","s":"BTCUSDT","p":"1"': "bad_json",
        '{"e":"trade","s":"BTCUSDT","p":"1"}': "missing_key",
        '{"e":"trade","s":"BTCUSDT","p":"N/A","q":"1","T":1}': "bad_value",
        '{"e":"trade","s":"BTCUSDT","p":"1d","q":"1","T":1}': "bad_value",
        '{"e":"trade","s":"BTCUSDT","p":"1__0","q":"1","T":1}': "bad_value",
        '{"e":"trade","s":"BTCUSDT","p":null,"q":"1","T":1}': "bad_value",
        '{"e":"trade","s":7,"p":"1","q":"1","T":1}': "bad_value",
        '{"e":"trade","s":"X","p":"1","q":"1","T":1.5}': "bad_value",
        '{"e":"trade","s":"X","p":true,"q":"1","T":1}': "bad_value",
        '{"e":"trade","s":"X","p":" 42.10 ","q":"1_0","T":1}': "accepted",
        '{"e":"trade","s":"X","p":12.5,"q":3,"T":1}': "accepted",
        '{"e":"trade","s":"X","p":"NaN","q":"-inf","T":1}': "accepted",
        '{"T":5,"q":".5e-3","p":"5.","s":"X","e":"trade"}': "accepted",
    }
    got = _classify(spark, list(cases))
    for i, (payload, outcome) in enumerate(cases.items()):
        assert got[i].outcome == outcome, payload
    accepted = [got[i] for i, o in enumerate(cases.values()) if o == "accepted"]
    assert accepted[0].price == 42.1 and accepted[0].quantity == 10.0
    assert math.isnan(accepted[2].price) and accepted[2].quantity == float("-inf")
    assert accepted[3].price == 5.0 and accepted[3].quantity == 0.0005 and accepted[3].event_time_ms == 5


def test_lower_case_keys_are_not_trade_time(spark):
    got = _classify(spark, ['{"e":"trade","s":"X","p":"1","q":"1","t":99,"E":98}'])
    assert got[0].outcome == "missing_key"


def test_reject_summary_accounts_for_every_message(spark, data_root):
    from tickwise.sources import tables
    messages = tables.read_feed_messages(spark, f"{data_root}/sf0.001")
    total = sum(r.messages for r in feed.reject_summary(messages).collect())
    assert total == messages.count()


def test_repeated_key_keeps_last_value(spark):
    got = _classify(spark, ['{"e":"trade","s":"X","p":"1","q":"1","T":1,"T":2}'])
    assert got[0].outcome == "accepted" and got[0].event_time_ms == 2


def test_tracked_trades_match_listed_codes_exactly(spark, tmp_path):
    file = tmp_path / "pairs.csv"
    file.write_text("symbol_code,base_asset_name,quote_asset,exchange,sector\nBTCUSDT,Bitcoin,USDT,Somewhere,\nBTCUSDT,Bitcoin,USDT,Elsewhere,Coins\n")
    pairs = tables.load_pairs_csv(spark, str(file))
    assert [(r.exchange, r.sector) for r in pairs.collect()] == [("Somewhere", None), ("Elsewhere", "Coins")]
    trades = spark.createDataFrame([("BTCUSDT", 1), ("btcusdt", 2), ("BTCUSDT ", 3), (None, 4), ("BTCUSDT", 5)], "symbol string, n int")
    assert sorted(r.n for r in feed.tracked_trades(trades, pairs).collect()) == [1, 5]
