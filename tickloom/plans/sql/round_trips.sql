WITH legs AS (
    SELECT *, qty::DECIMAL(18, 6) AS units,
           sum(units) OVER (PARTITION BY account_id, ticker, side ORDER BY time, trade_id) AS through,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY time, trade_id) AS n
    FROM {{known_trades}} WHERE side IN ('buy', 'sell') AND current_price > 0 AND qty > 0),
pairs AS (
    SELECT b, s, (least(b.through, s.through) - greatest(b.through - b.units, s.through - s.units))::DOUBLE AS shared
    FROM legs b JOIN legs s ON b.account_id = s.account_id AND b.ticker = s.ticker AND b.side = 'buy' AND s.side = 'sell'
    WHERE b.through > s.through - s.units AND s.through > b.through - b.units)
SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.account_id, b.ticker, shared AS qty,
       b.current_price AS buy_price, s.current_price AS sell_price, shared * (sell_price - buy_price) AS pnl,
       if(b.n < s.n, 'long', 'short') AS direction, abs(epoch_us(s.time) - epoch_us(b.time)) / 60e6 AS held_minutes
FROM pairs WHERE shared > 0
