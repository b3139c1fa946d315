-- Every smoother, candle by candle. A rate of 1 / n during warm-up gives the plain mean.
-- uses: bars
WITH RECURSIVE walk AS (
    SELECT symbol_id, interval_id, n, price AS e9, price AS e12, price AS e20, price AS e21,
        price AS e26, price AS e50, price AS e200, 0e0 AS gain, 0e0 AS loss, 0e0 AS true_range,
        0e0 AS plus_move, 0e0 AS minus_move, 0e0 AS signal, 0e0 AS adx
    FROM bars WHERE n = 1
    UNION ALL
    SELECT * REPLACE (
        if(n < 26, 0, signal + if(n <= 34, 1 / (n - 25), 2 / 10) * (e12 - e26 - signal)) AS signal,
        if(n < 15, 0, adx + (if(true_range = 0 OR plus_move + minus_move = 0, 0,
            100 * abs(plus_move - minus_move) / (plus_move + minus_move)) - adx)
            / least(n - 14, 14)) AS adx)
    FROM (
        SELECT b.symbol_id, b.interval_id, b.n,
            w.e9 + if(b.n <= 9, 1 / b.n, 2 / 10) * (price - w.e9) AS e9,
            w.e12 + if(b.n <= 12, 1 / b.n, 2 / 13) * (price - w.e12) AS e12,
            w.e20 + if(b.n <= 20, 1 / b.n, 2 / 21) * (price - w.e20) AS e20,
            w.e21 + if(b.n <= 21, 1 / b.n, 2 / 22) * (price - w.e21) AS e21,
            w.e26 + if(b.n <= 26, 1 / b.n, 2 / 27) * (price - w.e26) AS e26,
            w.e50 + if(b.n <= 50, 1 / b.n, 2 / 51) * (price - w.e50) AS e50,
            w.e200 + if(b.n <= 200, 1 / b.n, 2 / 201) * (price - w.e200) AS e200,
            w.gain + (greatest(close_price - previous_close, 0) - w.gain) / span AS gain,
            w.loss + (greatest(previous_close - close_price, 0) - w.loss) / span AS loss,
            w.true_range + (greatest(high_price, previous_close) - least(low_price, previous_close)
                - w.true_range) / span AS true_range,
            w.plus_move + (if(up > greatest(down, 0), up, 0) - w.plus_move) / span AS plus_move,
            w.minus_move + (if(down > greatest(up, 0), down, 0) - w.minus_move) / span
                AS minus_move,
            w.signal, w.adx
        FROM walk w
        JOIN (SELECT *, least(n - 1, 14) AS span FROM bars) b
            ON (b.symbol_id, b.interval_id, b.n) = (w.symbol_id, w.interval_id, w.n + 1)
    )
)
SELECT * FROM walk
