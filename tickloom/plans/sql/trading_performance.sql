SELECT account_id, sum(if(age = 0, earned, 0)) AS proxy_daily_pnl, sum(if(age <= 7, earned, 0)) AS proxy_weekly_pnl,
       sum(if(age <= 30, earned, 0)) AS proxy_monthly_pnl, sum(earned) AS proxy_total_pnl, count(*) AS total_trades,
       count(*) FILTER (side = 'sell' AND current_price > 0) AS winning_trades,
       total_trades - winning_trades AS losing_trades, winning_trades / total_trades AS proxy_win_rate
FROM (SELECT *, (epoch_us($as_of) - epoch_us(time)) // 86400000000 AS age,
             if(side = 'sell', coalesce(0.01 * qty * current_price, 0), 0) AS earned FROM {{known_trades}})
GROUP BY account_id
