SELECT account_id, count(*) AS trip_count, count(*) FILTER (pnl > 0) AS win_count, count(*) FILTER (pnl < 0) AS loss_count,
       win_count / trip_count AS win_rate, sum(pnl) AS realized_pnl, avg(pnl) FILTER (pnl > 0) AS avg_win,
       avg(pnl) FILTER (pnl < 0) AS avg_loss, avg(held_minutes) AS avg_held_minutes
FROM {{round_trips}} GROUP BY account_id
