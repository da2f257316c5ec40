SELECT competition_id, season, name, matches, 100 * home_wins / matches AS home_win_pct,
       100 * draws / matches AS draw_pct, 100 * away_wins / matches AS away_win_pct,
       100 * sum(home_wins) OVER competition / sum(matches) OVER competition AS all_seasons_home_win_pct
FROM agg_home_away
JOIN silver_competitions USING (competition_id)
WINDOW competition AS (PARTITION BY competition_id)
