SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned
FROM (
    SELECT game_id, competition_id, season, 'home' AS side, home_club_id AS club_id, away_club_id AS opponent_id,
           home_club_goals AS scored, away_club_goals AS conceded
    FROM silver_games
    UNION ALL
    SELECT game_id, competition_id, season, 'away', away_club_id, home_club_id, away_club_goals, home_club_goals
    FROM silver_games
)
