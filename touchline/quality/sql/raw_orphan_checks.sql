WITH links (table_name, column_name, parent, parent_column) AS (
    VALUES ('clubs', 'domestic_competition_id', 'competitions', 'competition_id'),
           ('games', 'competition_id', 'competitions', 'competition_id'),
           ('players', 'current_club_id', 'clubs', 'club_id'),
           ('games', 'home_club_id', 'clubs', 'club_id'),
           ('games', 'away_club_id', 'clubs', 'club_id'),
           ('appearances', 'player_club_id', 'clubs', 'club_id'),
           ('game_events', 'club_id', 'clubs', 'club_id'),
           ('appearances', 'game_id', 'games', 'game_id'),
           ('game_events', 'game_id', 'games', 'game_id'),
           ('appearances', 'player_id', 'players', 'player_id'),
           ('game_events', 'player_id', 'players', 'player_id'),
           ('player_valuations', 'player_id', 'players', 'player_id')
),
ids AS (
    SELECT table_name, column_name, row_id,
           if(column_name LIKE '%competition_id', as_text(cell), CAST(as_integer(cell) AS VARCHAR)) AS id
    FROM raw_cells
    WHERE column_name IN (SELECT column_name FROM links)
)
SELECT l.table_name, l.column_name, count(c.row_id) AS rows_checked, count(c.row_id) - count(c.id) AS missing_rows,
       count(c.id) - count(p.id) AS orphan_rows, count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys
FROM links l
LEFT JOIN ids c ON c.table_name = l.table_name AND c.column_name = l.column_name
LEFT JOIN (SELECT DISTINCT table_name, column_name, id FROM ids) p
    ON p.table_name = l.parent AND p.column_name = l.parent_column AND p.id = c.id
GROUP BY ALL
