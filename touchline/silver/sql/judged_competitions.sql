SELECT row_id, as_text(competition_id) AS competition_id, as_label(name) AS name, as_label(type) AS type,
       as_label(country_name) AS country_name, as_label(confederation) AS confederation,
       CASE WHEN coalesce(length(as_text(r.competition_id)), 11) > 10 THEN ['E10', 'competition_id'] END AS fault
FROM raw_competitions r
