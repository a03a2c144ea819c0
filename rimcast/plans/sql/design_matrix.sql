-- uses: numeric_matrix
SELECT game_id, feature, value FROM numeric_matrix WHERE value <> 0
UNION ALL
SELECT game_id, 'first_conf_abbrev=' || first_conf_abbrev, 1
FROM model_frame
QUALIFY first_conf_abbrev > min(first_conf_abbrev) OVER ()
UNION ALL
SELECT game_id, 'second_conf_abbrev=' || second_conf_abbrev, 1
FROM model_frame
QUALIFY second_conf_abbrev > min(second_conf_abbrev) OVER ()
