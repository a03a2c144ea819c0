-- uses: memberships
SELECT *,
    CASE WHEN conf_abbrev IS NOT NULL
        THEN dense_rank() OVER (ORDER BY conf_abbrev NULLS LAST) END::INTEGER AS conf_code
FROM memberships
