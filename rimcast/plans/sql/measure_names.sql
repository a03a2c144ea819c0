SELECT ['score', 'fgm', 'fga', 'fgm3', 'fga3', 'ftm', 'fta', 'oreb', 'dreb', 'ast', 'tov', 'stl',
        'blk', 'pf', 'score_margin', 'fgm_margin', 'fga_margin', 'fgm3_margin', 'fga3_margin',
        'ftm_margin', 'fta_margin', 'oreb_margin', 'dreb_margin', 'ast_margin', 'tov_margin',
        'stl_margin', 'blk_margin', 'pf_margin', 'venue_index'] AS measures
