SELECT name AS client FROM weekly_additions
