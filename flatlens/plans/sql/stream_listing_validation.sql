SELECT * FROM valid_resales
