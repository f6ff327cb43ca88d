SELECT * FROM add_unknown_households
