SELECT * FROM g
