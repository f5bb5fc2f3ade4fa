SELECT * FROM p
