SELECT * FROM o
