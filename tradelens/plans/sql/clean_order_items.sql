SELECT * FROM i
