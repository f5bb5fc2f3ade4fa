SELECT * FROM ir
