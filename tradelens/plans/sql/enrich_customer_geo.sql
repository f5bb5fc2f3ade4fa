SELECT * FROM cg
