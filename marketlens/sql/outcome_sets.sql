SELECT * FROM osets
