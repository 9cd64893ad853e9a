SELECT * FROM levels
