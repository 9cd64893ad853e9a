SELECT * FROM spot
