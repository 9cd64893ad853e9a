SELECT * FROM spot_mids
