SELECT * FROM markets
